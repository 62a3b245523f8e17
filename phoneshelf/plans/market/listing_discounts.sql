-- The discount and comment count of each listing that has both prices and a count.
SELECT row_id, gia_cu - gia_moi AS discount, so_luong_binh_luan AS comments
FROM phone_listings
WHERE discount IS NOT NULL AND comments IS NOT NULL
