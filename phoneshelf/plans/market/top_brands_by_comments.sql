SELECT (row_number() OVER (ORDER BY sum(so_luong_binh_luan) DESC, hang_dien_thoai))::INTEGER
           AS brand_rank,
       hang_dien_thoai, sum(so_luong_binh_luan)::BIGINT AS comment_total
FROM phone_listings
WHERE hang_dien_thoai IS NOT NULL AND so_luong_binh_luan IS NOT NULL
GROUP BY hang_dien_thoai
QUALIFY brand_rank <= 10
