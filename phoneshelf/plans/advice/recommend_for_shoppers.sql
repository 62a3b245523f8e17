-- Compares every shopper with every listing, which suits small tables only.
WITH suitable AS (
    SELECT shopper_id, row_id, duong_dan, gia_moi,
           row_number() OVER (
               PARTITION BY shopper_id
               ORDER BY danh_gia DESC NULLS LAST, so_luong_binh_luan DESC NULLS LAST, gia_moi, row_id
           ) AS place
    FROM shopper_profiles JOIN phone_listings
      ON (max_price IS NULL OR gia_moi <= max_price)
     AND (min_ram IS NULL OR ram >= min_ram)
     AND (min_storage IS NULL OR bo_nho_trong >= min_storage)
     AND (min_battery IS NULL OR dung_luong_pin >= min_battery)
     AND (accepts_used IS NOT false OR NOT la_dien_thoai_cu)
     AND (brand IS NULL OR lower(trim(hang_dien_thoai)) = lower(trim(brand)))
     AND (os_family IS NULL
          OR lower(regexp_extract_all(he_dieu_hanh, '[^\s\pZ]+')[1]) = lower(trim(os_family)))
    WHERE duong_dan IS NOT NULL AND gia_moi > 0
), products AS (
    SELECT * FROM suitable QUALIFY place = min(place) OVER (PARTITION BY shopper_id, duong_dan)
)
SELECT shopper_id,
       (row_number() OVER (PARTITION BY shopper_id ORDER BY place))::INTEGER AS pick_rank,
       row_id, duong_dan, gia_moi
FROM products
QUALIFY pick_rank <= 5
