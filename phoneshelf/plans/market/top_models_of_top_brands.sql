-- uses: top_brands_by_comments
SELECT brand_rank,
       (row_number() OVER (PARTITION BY brand_rank ORDER BY so_luong_binh_luan DESC, ten DESC))
           ::INTEGER AS model_rank,
       hang_dien_thoai, ten, so_luong_binh_luan
FROM (SELECT DISTINCT hang_dien_thoai, ten, so_luong_binh_luan FROM phone_listings)
JOIN top_brands_by_comments USING (hang_dien_thoai)
WHERE ten IS NOT NULL AND so_luong_binh_luan IS NOT NULL
QUALIFY model_rank <= 3
