-- uses: build_model_table
WITH categories AS (
    SELECT hang_dien_thoai, loai_man_hinh, loai_pin, la_dien_thoai_cu::VARCHAR AS la_dien_thoai_cu
    FROM phone_listings SEMI JOIN build_model_table USING (row_id)
)
SELECT feature, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code
FROM categories UNPIVOT (category FOR feature IN (COLUMNS(*)))
GROUP BY feature, category
