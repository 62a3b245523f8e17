WITH cells AS (
    SELECT row_id, name, number
    FROM phone_listings UNPIVOT INCLUDE NULLS (
        number FOR name IN (gia_moi, dung_luong_pin, ram, bo_nho_trong, kich_thuoc_man_hinh)
    )
)
SELECT a.name AS column_a, b.name AS column_b, count(a.number + b.number) AS pair_count,
       nullif(corr(a.number, b.number), 'NaN') AS correlation
FROM cells a JOIN cells b USING (row_id)
GROUP BY ALL
