-- uses: listing_numbers
SELECT attribute, number AS attribute_value, count(*) AS listing_count,
       (row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, number))::INTEGER
           AS frequency_rank
FROM listing_numbers
WHERE number IS NOT NULL
  AND attribute NOT IN ('danh_gia', 'so_luong_binh_luan', 'gia_moi', 'gia_cu')
GROUP BY attribute, number
