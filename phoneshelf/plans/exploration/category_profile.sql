-- uses: listing_cells
WITH totals AS (
    SELECT column_name, count(cell) AS known, count(DISTINCT cell) AS num_values,
           round_even(100 * (count(*) - count(cell)) / count(*), 1) AS missing_pct
    FROM listing_cells
    WHERE column_name IN ('loai_dien_thoai', 'mau_sac', 'he_dieu_hanh', 'cpu', 'thiet_ke',
                          'hang_dien_thoai', 'loai_man_hinh', 'loai_pin', 'la_dien_thoai_cu')
    GROUP BY column_name
)
SELECT column_name, cell AS category, count(*) AS listing_count,
       round_even(100 * count(*) / known, 1) AS share_pct, num_values, missing_pct
FROM listing_cells JOIN totals USING (column_name)
WHERE cell IS NOT NULL
GROUP BY column_name, cell, known, num_values, missing_pct
