-- uses: listing_cells
SELECT column_name, count(*) - count(cell) AS missing_count,
       100 * missing_count / count(*) AS missing_pct, missing_pct > 50 AS is_dropped,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS missing_rank
FROM listing_cells
GROUP BY column_name
