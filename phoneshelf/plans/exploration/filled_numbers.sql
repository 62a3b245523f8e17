-- uses: imputation_values, camera_totals
-- The known numeric cells of the distinct listings after filling, and their camera totals.
SELECT attribute, coalesce(number, fill_value) AS number
FROM listing_numbers LEFT JOIN imputation_values ON attribute = column_name
WHERE coalesce(number, fill_value) IS NOT NULL
UNION ALL
SELECT unnest(['rear_total', 'front_total']), unnest([rear_total, front_total])
FROM camera_totals SEMI JOIN dedupe_listings USING (row_id)
