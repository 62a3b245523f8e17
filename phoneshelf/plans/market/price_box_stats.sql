-- uses: prices_by_memory
SELECT attribute, attribute_value, count(*) AS listing_count,
       q[1] AS lower_quartile, q[2] AS median_value, q[3] AS upper_quartile,
       least(min(gia_moi) FILTER (inside), q[1]) AS whisker_low,
       greatest(max(gia_moi) FILTER (inside), q[3]) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM prices_by_memory
GROUP BY attribute, attribute_value, q
