-- uses: boxed_comments
SELECT is_discounted, count(*) AS listing_count, avg(comments) AS mean_comments,
       q[1] AS lower_quartile, q[2] AS median_value, q[3] AS upper_quartile,
       least(min(comments) FILTER (inside), q[1]) AS whisker_low,
       greatest(max(comments) FILTER (inside), q[3]) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM boxed_comments
GROUP BY is_discounted, q
