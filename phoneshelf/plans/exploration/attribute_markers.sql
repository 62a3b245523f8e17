-- uses: charted_numbers
SELECT attribute, count(*) AS value_count, min(number) AS min_value,
       quantile_cont(number, 0.25) AS lower_quartile, quantile_cont(number, 0.5) AS median_value,
       quantile_cont(number, 0.75) AS upper_quartile, max(number) AS max_value,
       avg(number) AS mean_value
FROM charted_numbers
GROUP BY attribute
