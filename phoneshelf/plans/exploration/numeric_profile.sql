-- uses: listing_numbers
SELECT attribute AS column_name,
       round_even(100 * (count(*) - count(number)) / count(*), 2) AS missing_pct,
       round_even(min(number), 2) AS min_value,
       round_even(quantile_cont(number, 0.25), 2) AS lower_quartile,
       round_even(quantile_cont(number, 0.5), 2) AS median_value,
       round_even(quantile_cont(number, 0.75), 2) AS upper_quartile,
       round_even(max(number), 2) AS max_value,
       avg(number) AS mean_value
FROM listing_numbers
GROUP BY attribute
