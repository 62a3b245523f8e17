-- uses: listing_discounts
SELECT count(*) AS pair_count, nullif(corr(comments, discount), 'NaN') AS correlation,
       count(*) FILTER (discount > 0) AS discounted_count,
       nullif(regr_slope(comments, discount) FILTER (discount > 0), 'NaN') AS slope,
       regr_intercept(comments, discount) FILTER (discount > 0) AS intercept
FROM listing_discounts
