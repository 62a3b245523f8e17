-- uses: charted_numbers
WITH ranges AS (
    SELECT attribute, if(min(number) = max(number), 0.5, 0) AS margin,
           min(number) - margin AS lo, max(number) + margin AS hi
    FROM charted_numbers
    GROUP BY attribute
), binned AS (
    SELECT attribute, least(floor(30 * (number - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM charted_numbers JOIN ranges USING (attribute)
    GROUP BY ALL
)
SELECT attribute, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS listing_count
FROM (SELECT *, unnest(range(30))::INTEGER AS bin_no FROM ranges)
LEFT JOIN binned USING (attribute, bin_no)
