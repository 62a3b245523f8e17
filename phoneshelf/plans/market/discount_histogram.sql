-- uses: listing_discounts
WITH ranged AS (
    SELECT discount, if(min(discount) OVER () = max(discount) OVER (), 0.5, 0)::DOUBLE AS margin,
           min(discount) OVER () - margin AS lo, max(discount) OVER () + margin AS hi
    FROM listing_discounts
), binned AS (
    SELECT least(floor(30 * (discount - lo) / (hi - lo)), 29) AS bin_no, count(*) AS n
    FROM ranged
    GROUP BY ALL
)
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS listing_count
FROM (SELECT *, unnest(range(30))::INTEGER AS bin_no FROM (SELECT DISTINCT lo, hi FROM ranged))
LEFT JOIN binned USING (bin_no)
