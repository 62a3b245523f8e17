-- uses: bucketed_brands
SELECT brand_group, count(*) AS listing_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       count(DISTINCT unified) AS brand_count
FROM bucketed_brands
GROUP BY brand_group
