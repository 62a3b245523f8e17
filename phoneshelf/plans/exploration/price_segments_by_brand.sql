-- uses: dedupe_listings
SELECT hang_dien_thoai,
       CASE WHEN gia_moi >= 15000000 THEN 'premium'
            WHEN gia_moi >= 7000000 THEN 'mid'
            ELSE 'budget' END AS segment,
       count(*) AS listing_count, avg(gia_moi) AS mean_price,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY hang_dien_thoai) AS brand_pct
FROM dedupe_listings
WHERE hang_dien_thoai IS NOT NULL AND gia_moi IS NOT NULL
GROUP BY hang_dien_thoai, segment
