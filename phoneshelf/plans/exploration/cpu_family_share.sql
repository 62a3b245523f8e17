-- uses: dedupe_listings
SELECT CASE WHEN contains(cpu, 'Snapdragon') THEN 'Qualcomm Snapdragon'
            WHEN contains(cpu, 'Dimensity') THEN 'MediaTek Dimensity'
            WHEN contains(cpu, 'Apple A') THEN 'Apple A-Series'
            WHEN contains(cpu, 'Exynos') THEN 'Exynos'
            ELSE 'Other' END AS cpu_family,
       count(*) AS listing_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM dedupe_listings
GROUP BY cpu_family
