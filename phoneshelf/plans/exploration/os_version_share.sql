-- uses: dedupe_listings
SELECT words[1] AS os_family, coalesce(words[2], 'None') AS os_version, count(*) AS listing_count,
       (sum(count(*)) OVER (PARTITION BY os_family))::BIGINT AS family_count,
       100 * family_count / sum(count(*)) OVER () AS family_pct,
       count(*) OVER (PARTITION BY os_family) AS family_versions
FROM (SELECT regexp_extract_all(he_dieu_hanh, '[^\s\pZ]+') AS words FROM dedupe_listings)
WHERE len(words) > 0
GROUP BY os_family, os_version
