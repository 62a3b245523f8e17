-- uses: dedupe_listings
SELECT (SELECT count(*) FROM phone_listings) AS row_count, 26 AS column_count, distinct_rows,
       (SELECT count(*) FROM phone_listings) - distinct_rows AS duplicate_rows,
       (SELECT count(*) >= 1000 FROM phone_listings) AS is_good
FROM (SELECT count(*) AS distinct_rows FROM dedupe_listings)
