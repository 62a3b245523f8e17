SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies
FROM phone_listings
GROUP BY ALL
