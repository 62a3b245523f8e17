SELECT (row_number() OVER (ORDER BY count(*) DESC, lower(thiet_ke)))::INTEGER AS design_rank,
       lower(thiet_ke) AS design, count(*) AS listing_count
FROM phone_listings
WHERE gia_moi IS NOT NULL AND thiet_ke IS NOT NULL
GROUP BY lower(thiet_ke)
QUALIFY design_rank <= 20
