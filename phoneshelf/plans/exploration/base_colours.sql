-- uses: dedupe_listings
-- Each distinct listing's base colour.
SELECT row_id, nullif(upper(word[1]) || lower(word[2:]), '') AS colour
FROM (
    SELECT row_id, regexp_extract(coalesce(mau_sac, 'Không có'), '[^\s\pZ]+') AS word
    FROM dedupe_listings
)
