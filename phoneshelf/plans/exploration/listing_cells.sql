-- uses: dedupe_listings
-- Every cell of the distinct listings, as text.
SELECT column_name, cell
FROM (SELECT COLUMNS(* EXCLUDE (row_id, copies))::VARCHAR FROM dedupe_listings)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
