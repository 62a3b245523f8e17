SELECT regexp_replace(lower(piece), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS term, count(*) AS term_count
FROM (
    SELECT unnest(string_split(
        replace(replace(replace(thiet_ke, ' + ', ', '), chr(13) || chr(10), ', '), chr(10), ', '),
        ', '
    )) AS piece
    FROM phone_listings
)
GROUP BY term
