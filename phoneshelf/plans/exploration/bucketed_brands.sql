-- uses: dedupe_listings
-- Each branded distinct listing with its brand unified, folded if rare, and folded if small.
WITH spelled AS (
    SELECT row_id,
           lower(replace(regexp_replace(hang_dien_thoai, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_'))
               AS plain,
           coalesce(array_to_string(
               [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(plain, '\pL+|\PL+')], ''
           ), '') AS unified
    FROM dedupe_listings
    WHERE hang_dien_thoai IS NOT NULL
), folded AS (
    SELECT *, if(count(*) OVER (PARTITION BY unified) < 10, 'Other', unified) AS brand FROM spelled
)
SELECT row_id, unified, brand,
       if(20 * count(*) OVER (PARTITION BY brand) < count(*) OVER (), 'Other', brand) AS brand_group
FROM folded
