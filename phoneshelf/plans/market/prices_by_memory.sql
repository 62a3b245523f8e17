-- Each priced listing under its RAM and its storage size, with that size's quartiles and fences.
WITH sized AS (
    SELECT attribute, attribute_value, row_id, gia_moi
    FROM phone_listings UNPIVOT (attribute_value FOR attribute IN (ram, bo_nho_trong))
    WHERE gia_moi IS NOT NULL
), boxes AS (
    SELECT attribute, attribute_value, quantile_cont(gia_moi, [0.25, 0.5, 0.75]) AS q
    FROM sized
    GROUP BY ALL
)
SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence,
       gia_moi BETWEEN low_fence AND high_fence AS inside
FROM sized JOIN boxes USING (attribute, attribute_value)
