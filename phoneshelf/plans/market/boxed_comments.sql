-- uses: listing_discounts
-- Each listing's comment count with the quartiles and fences of its discount group.
WITH boxes AS (
    SELECT discount > 0 AS is_discounted, quantile_cont(comments, [0.25, 0.5, 0.75]) AS q
    FROM listing_discounts
    GROUP BY ALL
)
SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence,
       comments BETWEEN low_fence AND high_fence AS inside
FROM listing_discounts JOIN boxes ON is_discounted = (discount > 0)
