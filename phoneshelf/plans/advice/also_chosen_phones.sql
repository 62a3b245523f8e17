WITH chosen AS (
    SELECT shopper_id, duong_dan, count(*) OVER (PARTITION BY duong_dan) AS shoppers
    FROM shopper_choices
    WHERE shopper_id IS NOT NULL AND duong_dan IN (SELECT duong_dan FROM phone_listings)
    GROUP BY shopper_id, duong_dan
), partners AS (
    SELECT a.duong_dan, a.shoppers, b.duong_dan AS other_url, b.shoppers AS other_shoppers,
           count(*) AS shared_shoppers
    FROM chosen AS a JOIN chosen AS b USING (shopper_id)
    WHERE a.duong_dan <> b.duong_dan
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT duong_dan,
       row_number() OVER (
           PARTITION BY duong_dan
           ORDER BY shared_shoppers * shared_shoppers / other_shoppers DESC, shared_shoppers DESC,
                    other_url
       )::INTEGER AS other_rank,
       other_url, shared_shoppers, shared_shoppers / sqrt(shoppers * other_shoppers) AS affinity
FROM partners
QUALIFY other_rank <= 5
