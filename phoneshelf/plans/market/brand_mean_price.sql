SELECT hang_dien_thoai, count(*) AS listing_count, avg(gia_moi) AS mean_price,
       (row_number() OVER (ORDER BY avg(gia_moi) DESC, hang_dien_thoai))::INTEGER AS price_rank
FROM phone_listings
WHERE hang_dien_thoai IS NOT NULL AND gia_moi IS NOT NULL AND NOT contains(coalesce(ten, ''), 'cũ')
GROUP BY hang_dien_thoai
HAVING count(*) > 10
