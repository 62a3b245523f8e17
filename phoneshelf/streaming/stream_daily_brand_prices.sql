-- uses: clean_listings
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS crawl_day, hang_dien_thoai,
       count(*) AS listing_count, count(gia_moi) AS priced_count,
       min(gia_moi) AS min_price, max(gia_moi) AS max_price, avg(gia_moi) AS mean_price,
       count(*) FILTER (gia_cu > gia_moi) AS discounted_count
FROM clean_listings JOIN phone_messages USING (msg_offset)
GROUP BY ALL
