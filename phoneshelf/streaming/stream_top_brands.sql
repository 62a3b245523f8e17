-- uses: clean_listings
WITH products AS (
    SELECT hang_dien_thoai, so_luong_binh_luan
    FROM clean_listings JOIN phone_messages USING (msg_offset)
    WHERE duong_dan IS NOT NULL AND so_luong_binh_luan IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY duong_dan ORDER BY sent_at DESC, msg_offset DESC) = 1
), totals AS (
    SELECT hang_dien_thoai, count(*) AS product_count,
           sum(so_luong_binh_luan)::BIGINT AS comment_total
    FROM products
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY comment_total DESC, hang_dien_thoai))::INTEGER AS brand_rank, *
FROM totals
QUALIFY brand_rank <= 10
