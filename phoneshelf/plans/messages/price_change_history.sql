-- uses: parse_variant_prices
WITH sighted AS (
    SELECT msg_offset, variant_pos, duong_dan, mau_sac, phien_ban_bo_nho, p.gia_moi, sent_at
    FROM explode_variants
    JOIN parse_variant_prices p USING (msg_offset, variant_pos)
    JOIN phone_messages USING (msg_offset)
    WHERE duong_dan IS NOT NULL
    QUALIFY variant_pos = min(variant_pos) OVER (PARTITION BY msg_offset, mau_sac, phien_ban_bo_nho)
), starts AS (
    SELECT *, row_number() OVER history AS place,
           count(*) OVER (PARTITION BY duong_dan, mau_sac, phien_ban_bo_nho) AS total
    FROM sighted
    WINDOW history AS (PARTITION BY duong_dan, mau_sac, phien_ban_bo_nho
                       ORDER BY sent_at, msg_offset)
    QUALIFY place = 1 OR gia_moi IS DISTINCT FROM lag(gia_moi) OVER history
)
SELECT msg_offset, variant_pos, duong_dan, mau_sac, phien_ban_bo_nho, gia_moi,
       sent_at AS valid_from,
       lead(sent_at) OVER periods AS valid_to,
       coalesce(lead(place) OVER periods, total + 1) - place AS sightings,
       gia_moi - lag(gia_moi) OVER periods AS price_change
FROM starts
WINDOW periods AS (PARTITION BY duong_dan, mau_sac, phien_ban_bo_nho ORDER BY place)
