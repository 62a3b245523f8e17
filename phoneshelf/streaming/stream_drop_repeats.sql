SELECT min(msg_offset) AS msg_offset, (sent_at AT TIME ZONE 'UTC')::DATE AS crawl_day,
       count(*) AS copies, octet_length(payload)::INTEGER AS payload_bytes
FROM phone_messages
WHERE payload IS NOT NULL
GROUP BY crawl_day, payload
