-- Holds for valid UTF-8; DuckDB has no decoding that puts U+FFFD in place of invalid bytes.
SELECT msg_offset, sent_at, try(decode(msg_key)) AS key_text, try(decode(payload)) AS payload_text,
       coalesce(json_valid(payload_text), false) AS is_json
FROM phone_messages
