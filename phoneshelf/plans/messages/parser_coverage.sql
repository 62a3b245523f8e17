-- uses: parse_screen, parse_battery
WITH readings AS (
    SELECT crawl_day,
           unnest(['kich_thuoc_man_hinh', 'tan_so_quet', 'do_sang_man_hinh', 'dung_luong_pin',
                   'cong_suat_sac']) AS attribute,
           unnest([man_hinh, man_hinh, man_hinh, t.dung_luong_pin, t.dung_luong_pin]) AS source,
           unnest([kich_thuoc_man_hinh, tan_so_quet, do_sang_man_hinh, b.dung_luong_pin,
                   cong_suat_sac]) AS reading
    FROM decoded_messages
    JOIN pick_spec_fields t USING (msg_offset)
    JOIN parse_screen USING (msg_offset)
    JOIN parse_battery b USING (msg_offset)
)
SELECT crawl_day, attribute,
       count(*) FILTER (source IS NULL) AS absent_count,
       count(reading) AS parsed_count,
       count(source) FILTER (reading IS NULL) AS unparsed_count
FROM readings
GROUP BY ALL
