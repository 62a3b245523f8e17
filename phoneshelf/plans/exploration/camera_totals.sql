WITH texts AS (
    SELECT row_id, side,
           regexp_replace(text, '(?s)^[\s\pZ]*\[(.*)\][\s\pZ]*$', '\1') || ',' AS pieces
    FROM phone_listings
    UNPIVOT INCLUDE NULLS (text FOR side IN (do_phan_giai_cam_sau, do_phan_giai_cam_truoc))
), lists AS (
    SELECT row_id, side,
           if(regexp_full_match(pieces, '([\s\pZ]*\d+(\.\d+)?[\s\pZ]*,)+'),
              regexp_extract_all(pieces, '[\d.]+'), [])::DOUBLE[] AS numbers
    FROM texts
)
SELECT row_id, rear.numbers AS rear_list, front.numbers AS front_list,
       coalesce(list_sum(rear_list), 0) AS rear_total,
       coalesce(list_sum(front_list), 0) AS front_total
FROM lists rear JOIN lists front USING (row_id)
WHERE rear.side = 'do_phan_giai_cam_sau' AND front.side = 'do_phan_giai_cam_truoc'
