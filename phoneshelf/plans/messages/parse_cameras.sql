-- uses: pick_spec_fields
SELECT msg_offset,
       regexp_extract_all(coalesce(camera_sau, ''), '(?i)(\d+(\.\d+)?)[\s\pZ]*MP', 1)::DOUBLE[]
           AS do_phan_giai_cam_sau,
       regexp_extract_all(coalesce(camera_truoc, ''), '(?i)(\d+(\.\d+)?)[\s\pZ]*MP', 1)::DOUBLE[]
           AS do_phan_giai_cam_truoc
FROM pick_spec_fields
