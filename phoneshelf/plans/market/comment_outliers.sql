-- uses: boxed_comments
SELECT row_id, is_discounted, comments AS so_luong_binh_luan,
       if(comments < low_fence, 'low', 'high') AS side,
       if(comments < low_fence, low_fence, high_fence) AS fence
FROM boxed_comments
WHERE NOT inside
