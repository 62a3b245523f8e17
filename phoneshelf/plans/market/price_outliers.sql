-- uses: prices_by_memory
SELECT attribute, row_id, attribute_value, gia_moi, if(gia_moi < low_fence, 'low', 'high') AS side,
       if(gia_moi < low_fence, low_fence, high_fence) AS fence
FROM prices_by_memory
WHERE NOT inside
