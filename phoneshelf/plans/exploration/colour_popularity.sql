-- uses: base_colours
SELECT colour, count(*) AS listing_count,
       (row_number() OVER (ORDER BY count(*) DESC, colour))::INTEGER AS popularity_rank,
       popularity_rank <= 5 AS is_top_five
FROM base_colours
WHERE colour IS NOT NULL
GROUP BY colour
