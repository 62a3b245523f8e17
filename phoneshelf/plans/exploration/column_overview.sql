-- Each column's type, number of values and of distinct values, and smallest most frequent value.
WITH cells AS (
    SELECT column_name, cell.text AS text,
           replace(replace(lower(cell.kind), 'varchar', 'string'), 'integer', 'int') AS kind
    FROM (
        SELECT {
            kind: typeof(COLUMNS(* EXCLUDE row_id)), text: COLUMNS(* EXCLUDE row_id)::VARCHAR
        } AS '\0'
        FROM phone_listings
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT column_name, kind, text, count(text) AS weight,
           CASE WHEN kind NOT IN ('string', 'boolean') THEN text::DOUBLE END AS number
    FROM cells
    GROUP BY ALL
)
SELECT column_name, kind AS data_type, sum(weight)::BIGINT AS value_count,
       count(text) AS distinct_count,
       first(text ORDER BY weight DESC, number, text) AS top_value,
       max(weight) AS top_count
FROM counts
GROUP BY ALL
