-- One row per data line; fields is null where the quoting is broken.
WITH files AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM order_files
), lines AS (
    SELECT file_id, file_name, arrived_at, string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM files
)
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
           )
       END AS fields
FROM lines
WHERE line_no > 1 AND line_text <> ''
