-- uses: delivered_fields
WITH headers AS (
    SELECT file_id, string_split(regexp_split_to_array(csv_text, '\r?\n')[1], ',') AS header
    FROM order_files
    WHERE csv_text <> ''
), names AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM headers
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell
    FROM delivered_fields
    WHERE len(fields) = len(header)
)
SELECT file_id, position, column_name,
       CASE
           WHEN bool_and(cell SIMILAR TO '-?[0-9]+' AND try_cast(cell AS INT) IS NOT NULL)
               THEN 'int'
           WHEN bool_and(cell SIMILAR TO '-?[0-9]+' AND try_cast(cell AS BIGINT) IS NOT NULL)
               THEN 'bigint'
           WHEN bool_and(cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN') THEN 'double'
           WHEN bool_and(cell SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND cell NOT LIKE '0000%'
                         AND try_cast(cell AS DATE) IS NOT NULL) THEN 'date'
           WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS filled_values
FROM names LEFT JOIN (FROM cells WHERE cell IS NOT NULL) USING (file_id, position)
GROUP BY 1, 2, 3
