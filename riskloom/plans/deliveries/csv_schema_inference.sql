-- The narrowest type of every column of every file.
WITH split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        END AS quoted,
        list_transform(quoted, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS plain
    FROM bureau_csv_lines
),
lines AS (
    SELECT
        *,
        list_transform(
            plain, lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f)
        ) AS fields
    FROM split
),
headers AS (
    SELECT file_id, min(line_id) AS header_id, string_split(arg_min(line_text, line_id), ',')
        AS names
    FROM lines
    GROUP BY file_id
),
named AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_id, line_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell
    FROM lines JOIN headers USING (file_id)
    WHERE line_id > header_id AND line_text <> '' AND len(fields) = len(names)
),
counted AS (
    SELECT
        file_id,
        position,
        column_name,
        count(line_id) AS records,
        count(cell) AS present,
        count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?[0-9]+') AS integers,
        count(*) FILTER (
            cell SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf'
        ) AS numbers
    FROM named LEFT JOIN cells USING (file_id, position)
    GROUP BY file_id, position, column_name
)
SELECT
    file_id,
    position,
    column_name,
    CASE
        WHEN records > 0 AND integers = records THEN 'bigint'
        WHEN numbers = present THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    records AS record_count,
    records - present AS missing_count
FROM counted
