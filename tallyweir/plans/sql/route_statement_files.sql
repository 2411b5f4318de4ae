WITH places AS (
    SELECT account_id, source_file, page_no, line_no AS place, 'line' AS kind, line_text
    FROM statement_lines WHERE product = 'checking'
    UNION
    SELECT account_id, source_file, page_no, row_no, 'grid', NULL FROM statement_grids
)
SELECT account_id, source_file,
    CASE WHEN bool_or(page_no = 1 AND contains(line_text, 'DETAIL DES OPERATIONS')) THEN 'text'
        WHEN bool_or(page_no = 1 AND kind = 'grid') THEN 'grid' ELSE 'none' END AS layout,
    coalesce(try_cast(regexp_extract(source_file, '(\d{4})\d{4}-', 1) AS INT), 2022) AS statement_year,
    max(page_no) AS page_count,
    count(*) FILTER (kind = 'line') AS line_count,
    count(*) FILTER (kind = 'grid') AS grid_row_count
FROM places
GROUP BY account_id, source_file
