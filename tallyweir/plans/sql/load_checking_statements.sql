-- uses: parse_text_statements, parse_grid_statements
SELECT * FROM (
    SELECT * RENAME (row_no AS position_no) FROM parse_grid_statements
    UNION ALL BY NAME
    SELECT * RENAME (line_no AS position_no), 1 AS item_no FROM parse_text_statements
)
WHERE date_operation BETWEEN DATE '2020-01-01' AND DATE '2028-01-01'
    AND NOT regexp_full_match(description, '<WS>*') AND isfinite(amount)
