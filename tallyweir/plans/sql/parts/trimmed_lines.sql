SELECT DISTINCT account_id, source_file, product, page_no, line_no,
    regexp_replace(coalesce(line_text, ''), '^<WS>+|<WS>+$', '', 'g') AS line
FROM statement_lines
