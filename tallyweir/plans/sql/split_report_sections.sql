WITH lines AS (
    SELECT report_id, unnest(pieces) AS line, generate_subscripts(pieces, 1)::INT AS line_no
    FROM (SELECT report_id, string_split(report_text, chr(10)) AS pieces FROM loan_reports)
), placed AS (
    SELECT *, max(line_no) FILTER (regexp_matches(line, '^## \d+\..')) OVER (PARTITION BY report_id ORDER BY line_no)
        AS header_no
    FROM lines
), parts AS (
    SELECT report_id, header_no AS line_no, 'section' AS kind, replace(arg_min(line, line_no), '##', '') AS head,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no > header_no), '') AS rest
    FROM placed WHERE header_no IS NOT NULL GROUP BY report_id, header_no
    UNION ALL
    SELECT report_id, line_no, 'field', split_part(line, ':', 1), line[instr(line, ':') + 1:]
    FROM placed WHERE header_no IS NULL AND contains(line, ':')
)
SELECT report_id, line_no, kind, regexp_replace(head, '^<WS>+|<WS>+$', '', 'g') AS title,
    regexp_replace(rest, '^<WS>+|<WS>+$', '', 'g') AS body
FROM parts
QUALIFY kind = 'section' OR line_no = max(line_no) OVER (PARTITION BY report_id, kind, title)
