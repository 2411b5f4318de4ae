-- uses: trimmed_lines, route_statement_files
WITH lines AS (
    SELECT *, min(line_no) FILTER (regexp_matches(line, '(?i)^(\d\d/\d\d<WS>|SOLDE<WS>|TOTAL<WS>|RECAPITULATIF)'))
        OVER (PARTITION BY account_id, source_file, page_no ORDER BY line_no
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS stop_no
    FROM trimmed_lines JOIN route_statement_files USING (account_id, source_file)
    WHERE product = 'checking' AND layout = 'text'
), matched AS (
    SELECT *, unnest(regexp_extract(line,
        '^(\d\d/\d\d)<WS>+(.+?)<WS>+(\d\d/\d\d)<WS>+(\d\d/\d\d)<WS>+([+-]?)<WS>*((?:\d|<WS>)+,\d\d)',
        ['booked', 'title', 'operated', 'valued', 'sign', 'digits']))
    FROM lines
), movements AS (
    SELECT *,
        replace(regexp_replace(digits, '^<WS>+', ''), ' ', '') AS packed,
        try_cast(replace(packed, ',', '.') AS DOUBLE) AS money,
        concat_ws(' ', regexp_replace(title, '^<WS>+|<WS>+$', '', 'g'), (
            SELECT string_agg(n.line, ' ' ORDER BY n.line_no) FROM lines n
            WHERE n.account_id = m.account_id AND n.source_file = m.source_file AND n.page_no = m.page_no
                AND n.line_no > m.line_no AND n.line_no < coalesce(m.stop_no, 2147483647) AND n.line <> ''
        )) AS description
    FROM matched m
    WHERE booked <> ''
), typed AS (
    SELECT *, sign = '+' OR sign = '' AND EXISTS (
        SELECT 1 FROM keyword_rules WHERE rule_set = 'credit_hint' AND regexp_matches(upper(description), match_expr)
    ) AS incoming
    FROM movements
    WHERE regexp_full_match(packed, '\d*,\d\d')
)
SELECT account_id, source_file, page_no, line_no,
    try_strptime(booked || '/' || statement_year, '%d/%m/%Y')::DATE AS date_compta,
    try_strptime(operated || '/' || statement_year, '%d/%m/%Y')::DATE AS date_operation,
    try_strptime(valued || '/' || statement_year, '%d/%m/%Y')::DATE AS date_valeur,
    description, if(incoming, NULL, money) AS debit, if(incoming, money, NULL) AS credit,
    if(incoming, money, -money) AS amount, if(incoming, 'CREDIT', 'DEBIT') AS tx_type
FROM typed
