-- uses: route_statement_files
WITH grid_rows AS (
    SELECT DISTINCT account_id, source_file, page_no, row_no, statement_year,
        [[regexp_replace(e, '^<WS>+|<WS>+$', '', 'g') FOR e IN string_split(coalesce(cells[c], ''), chr(10))]
            FOR c IN range(1, 7)] AS entries
    FROM statement_grids JOIN route_statement_files USING (account_id, source_file)
    WHERE layout = 'grid' AND len(cells) >= 4
), kept AS (
    SELECT *,
        [[e FOR e IN entries[c] IF regexp_full_match(e, '\d\d/\d\d')] FOR c IN [1, 3, 4]] AS dates,
        [[replace(e, ' ', '') FOR e IN entries[c] IF regexp_full_match(e, '(\d|<WS>)+,\d\d')] FOR c IN [5, 6]] AS sums,
        [e FOR e IN entries[2] IF e <> '' AND NOT regexp_matches(e, '(?i)^(SOLDE<WS>|TOTAL<WS>|\d\d/\d\d/\d{4})')]
            AS texts
    FROM grid_rows
), items AS (
    SELECT *, greatest(1, len(texts) // len(dates[1])) AS portion,
        [try_strptime(coalesce(d[i], dates[1][i]) || '/' || statement_year, '%d/%m/%Y')::DATE FOR d IN dates] AS days,
        [try_cast(replace(regexp_extract(s[i], '^\d+,\d\d$'), ',', '.') AS DOUBLE) FOR s IN sums] AS sides
    FROM kept, unnest(range(1, len(dates[1]) + 1)) AS numbers(i)
)
SELECT account_id, source_file, page_no, row_no, i::INT AS item_no,
    days[1] AS date_compta, days[2] AS date_operation, days[3] AS date_valeur,
    coalesce(array_to_string(texts[(i - 1) * portion + 1:if(i = len(dates[1]), len(texts), i * portion)], ' | '), '')
        AS description,
    sides[1] AS debit, sides[2] AS credit, round(coalesce(credit, 0) - coalesce(debit, 0), 2) AS amount,
    CASE WHEN debit > 0 AND credit > 0 THEN 'BOTH' WHEN credit > 0 THEN 'CREDIT' WHEN debit > 0 THEN 'DEBIT'
        ELSE 'UNKNOWN' END AS tx_type
FROM items
