-- uses: trimmed_lines
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM keyword_rules WHERE rule_set = 'savings_skip' AND regexp_matches(upper(line), match_expr)
    ) AS skipped
    FROM trimmed_lines WHERE product = 'savings'
), matched AS (
    SELECT *,
        lead(if(skipped OR regexp_matches(line, '^\d\d/\d\d') OR length(line) NOT BETWEEN 1 AND 59, NULL, line))
            OVER (PARTITION BY account_id, source_file ORDER BY page_no, line_no) AS note,
        regexp_extract(line, '^(\d\d)/(\d\d)<WS>+([^\t-\r\x{85}\p{Z}].*?)<WS>+\d{7}<WS>+'
            || '\d\d/\d\d<WS>+\d\d/\d\d<WS>+((?:[-\d,]|<WS>)+)', ['dd', 'mm', 'title', 'digits']) AS coded,
        regexp_extract(line, '^(\d\d)/(\d\d)<WS>+([^\t-\r\x{85}\p{Z}].*?)<WS>+'
            || '\d\d/\d\d<WS>+\d\d/\d\d<WS>+((?:[-\d,]|<WS>)+)', ['dd', 'mm', 'title', 'digits']) AS plain
    FROM marked
), fields AS (
    SELECT *, if(coded.dd <> '', coded, plain) AS f,
        try_cast(regexp_extract(source_file, '(?:^|\D)(20\d\d)\d{4}-', 1) AS INT) AS closing_year,
        regexp_extract(translate(f['digits'], ',- ', '.'), '^<WS>*(\d+\.?\d*|\.\d+)<WS>*$', 1) AS number
    FROM matched WHERE NOT skipped
)
SELECT account_id, source_file, page_no, line_no,
    try_cast((closing_year - (f.mm >= '09')::INT) || '-' || f.mm || '-' || f.dd AS DATE) AS movement_date,
    if(f.title ILIKE '%INTERETS%', 'INTERETS LIVRET A', concat_ws(' | ', f.title, note)) AS description,
    f.title AS short_label,
    try_cast(number AS DOUBLE) * if(regexp_matches(f.digits, '^<WS>*-'), -1, 1) AS amount,
    if(amount > 0, 'CREDIT', 'DEBIT') AS tx_type
FROM fields
WHERE movement_date IS NOT NULL AND amount IS NOT NULL
