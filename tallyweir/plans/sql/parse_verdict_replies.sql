WITH replies AS (
    SELECT *, coalesce(reply_text, '') AS text, regexp_extract(text,
        '(?is)\{<WS>*"suspicion"<WS>*:<WS>*"(HIGH|MEDIUM|LOW)".*?"action"<WS>*:<WS>*"([\pL\pN_]+)"'
        || '.*?"reason"<WS>*:<WS>*"([^"]+)"', ['grade', 'step', 'why']) AS j,
        CASE WHEN j['grade'] <> '' THEN 'json'
            WHEN contains(text, '"name"') AND contains(text, '"arguments"') THEN 'tool_call' ELSE 'keywords' END
            AS parsed_as,
        parsed_as <> 'json'
            OR upper(j['step']) IN ('FLAG_FOR_AUDIT', 'REVIEW', 'MONITOR') AND regexp_matches(j['why'], '\p{Nd}')
            AS is_valid
    FROM verdict_replies
)
SELECT reply_id, account_id, tx_id, parsed_as,
    CASE WHEN parsed_as = 'tool_call' OR NOT is_valid THEN 'MEDIUM' WHEN parsed_as = 'json' THEN upper(j['grade'])
        WHEN text ILIKE '%HIGH%' THEN 'HIGH' WHEN text ILIKE '%MEDIUM%' THEN 'MEDIUM' ELSE 'LOW' END AS suspicion,
    CASE WHEN parsed_as = 'tool_call' OR NOT is_valid THEN 'REVIEW' WHEN parsed_as = 'json' THEN upper(j['step'])
        WHEN text ILIKE '%FLAG%' THEN 'FLAG_FOR_AUDIT' WHEN text ILIKE '%REVIEW%' THEN 'REVIEW' ELSE 'MONITOR' END
        AS action,
    CASE parsed_as WHEN 'json' THEN j['why'] WHEN 'keywords' THEN format('EUR{} — {}',
        round_even(amount_eur, 0)::BIGINT, regexp_replace(left(text, 150), '^<WS>+|<WS>+$', '', 'g')) END AS reason,
    is_valid
FROM replies
