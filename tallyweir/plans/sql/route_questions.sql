SELECT DISTINCT message_id, chat_id, account_id,
    coalesce((
        SELECT list(outcome ORDER BY first_rule) FROM (
            SELECT outcome, min(rule_no) AS first_rule FROM keyword_rules
            WHERE rule_set = 'intent' AND regexp_matches(upper(message_body), match_expr) GROUP BY outcome
        )
    ), ['general']) AS intents,
    if(list_has_any(regexp_extract_all(lower(message_body), '[\pL\pN_]+'), string_split(
        'je mon ma mes le la les de du des est sont avec pour dans sur par en un une '
        || 'pourquoi comment quand quel quelle combien puis peux dois peut doit', ' '
    )), 'français', 'English') AS language
FROM advisor_messages
WHERE speaker = 'user' AND NOT regexp_full_match(message_body, '<WS>*')
