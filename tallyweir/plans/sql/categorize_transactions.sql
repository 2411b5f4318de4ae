-- uses: clean_transactions, winning_corrections
WITH matches AS (
    SELECT entry_id, arg_min(outcome, rule_no) FILTER (rule_set = 'category') AS by_keyword,
        arg_max(outcome, rule_no) FILTER (rule_set = 'correction') AS by_pattern
    FROM (SELECT entry_id, upper(description) AS text FROM clean_transactions), keyword_rules
    WHERE rule_set IN ('category', 'correction')
        AND if(regexp_full_match(match_expr, '[\pL ]*'), contains(text, match_expr), regexp_matches(text, match_expr))
    GROUP BY entry_id
)
SELECT c.*, coalesce(by_keyword, 'OTHER') AS rule_category, coalesce(by_hand, by_pattern, rule_category) AS category,
    CASE WHEN by_hand IS NOT NULL THEN 'hand' WHEN category <> rule_category THEN 'pattern' ELSE 'none' END
        AS corrected_by
FROM clean_transactions c LEFT JOIN matches USING (entry_id) LEFT JOIN winning_corrections USING (account_id, tx_id)
