-- uses: valid_rows
SELECT *, payer IN (SELECT outcome FROM keyword_rules WHERE rule_set = 'employer') AS is_employer
FROM (
    SELECT *, coalesce((
        SELECT arg_min(outcome, rule_no) FROM keyword_rules
        WHERE rule_set IN ('employer', 'payer') AND regexp_matches(upper(description), match_expr)
    ), 'Autre') AS payer
    FROM valid_rows WHERE tx_type = 'CREDIT' AND credit IS NOT NULL
)
