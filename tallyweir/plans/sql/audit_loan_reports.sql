-- uses: split_report_sections, check_report_numbers
SELECT *, len(missing_sections) = 0 AND warning_count = 0 AS passed
FROM (
    SELECT report_id, account_id,
        [title[4]::INT FOR title IN [
            '## 1. EXECUTIVE SUMMARY', '## 2. RISK DECISION RATIONALE', '## 3. POSITIVE FINANCIAL SIGNALS',
            '## 4. AREAS REQUIRING IMPROVEMENT', '## 5. FINAL RECOMMENDATION'
        ] IF NOT contains(coalesce(report_text, ''), title)] AS missing_sections,
        (SELECT count(*)::INT FROM split_report_sections s WHERE s.report_id = r.report_id AND kind = 'section')
            AS section_count,
        (SELECT count(*)::INT FROM check_report_numbers c WHERE c.report_id = r.report_id) AS numbers_checked,
        (SELECT count(*)::INT FROM check_report_numbers c WHERE c.report_id = r.report_id AND misquoted)
            AS warning_count
    FROM loan_reports r
)
