-- uses: flagged_debits, investigated_cases
SELECT account_id, count(*) AS total_flagged, count(case_rank) AS investigated,
    count(*) FILTER (suspicion = 'HIGH') AS high_count, count(*) FILTER (action <> 'MONITOR') AS review_count,
    format('Looked into {} of {} flagged debits: {} highly suspicious, {} to review or audit.',
        investigated, total_flagged, high_count, review_count) AS summary
FROM flagged_debits LEFT JOIN investigated_cases USING (account_id, entry_id)
GROUP BY account_id
