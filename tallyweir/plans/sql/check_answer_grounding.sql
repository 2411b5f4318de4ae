WITH answers AS (
    SELECT DISTINCT message_id, account_id, lower(coalesce(message_body, '')) AS body, tools_used,
        [f FOR f IN coalesce(tool_figures, []) IF f.figure_value > 0] AS given
    FROM advisor_messages WHERE speaker = 'assistant'
), cited AS (
    SELECT message_id, replace(unnest(regexp_extract_all(body, '\d[\d,]*(?:\.\d+)?')), ',', '')::DOUBLE AS figure
    FROM answers
), entries AS (
    SELECT message_id, figure_value, [replace(n, ',', '')::DOUBLE FOR n IN regexp_extract_all(
        substr(body, nullif(instr(body, lower(figure_name)), 0) + length(figure_name), 150), '\d[\d,]*(?:\.\d+)?'
    ) IF replace(n, ',', '')::DOUBLE >= 10][1] AS found
    FROM (SELECT message_id, body, unnest(given, recursive := true) FROM answers)
)
SELECT message_id, account_id, has_figure,
    CASE WHEN has_figure AND len(tools_used) > 0 THEN 'HIGH' WHEN has_figure THEN 'MEDIUM' ELSE 'LOW' END AS confidence,
    message_id IN (
        SELECT message_id FROM cited JOIN entries USING (message_id)
        WHERE figure >= 10 AND round(abs(figure - figure_value) / figure_value, 12) <= 0.2
    ) AS grounded,
    (SELECT count(*)::INT FROM entries e
        WHERE e.message_id = a.message_id AND round(abs(found - figure_value) / figure_value, 12) > 0.15)
        AS misquote_count
FROM (SELECT *, message_id IN (SELECT message_id FROM cited WHERE figure >= 10) AS has_figure FROM answers) a
