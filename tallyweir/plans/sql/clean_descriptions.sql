-- uses: clean_transactions
WITH without_codes AS (
    SELECT entry_id, account_id, regexp_replace(coalesce(array_to_string([
        piece FOR piece IN regexp_extract_all(upper(description), '[\pL\pN_]+|[^\pL\pN_]+')
        IF NOT regexp_full_match(piece, '[A-Z0-9]{6,}')
    ], ''), ''), 'CB\*+\d+', '', 'g') AS text
    FROM clean_transactions
)
SELECT entry_id, account_id, trim(regexp_replace(coalesce(array_to_string([
    piece FOR piece IN regexp_extract_all(text, '[\pL\pN_]+|[^\pL\pN_]+') IF NOT regexp_full_match(piece, '\d{2,5}')
], ''), ''), '<WS>+', ' ', 'g')) AS description_clean
FROM without_codes
