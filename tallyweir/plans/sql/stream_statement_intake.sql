-- uses: parse_text_statements
SELECT * FROM parse_text_statements
