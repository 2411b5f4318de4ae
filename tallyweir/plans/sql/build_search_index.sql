-- uses: term_vectors
SELECT * FROM term_vectors WHERE collection <> 'questions'
