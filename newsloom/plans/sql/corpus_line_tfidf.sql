WITH counts AS (
    SELECT id AS line_no, word AS term, count(*) AS tf FROM document_words WHERE unit = 'line' AND NOT is_stop GROUP BY ALL
), fitted AS (
    SELECT term, ln(((SELECT count(*) FROM corpus_lines) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 262144
)
SELECT line_no, term, tf, tf * idf AS tfidf FROM counts JOIN fitted USING (term)
