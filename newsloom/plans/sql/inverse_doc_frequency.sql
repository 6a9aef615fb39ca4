SELECT term, count(*) AS doc_freq, ln(((SELECT count(*) FROM news) + 1) / (count(*) + 1)) AS idf
FROM article_term_counts JOIN term_vocabulary USING (term) GROUP BY term
