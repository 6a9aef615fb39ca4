SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS doc_freq,
    ln(((SELECT count(*) FROM news) + 1) / (count(*) + 1)) AS idf
FROM article_term_counts GROUP BY term
