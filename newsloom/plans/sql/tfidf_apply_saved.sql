WITH fitted AS (
    SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term)::INT - 1 AS term_index,
        ln(((SELECT count(*) FROM news WHERE is_analyzed) + 1) / (count(*) + 1)) AS idf
    FROM article_term_counts JOIN news USING (news_id) WHERE is_analyzed GROUP BY term QUALIFY term_index < 262144
)
SELECT news_id, term, term_index, tf, tf * idf AS tfidf
FROM article_term_counts JOIN news USING (news_id) JOIN fitted USING (term) WHERE is_analyzed IS NOT TRUE
