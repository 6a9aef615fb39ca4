SELECT news_id, row_number() OVER (PARTITION BY news_id ORDER BY round(tfidf, 6) DESC, term)::INT AS rank, term, tfidf
FROM tfidf_weights WHERE term != '' QUALIFY rank <= 5
