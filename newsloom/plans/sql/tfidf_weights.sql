SELECT news_id, term, tf, tf * idf AS tfidf FROM article_term_counts JOIN inverse_doc_frequency USING (term)
