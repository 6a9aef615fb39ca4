SELECT kind, entity,
    row_number() OVER (PARTITION BY kind, entity ORDER BY round(sum(tfidf), 6) DESC, term)::INT AS rank,
    term, sum(tfidf) AS weight, count(*) AS articles
FROM entity_articles JOIN tfidf_weights USING (news_id) WHERE term != ''
GROUP BY kind, entity, term QUALIFY rank <= 10
