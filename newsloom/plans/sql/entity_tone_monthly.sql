SELECT kind, entity, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS month,
    count(*) AS n_sentences, count(DISTINCT news_id) AS articles,
    count(*) FILTER (label = 'positive') AS n_positive, count(*) FILTER (label = 'negative') AS n_negative,
    avg(positive) AS mean_positive, avg(negative) AS mean_negative
FROM entity_sentence_tone GROUP BY ALL
