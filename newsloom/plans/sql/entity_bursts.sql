WITH daily AS (
    SELECT kind, entity, published_at::DATE AS day, count(*) AS articles
    FROM entity_articles WHERE published_at IS NOT NULL GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.articles), 0)::BIGINT AS previous_articles,
    d.articles >= 3 AND 7 * d.articles >= previous_articles AS is_burst
FROM daily d LEFT JOIN daily e ON e.kind = d.kind AND e.entity = d.entity AND d.day - e.day BETWEEN 1 AND 28
GROUP BY d.kind, d.entity, d.day, d.articles
