WITH gaps AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY kind, entity ORDER BY published_at) AS gap
    FROM entity_articles WHERE published_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 48 HOURS) OVER (PARTITION BY kind, entity ORDER BY published_at) AS episode
    FROM gaps
)
SELECT kind, entity, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS articles
FROM numbered GROUP BY kind, entity, episode
