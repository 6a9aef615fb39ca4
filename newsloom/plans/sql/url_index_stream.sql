WITH stored AS (
    SELECT url, min(fetched_at) AS stored_at FROM article_records WHERE error IS NULL GROUP BY url
), shown AS (
    SELECT fetch_id, url, min(pos) AS pos,
        bool_or(url IN (SELECT url FROM news) OR coalesce(stored_at < fetched_at, false)) AS known
    FROM link_sightings LEFT JOIN stored USING (url) GROUP BY fetch_id, url
)
SELECT fetch_id, fetched_at, (count(*) FILTER (known))::INT AS n_known,
    coalesce(list(url ORDER BY pos) FILTER (NOT known), []) AS to_fetch
FROM (SELECT DISTINCT fetch_id, fetched_at FROM listing_pages) LEFT JOIN shown USING (fetch_id)
GROUP BY fetch_id, fetched_at
