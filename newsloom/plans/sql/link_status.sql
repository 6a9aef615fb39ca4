SELECT url,
    CASE WHEN url IN (SELECT url FROM news) THEN 'stored' WHEN fetches > 0 THEN 'fetched' ELSE 'to_fetch' END AS status,
    sightings, first_seen, last_seen, coalesce(fetches, 0) AS fetches
FROM (
    SELECT url, count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM link_sightings GROUP BY url
) LEFT JOIN (SELECT url, count(DISTINCT fetch_id) AS fetches FROM article_pages GROUP BY url) USING (url)
