SELECT seen.url, first_seen, fetch_id AS page_fetch_id,
    (epoch_us(fetched_at) - epoch_us(first_seen)) // 1000000 AS lag_seconds
FROM (SELECT url, min(fetched_at) AS first_seen FROM link_sightings GROUP BY url) seen
LEFT JOIN article_pages page
    ON page.url = seen.url AND html IS NOT NULL AND fetched_at BETWEEN first_seen AND first_seen + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY seen.url ORDER BY fetched_at, fetch_id) = 1
