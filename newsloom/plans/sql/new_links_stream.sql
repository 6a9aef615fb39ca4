SELECT url, fetch_id, pos, fetched_at FROM link_sightings WHERE url NOT IN (SELECT url FROM news)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id, pos) = 1
