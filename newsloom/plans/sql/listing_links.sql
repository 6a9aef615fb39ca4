WITH items AS (
    SELECT page, n, until, row_number() OVER (PARTITION BY page ORDER BY n)::INT - 1 AS pos
    FROM page_elements WHERE source = 'listing' AND tag = 'div' AND 'item' IN classes
), targets AS (
    SELECT i.page AS fetch_id, pos, list(href ORDER BY a.n)[2] AS href
    FROM items i JOIN page_elements a ON a.page = i.page AND a.n BETWEEN i.n AND i.until
    WHERE source = 'listing' AND tag = 'a' GROUP BY ALL
)
SELECT fetch_id, pos, polls.url AS listing_url, CASE
    WHEN href LIKE 'http://%' OR href LIKE 'https://%' THEN href
    WHEN href LIKE '/%' AND href NOT LIKE '/online/%' THEN regexp_extract(polls.url, '^\w+://[^/]*') || href
    ELSE polls.url || replace(href, '/online/', '')
END AS url
FROM targets JOIN (SELECT DISTINCT fetch_id, url FROM listing_pages) polls USING (fetch_id)
WHERE href IS NOT NULL
