SELECT * FROM listing_links JOIN (SELECT DISTINCT fetch_id, fetched_at FROM listing_pages) USING (fetch_id)
