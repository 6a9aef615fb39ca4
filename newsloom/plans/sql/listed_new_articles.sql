-- What one ingest pass adds, without the new ids, which the store is free to choose.
SELECT url, title, published_at, text, comment_count, false AS is_analyzed
FROM ingest_stream WHERE url IN (SELECT url FROM listing_links)
