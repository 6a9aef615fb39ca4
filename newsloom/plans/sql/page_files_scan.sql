SELECT page_id, html, strlen(html) AS n_bytes FROM pages WHERE html != ''
