SELECT regexp_extract(url, '://([^/]*)', 1) AS host, fetched_at::DATE AS day, count(*) AS fetches,
    count(*) FILTER (error IS NULL) AS accepted,
    count(*) FILTER (error = 'no_html') AS no_html,
    count(*) FILTER (error = 'no_title') AS no_title,
    count(*) FILTER (error = 'bad_date') AS bad_date,
    count(*) FILTER (error = 'bad_comments') AS bad_comments,
    count(*) FILTER (error IS NULL AND text = '') AS empty_body,
    count(error) / count(*) AS reject_rate
FROM article_records GROUP BY ALL
