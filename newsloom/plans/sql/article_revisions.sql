WITH changes AS (
    SELECT *, [title, text] IS DISTINCT FROM lag([title, text]) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM article_records WHERE error IS NULL
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id))::INT AS version FROM changes
)
SELECT url, version, title, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY url ORDER BY version) AS valid_to,
    count(*) AS fetches, max(comment_count) AS max_comments
FROM numbered GROUP BY url, version, title
