WITH votes AS (
    SELECT news_id, label, count(DISTINCT sent_no) AS n FROM entity_sentence_tone GROUP BY ALL
), tones AS (
    SELECT news_id, first(label ORDER BY n DESC, label) AS label FROM votes GROUP BY news_id
)
SELECT coalesce(label, 'none') AS tone, count(*) AS articles, count(comment_count) AS counted,
    avg(comment_count) AS mean_comments, median(comment_count::DOUBLE) AS median_comments, max(comment_count) AS max_comments
FROM news LEFT JOIN tones USING (news_id) GROUP BY ALL
