WITH judged AS (
    SELECT sentence_id,
        first_value(sentence_id) OVER (
            PARTITION BY s.news_id, kind, sentence ORDER BY s.is_analyzed IS NOT TRUE, sentence_id
        ) AS best,
        CASE WHEN n.news_id IS NULL THEN 'orphan' WHEN NOT n.is_analyzed THEN 'unfinished'
             WHEN best != sentence_id THEN 'duplicate' ELSE 'keep' END AS verdict
    FROM mention_sentences s LEFT JOIN news n ON n.news_id = s.news_id
)
SELECT sentence_id, verdict, if(verdict IN ('duplicate', 'keep'), best, NULL) AS kept_id FROM judged
