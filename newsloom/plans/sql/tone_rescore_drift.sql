WITH stored AS (
    SELECT sentence_id, kind, sentence, first(label ORDER BY round(score, 6) DESC, label) AS old_label
    FROM stored_tone_entries GROUP BY ALL
)
SELECT kind, old_label, label AS new_label, count(*) AS n_sentences,
    count(*) / sum(count(*)) OVER (PARTITION BY kind, old_label) AS share
FROM stored JOIN text_tone ON text = coalesce(sentence, '') AND rank = 1 GROUP BY kind, old_label, label
