WITH keyed AS (
    SELECT news_id, name, array_to_string(stems[pos + 1:pos + n_tokens], ' ') AS name_key,
        count(*) OVER (PARTITION BY name) AS uses
    FROM name_shapes JOIN match_tokens USING (news_id, sent_no)
)
SELECT name_key, first(name ORDER BY uses DESC, name) AS name, count(*) AS mentions,
    count(DISTINCT news_id) AS articles, count(DISTINCT name) AS spellings
FROM keyed GROUP BY name_key
