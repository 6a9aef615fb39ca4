WITH watched AS (
    SELECT person_id, stems AS wanted, len(stems) AS n FROM persons JOIN stemmed_texts ON surname = text WHERE n > 0
), spans AS (
    SELECT news_id, n, unnest([stems[start + 1:start + n] FOR start IN range(len(stems))]) AS wanted
    FROM match_tokens, (SELECT DISTINCT n FROM watched)
), found AS (
    SELECT person_id, news_id, count(*) AS hits FROM spans JOIN watched USING (wanted, n) GROUP BY ALL
)
SELECT person_id,
    row_number() OVER (PARTITION BY person_id ORDER BY hits DESC, published_at DESC NULLS LAST, news_id)::INT AS rank,
    news_id, hits, hits * ln(((SELECT count(*) FROM news) + 1) / (count(*) OVER (PARTITION BY person_id) + 1)) AS score
FROM found JOIN news USING (news_id) QUALIFY rank <= 10
