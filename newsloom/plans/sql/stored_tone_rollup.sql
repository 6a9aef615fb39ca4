SELECT label, coalesce(kind, 'all') AS kind, coalesce(period, 'all') AS month, count(*) AS entries, avg(score) AS mean_score
FROM (
    SELECT label, kind, score, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS period
    FROM stored_tone_entries LEFT JOIN news USING (news_id)
) dated GROUP BY label, ROLLUP (dated.kind, period)
