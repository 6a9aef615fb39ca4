WITH dated AS (
    SELECT news_id, date_trunc('week', published_at)::DATE AS week FROM news WHERE published_at IS NOT NULL
), weeks AS (
    SELECT week, count(*) AS total FROM dated GROUP BY week
), weekly AS (
    SELECT week, term, count(*) AS articles FROM dated JOIN article_term_counts USING (news_id) WHERE term != '' GROUP BY ALL
), compared AS (
    SELECT t.*, coalesce(p.articles, 0) AS previous_articles,
        ((t.articles + 1) / (a.total + 1)) / ((previous_articles + 1) / (coalesce(b.total, 0) + 1)) AS growth
    FROM weekly t JOIN weeks a ON a.week = t.week
    LEFT JOIN weeks b ON b.week = t.week - 7 LEFT JOIN weekly p ON p.term = t.term AND p.week = t.week - 7
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY round(growth, 6) DESC, term)::INT AS rank,
    term, articles, previous_articles, growth
FROM compared QUALIFY rank <= 20
