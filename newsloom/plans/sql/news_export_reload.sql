SELECT *, coalesce(strftime(published_at, '%Y-%m'), 'unknown') AS month FROM news
