WITH polls AS (
    SELECT fetch_id, listing_url, fetched_at, list(DISTINCT url) AS links FROM link_sightings GROUP BY ALL
), paired AS (
    SELECT *, lag(links, 1, []) OVER in_turn AS old_links, lag(fetched_at) OVER in_turn AS old_time
    FROM polls WINDOW in_turn AS (PARTITION BY listing_url ORDER BY fetched_at, fetch_id)
)
SELECT fetch_id, listing_url, len(links)::INT AS n_links,
    len([link FOR link IN links IF link NOT IN old_links])::INT AS n_new,
    len([link FOR link IN old_links IF link NOT IN links])::INT AS n_gone,
    (epoch_us(fetched_at) - epoch_us(old_time)) // 1000000 AS gap_seconds
FROM paired
