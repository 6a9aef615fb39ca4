WITH parts AS (
    SELECT fetch_id, date_text, regexp_extract(
        date_text, '^(\d\d?)\s+(\S+)\s+(\d{4})\s+([01]?\d|2[0-3]):([0-5]?\d)$', ['d', 'm', 'y', 'hh', 'mm']
    ) AS p
    FROM article_fields
)
SELECT fetch_id, date_text, try(make_timestamp(
    p.y::INT,
    list_position(['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа', 'сентября',
                   'октября', 'ноября', 'декабря'], p.m),
    p.d::INT, p.hh::INT, p.mm::INT, 0
)) AS published_at
FROM parts
