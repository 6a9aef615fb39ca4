-- Every element of every page with its classes, its href, its text and the stretch of pieces that it covers.
WITH documents AS (
    SELECT DISTINCT 'listing' AS source, fetch_id AS page, html FROM listing_pages
    UNION ALL SELECT DISTINCT 'article', fetch_id, html FROM article_pages
    UNION ALL SELECT 'other', page_id, html FROM pages
), cut AS (
    SELECT source, page, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)|<style\b.*?(</style>|$)|<![^>]*>', '', 'g'),
        '</?[a-zA-Z][^>]*>?|&#?[a-zA-Z0-9]+;?|[^<&]+|[<&]'
    ) AS parts
    FROM documents
), pieces AS (
    SELECT *, lower(regexp_extract(piece, '^</?([a-zA-Z][^\s/>]*)', 1)) AS tag, piece LIKE '</%' AS closes
    FROM (SELECT source, page, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n FROM cut)
), texts AS (
    SELECT source, page, list(CASE
        WHEN tag != '' THEN ''
        WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INT)
        WHEN regexp_full_match(piece, '&#x[0-9a-fA-F]+;') THEN chr(('0' || piece[3:-2])::INT)
        ELSE coalesce(MAP {
            '&amp;': '&', '&amp': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
            '&laquo;': '«', '&raquo;': '»', '&hellip;': '…', '&copy;': '©', '&middot;': '·'
        }[piece], piece) END ORDER BY n) AS decoded
    FROM pieces GROUP BY ALL
), tags AS (
    SELECT *, sum(if(closes, -1, 1)) OVER (PARTITION BY source, page, tag ORDER BY n) + closes::INT AS depth
    FROM pieces WHERE tag != ''
), closings AS (
    SELECT source, page, e.n AS closed_at, max(s.n) AS opened_at
    FROM tags e JOIN tags s USING (source, page, tag, depth)
    WHERE e.closes AND NOT s.closes AND s.n < e.n GROUP BY ALL
), extents AS (
    SELECT s.*, least(
        (SELECT min(closed_at) FROM closings c
         WHERE c.source = s.source AND c.page = s.page AND opened_at <= s.n AND closed_at > s.n),
        (SELECT min(p.n) FROM tags p
         WHERE p.source = s.source AND p.page = s.page AND p.tag = 'p' AND s.tag = 'p' AND p.n > s.n),
        2000000000
    ) AS until
    FROM tags s WHERE NOT closes AND tag IN ('a', 'div', 'h1', 'p', 'span', 'time')
)
SELECT source, page, tag, n, until,
    string_split(regexp_extract(piece, '\s(?i:class)=["'']([^"'']*)', 1), ' ') AS classes,
    replace(regexp_extract_all(piece, '\s(?i:href)=["'']([^"'']*)', 1)[1], '&amp;', '&') AS href,
    regexp_replace(
        coalesce(array_to_string(decoded[n:until - 1], ''), ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'
    ) AS text
FROM extents JOIN texts USING (source, page)
