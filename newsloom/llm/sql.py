"""Reference implementations of selected queries in DuckDB SQL, used as test oracles."""

EXACT_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM texts
"""

WARC_CAPTURES = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         CAST(CAST(unhex(sha1(coalesce(html, ''))) AS BIT) AS VARCHAR) AS bits,
         max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
  FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || substr(bits, 5 * i + 1, 5) AS INTEGER) + 1] FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = holder, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM payloads
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), windows AS (
  SELECT *, if(place + 12 <= size, string_agg(word, ' ') OVER ahead, NULL) AS passage
  FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
  SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
  SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), tokens AS (
  SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), terms AS (
  SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
  FROM tokens GROUP BY lang, term HAVING count(DISTINCT row_no) >= 10
), sources AS (
  SELECT DISTINCT lang, source FROM texts
), counts AS (
  SELECT lang, source, term, q, count(row_no) AS n
  FROM sources JOIN terms USING (lang) LEFT JOIN tokens USING (lang, source, term) GROUP BY ALL
), shares AS (
  SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), parts AS (
  SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
         coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
  FROM sources one JOIN sources other ON one.lang = other.lang AND one.source != other.source
  LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
  LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
