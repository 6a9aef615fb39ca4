WITH entries AS (
    SELECT DISTINCT replace(lower(form), 'ё', 'е') AS form, replace(lower(lemma), 'ё', 'е') AS lemma,
        word_class, gender, gram_case
    FROM word_forms f WHERE f.form != '' AND f.lemma != '' AND word_class != ''
), tails AS (
    SELECT *, list_max([n FOR n IN range(least(length(form), length(lemma)) + 1) IF left(form, n) = left(lemma, n)]) AS common,
        length(form) - common AS cut, unnest([4, 3]) AS letters
    FROM entries
), counted AS (
    SELECT replace(lower(token), 'ё', 'е') AS word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[\pL\pN]+')) AS token FROM news) GROUP BY ALL
), unlisted AS (
    SELECT *, unnest([right(word, 4), right(word, 3)]) AS ending FROM counted
    WHERE regexp_full_match(word, '[а-я]{5,}') AND word NOT IN (SELECT form FROM entries)
), readings AS (
    SELECT word, lemma, word_class, gender, gram_case, 'lexicon' AS source FROM counted JOIN entries ON form = word
    UNION
    SELECT word, left(word, length(word) - cut) || substr(lemma, common + 1), word_class, gender, gram_case, 'guess'
    FROM unlisted JOIN tails ON ending = right(form, letters) AND length(ending) = letters AND cut <= letters
    QUALIFY letters = max(letters) OVER (PARTITION BY word)
)
SELECT word, coalesce(lemma, word) AS lemma, word_class, gender, gram_case, coalesce(source, 'none') AS source, occurrences
FROM counted LEFT JOIN readings USING (word)
