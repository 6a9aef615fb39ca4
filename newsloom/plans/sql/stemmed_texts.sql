-- The tokens and stems of every sentence, dictionary phrase and watched surname.
SELECT text, regexp_extract_all(text, '[\pL\pN]+') AS tokens, [
    regexp_replace(
        replace(lower(token), 'ё', 'е'),
        '^([а-я]{3,}?)[аеиоуыэюяйь]*(?:ого|его|ому|ему|ыми|ими|ами|ями|ых|их|ым|им|ом|ем|ах|ях|ам|ям)?$', '\1'
    ) FOR token IN regexp_extract_all(text, '[\pL\pN]+')
] AS stems
FROM (
    SELECT sentence AS text FROM split_sentences
    UNION SELECT phrase FROM gazetteer UNION SELECT phrase FROM gazetteer_additions UNION SELECT surname FROM persons
)
