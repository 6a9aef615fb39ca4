"""Declared schemas of the input tables. Timestamps are local wall-clock values without a time zone."""

FETCHES_SCHEMA = "fetch_id bigint, url string, fetched_at timestamp_ntz, html string"

NEWS_SCHEMA = (
    "news_id bigint, url string, title string, published_at timestamp_ntz, text string, "
    "comment_count int, is_analyzed boolean"
)

TONALITY_TYPE = "array<struct<label: string, score: double>>"

SENTENCES_SCHEMA = (
    "sentence_id bigint, news_id bigint, kind string, sentence string, is_analyzed boolean, "
    f"tonality {TONALITY_TYPE}"
)

GAZETTEER_SCHEMA = "kind string, entity string, phrase string"

TABLE_SCHEMAS = {
    "listing_pages": FETCHES_SCHEMA,
    "article_pages": FETCHES_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "news": NEWS_SCHEMA,
    "mention_sentences": SENTENCES_SCHEMA,
    "tone_examples": "example_id bigint, text string, label string",
    "imported_vectors": "word string, vector array<float>",
    "gazetteer": GAZETTEER_SCHEMA,
    "gazetteer_additions": GAZETTEER_SCHEMA,
    "persons": "person_id bigint, surname string",
    "stop_words": "word string",
    "word_forms": "form string, lemma string, word_class string, gender string, gram_case string",
    "opinions": "opinion_id bigint, text string",
}
