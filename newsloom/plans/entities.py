"""Queries for the persons and places mentioned in articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import maintain, reports, train
from newsloom.operators import (
    context_readings,
    coverage,
    gazetteer,
    identities,
    landmarks,
    mentions,
    misspellings,
    name_tagger,
    network,
    person_names,
    phrases,
)
from newsloom.plans.inputs import dictionary, load_news_texts, vocabulary
from newsloom.sources import models
from newsloom.sources.scratch import materialize, output_path
from newsloom.sources.tables import load


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into numbered sentences.

    A period after an initial or a common abbreviation is not a sentence boundary, since many names
    and landmarks contain one.
    """
    return phrases.split_sentences(load_news_texts(spark, data_dir))


def match_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and stem each sentence.

    Stemming lets the gazetteer's lowercase base forms match capitalized and inflected text.
    """
    return phrases.with_stems(split_sentences(spark, data_dir)).drop("sentence")


def gazetteer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build match keys from the gazetteer and write its invalid rows to a separate output.

    Spellings with the same stems are merged. A key is `ambiguous` if it maps to multiple entries,
    in which case a mention may be attributed to all of them.
    """
    return reports.validate_gazetteer(
        load(spark, data_dir, "gazetteer"), output_path(spark, "unusable-entries")
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all mentions of gazetteer persons and places.

    One row per entity and start token `pos`. Matches nested in a longer match are dropped, as are
    person matches whose exact span also matches a place.
    """
    return mentions.entity_mentions(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def name_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names that are not in the gazetteer by pattern matching.

    `rule` identifies the pattern that matched: `initials`, a `patronymic` or a known `given` name.
    """
    return mentions.name_shapes(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def sentence_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table of the persons and places mentioned in each sentence.

    `shape` indicates whether a row holds a person and a place, only a person or only a place. Persons
    include pattern-matched names. A sentence with both entity kinds has one row per pair.
    """
    return mentions.build_fact_table(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def fact_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences that mention a known person, a known place or both.

    One row per sentence, from all articles regardless of `is_analyzed`. Only gazetteer entries are matched.
    """
    return mentions.sentences_with_mentions(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def gazetteer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored mentions for new gazetteer entries and return the added and removed mentions.

    One row per changed mention. Only this delta is written to the change log.
    """
    news = load_news_texts(spark, data_dir)
    change_log = maintain.MentionChangeLog(spark, output_path(spark, "mentions"))
    change_log.rebuild(news, dictionary(spark, data_dir))
    additions = load(spark, data_dir, "gazetteer_additions")
    updated_gazetteer = load(spark, data_dir, "gazetteer").union(additions)
    return change_log.update(
        news,
        gazetteer.build_index(updated_gazetteer),
        edits=gazetteer.build_index(additions),
    )


def gazetteer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all gazetteer persons and places by coverage, including unmatched entries.

    Entities are ranked by article count within each kind. An entry with no matches may be
    misspelled.
    """
    return coverage.dictionary_coverage(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def person_place_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute person-place co-occurrences and their lift.

    One row per pair that co-occurs in a sentence. A `lift` of 1 is the rate expected by chance among
    sentences with at least one mention.
    """
    return coverage.person_place_pairs(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in the daily coverage of each person and place.

    One row per entity and day with coverage. A burst requires at least three articles and four times
    the daily mean of the preceding four weeks.
    """
    return coverage.detect_bursts(
        coverage.daily_coverage(
            load_news_texts(spark, data_dir), dictionary(spark, data_dir)
        )
    )


def entity_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms in the articles that mention each person and place.

    A term's `weight` is its TF-IDF summed over those articles.
    """
    news = load_news_texts(spark, data_dir)
    return coverage.entity_keywords(
        news, dictionary(spark, data_dir), vocabulary(spark, data_dir)
    )


def comment_quantiles_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate comment count percentiles for the articles that mention each person and place.

    The percentiles come from a sketch whose rank error is at most a small fraction of a
    percent.
    """
    return coverage.comment_quantiles(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def unlisted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose person names to add to the gazetteer, merging inflected forms.

    One row per stemmed `name_key`, with the most frequent spelling as `name`.
    """
    return coverage.propose_unlisted_persons(name_shapes(spark, data_dir))


def unlisted_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose landmarks to add to the gazetteer, merging inflected forms.

    One row per stemmed `name_key`, with the most frequent spelling as `name`.
    """
    return landmarks.propose_unlisted_landmarks(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def person_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant articles for each tracked surname.

    Articles are ranked by the surname's term frequency, with ties broken by recency. `score` also
    gives more weight to rare surnames.
    """
    return coverage.search_persons(
        load_news_texts(spark, data_dir), load(spark, data_dir, "persons")
    )


def place_mentions_by_lemma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of gazetteer places by matching the inflected case forms of their phrases.

    Unlike stem matching, this enforces adjective-noun agreement and handles vowels that are dropped
    during inflection.
    """
    return landmarks.landmark_mentions(
        load_news_texts(spark, data_dir), load(spark, data_dir, "gazetteer")
    )


def place_mentions_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gazetteer place mention with its head noun and that noun's grammatical case.

    A null `head` indicates a likely false positive, such as a verb or adjective with the same stem as a place.
    """
    news = load_news_texts(spark, data_dir)
    readings = context_readings.disambiguate_readings(
        news, load(spark, data_dir, "word_forms")
    )
    return context_readings.place_mentions_with_head_noun(
        news, dictionary(spark, data_dir), readings
    )


def misspelt_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of gazetteer persons and places with one substituted, deleted or inserted letter.

    One row per span and entry, with the misspelled token as `written`. Spans inside an exact match
    are excluded.
    """
    return misspellings.find_misspelt_mentions(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def tagged_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names in any format using a tagger trained on gazetteer matches.

    One row per name. `roles` has one letter per token: given name, patronymic or surname.
    """
    return name_tagger.find_names(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )


def name_tagger_apply_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names in new, unseen articles using a saved tagger.

    The tagger is trained on the analyzed articles and published, then loaded and applied to the
    remaining articles. The schema matches `tagged_person_names`.
    """
    news = load_news_texts(spark, data_dir)
    index = dictionary(spark, data_dir)
    model_path = train.train_name_tagger(
        news.where("is_analyzed"), index, output_path(spark, "name-tagger")
    )
    return models.load_name_tagger(spark, model_path).find(
        news.where("is_analyzed IS NOT TRUE"), index
    )


def person_name_normal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract person names, including standalone surnames, and normalize each part to its base form.

    One row per name in a sentence, with gender and grammatical case inferred from its suffixes and
    the rest of the corpus.
    """
    return person_names.extract_normalized_names(load_news_texts(spark, data_dir))


def person_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the corpus to a person, distinguishing people who share a name.

    One row per name in a sentence. A name that matches multiple persons and is not disambiguated by its
    article has no `identity`. The tagger confirms given names so that any following surname is extracted.
    """
    news = load_news_texts(spark, data_dir)
    lowercase_counts = materialize(person_names.count_lowercase_stems(news)).frame
    tagged_names = name_tagger.find_names(
        news, dictionary(spark, data_dir), lowercase_counts
    )
    names = person_names.extract_normalized_names(news, tagged_names, lowercase_counts)
    return identities.resolve_identities(
        names, load(spark, data_dir, "gazetteer"), load(spark, data_dir, "persons")
    )


def entity_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each entity in the person-place co-occurrence graph.

    `score` is the PageRank over sentence-level co-occurrences of persons and places. Scores sum to
    1.
    """
    return network.EntityNetwork.of(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    ).influence()


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of persons and places that are frequently mentioned together.

    One row per entity that co-occurs in a sentence with an entity of the other kind. The `community`
    ids are arbitrary.
    """
    return network.EntityNetwork.of(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    ).communities()


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a story thread.

    Articles that mention the same person-place pair within 72 hours are linked, and links are
    transitive. `thread_id` is the minimum article id in the thread.
    """
    return network.story_threads(
        load_news_texts(spark, data_dir), dictionary(spark, data_dir)
    )
