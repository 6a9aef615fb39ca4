"""Unsupervised morphological disambiguation: select each token's reading from its sentence context.

The states of a hidden Markov model are tags that combine word class, gender and case. The lexicon lists
each word's candidate tags, and Baum-Welch estimates the transition probabilities from the corpus. Training is
constrained by unambiguous words and by one built-in grammar rule: a modifier agrees with its head.
Frequent function words get their own tags, so the model can learn which case each preposition governs.

Each task runs forward-backward over its sentences, and only the expected transition counts are aggregated.
The readings of the most common words are broadcast, so only the remaining words need a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    lit,
    to_json,
    transform,
    when,
    xxhash64,
)

from newsloom.functions import text
from newsloom.functions.common import evaluate_once
from newsloom.functions.lattice import Lattice, split_batches_by_tokens
from newsloom.operators import mentions
from newsloom.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from newsloom.operators.morphology import GRAMMAR_COLUMNS, word_readings
from newsloom.operators.phrases import (
    SENTENCE_KEY,
    PhraseIndex,
    split_sentences,
    with_tokens,
)
from newsloom.sources.scratch import SizedFrame, materialize

# The transition matrices are held in driver memory. Exceeding this limit indicates a wrong column in the lexicon.
MAX_TAGS = 1000
NUM_FUNCTION_WORDS = 100

# Limits on the number of word entries broadcast to every task, and on the size of each entry.
NUM_COMMON_WORDS = 1 << 17
_ENTRY_BYTES = 512

_ENTRY_SCHEMA = "struct<word: string, tags: array<int>, lemmas: array<string>>"

# Pseudo-count for smoothing a tag's transitions with its next-case distribution, pooled over gender and word class.
_CASE_PRIOR = 50

# Pairs of word classes in which the first word agrees in gender and case with the word that follows it.
AGREEING_WORD_CLASSES = {
    ("adjective", "noun"),
    ("given", "surname"),
    ("given", "patronymic"),
    ("patronymic", "surname"),
}

# Link types between a token and the previous one: punctuation, a space, or a space after a mid-sentence capitalized word.
# Each link type has its own transition matrix, in which transitions between agreeing tags are boosted by this factor.
AGREEMENT_BY_LINK = (1, 2, 100)


def disambiguate_readings(
    news: DataFrame, word_forms: DataFrame, iterations: int = 4
) -> DataFrame:
    """Return each token's news_id, sent_no, pos and case-folded `word`, with its reading's lemma and `GRAMMAR_COLUMNS`.

    If several lemmas share the selected tag, the one whose forms are most frequent in the corpus is used.
    """
    readings = _with_tag_names(materialize(word_readings(news, word_forms)))
    tags = _collect_tag_set(readings.frame)
    sentences, common_entries = _build_lattices(news, _entries(readings, tags))
    masses = np.array([tag.mass for tag in tags], float)
    agreement = np.array(
        [[_tags_agree(left, right) for right in tags] for left in tags], bool
    ).reshape(len(tags), len(tags))
    cases = np.array([str(tag.gram_case) for tag in tags])
    within_case_probs = (cases[:, None] == cases) * masses
    within_case_probs /= within_case_probs.sum(axis=1, keepdims=True)
    agreement_weights = np.stack(
        [np.where(agreement, weight, 1.0) for weight in AGREEMENT_BY_LINK]
    )

    # A word's emission probability is its share of the occurrences of all words that allow the tag, hence the division by masses.
    potentials = agreement_weights
    for _ in range(iterations if tags else 0):
        counts = (
            _expected_transitions(sentences, common_entries, potentials)
            + masses / masses.sum()
        )
        counts += (
            _CASE_PRIOR * counts @ within_case_probs / counts.sum(axis=2, keepdims=True)
        )
        potentials = (
            agreement_weights * counts / counts.sum(axis=2, keepdims=True) / masses
        )

    grammar = (
        lit([tag[name] for tag in tags]).cast("array<string>")[col("tag")].alias(name)
        for name in GRAMMAR_COLUMNS
    )
    return _tagged(sentences, common_entries, potentials).select(
        *SENTENCE_KEY, "pos", "word", "lemma", *grammar
    )


def place_mentions_with_head_noun(
    news: DataFrame, index: PhraseIndex, readings: DataFrame
) -> DataFrame:
    """Return each place mention with the lemma and case of its `head`, the first token tagged as a noun in `readings`.

    Both are null if the mention contains no noun, in which case it matches the place name only by stem.
    """
    places = mentions.entity_mentions(news, index).where("kind = 'place'").drop("kind")
    mention_tokens = places.withColumn(
        "at", expr("explode(sequence(pos, pos + n_tokens - 1))")
    )
    noun_sql = "struct(pos, lemma, gram_case) AS noun"
    nouns = _filter_place_candidates(
        readings.where("word_class = 'noun'"), index
    ).selectExpr(*SENTENCE_KEY, "pos AS at", noun_sql)
    heads = (
        mention_tokens.join(nouns, [*SENTENCE_KEY, "at"], "left")
        .groupBy(places.columns)
        .agg(F.min("noun").alias("noun"))
    )
    return heads.selectExpr(*places.columns, "noun.lemma AS head", "noun.gram_case")


def _filter_place_candidates(readings: DataFrame, index: PhraseIndex) -> DataFrame:
    """Drop tokens whose stem is in no place name, as they cannot be part of a mention. Broadcasts to avoid a shuffle."""
    if not fits_broadcast(index.phrases):
        return readings
    stems = index.phrases.frame.where("kind = 'place'").selectExpr(
        "explode(split(match_key, ' ')) AS stem"
    )
    stem_hashes = stems.select(text.stem_hash(col("stem")).alias("listed")).distinct()
    return readings.join(
        broadcast(stem_hashes),
        text.stem_hash(col("word")) == col("listed"),
        "left_semi",
    )


def _with_tag_names(readings: SizedFrame) -> SizedFrame:
    function_words = (
        readings.frame.where("word_class = 'function'")
        .select("word", "occurrences")
        .distinct()
    )
    frequent_words = [
        row.word
        for row in function_words.orderBy(desc("occurrences"), "word").take(
            NUM_FUNCTION_WORDS
        )
    ]
    lexicalized_tag = when(
        (col("word_class") == "function") & col("word").isin(frequent_words),
        col("word"),
    )
    return readings.bounding(
        readings.frame.withColumn(
            "name", to_json(array(*GRAMMAR_COLUMNS, lexicalized_tag))
        )
    )


def _collect_tag_set(readings: DataFrame) -> list[Row]:
    """Collect the tags sorted by name, each with its `mass`: the total occurrences of the words that allow it."""
    by_tag = readings.groupBy("name", *GRAMMAR_COLUMNS).agg(
        F.sum("occurrences").alias("mass")
    )
    tags = by_tag.orderBy("name").limit(MAX_TAGS + 1).collect()
    if len(tags) > MAX_TAGS:
        raise ValueError(
            f"a lexicon can have at most {MAX_TAGS} combinations of {', '.join(GRAMMAR_COLUMNS)}"
        )
    return tags


def _entries(readings: SizedFrame, tags: Sequence[Row]) -> DataFrame:
    """Return each `word` with its `count` and an `entry` of candidate tag indices and the most frequent lemma per tag."""
    tag_names = lit([tag.name for tag in tags]).cast("array<string>")
    forms = readings.frame.select("lemma", "word", "occurrences").distinct()
    lemma_counts = readings.bounding(
        forms.groupBy("lemma").agg(F.sum("occurrences").alias("uses"))
    )
    tag_index = (array_position(tag_names, col("name")) - 1).cast("int")
    indexed = lookup_join(readings.frame, lemma_counts, "lemma").withColumn(
        "tag", tag_index
    )
    candidate_sql = "struct(tag, -uses AS rarity, lemma)"
    by_word = indexed.groupBy("word").agg(
        expr("max(occurrences) AS count"),
        expr(f"sort_array(collect_list({candidate_sql})) AS choices"),
    )
    best_per_tag = expr(
        "filter(choices, (choice, n) -> NOT choice.tag <=> get(choices, n - 1).tag)"
    )
    entry_sql = (
        "struct(word, likeliest.tag AS tags, likeliest.lemma AS lemmas) AS entry"
    )
    return materialize(
        by_word.withColumn("likeliest", best_per_tag).selectExpr(
            "word", "count", entry_sql
        )
    ).frame


def _build_lattices(news: DataFrame, entries: DataFrame) -> tuple[DataFrame, Broadcast]:
    """Materialize each sentence's `tokens` and `links` for reuse across iterations, and broadcast the common entries.

    A token is encoded as an index into the common entries, or as -1 if it uses the sentence's next `rare` entry.
    """
    spark = news.sparkSession
    max_entries = min(NUM_COMMON_WORDS, max(broadcast_limit(spark), 0) // _ENTRY_BYTES)
    small_entries = entries.where(
        f"octet_length(concat_ws('', word, entry.lemmas)) + 8 * size(entry.tags) <= {_ENTRY_BYTES}"
    )
    top_entries = materialize(
        small_entries.orderBy(desc("count"), "word").limit(max_entries)
    ).frame
    common_entries = spark.sparkContext.broadcast(
        top_entries.select("entry").toArrow()["entry"].combine_chunks()
    )

    def drop_common_words(words: DataFrame) -> DataFrame:
        return words.join(broadcast(top_entries.select("word")), "word", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten()
            rare = batch["rare"].flatten()
            codes = (
                pc.index_in(words, common_entries.value.field("word"))
                .fill_null(-1)
                .to_numpy()
            )
            ordered_rare = rare.take(
                pc.index_in(words.filter(codes < 0), rare.field("word"))
            )
            offsets = np.r_[
                0, np.cumsum(pc.list_value_length(batch["words"]).to_numpy())
            ].astype(np.int32)
            rare = pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(codes < 0)][offsets].astype(np.int32), ordered_rare
            )
            passthrough = {name: batch[name] for name in [*SENTENCE_KEY, "links"]}
            yield pa.record_batch(
                {
                    **passthrough,
                    "tokens": pa.ListArray.from_arrays(offsets, codes),
                    "rare": rare,
                }
            )

    sentences = split_sentences(news)
    join_key = xxhash64(*SENTENCE_KEY)
    tokens = sentences.select(
        join_key.alias("address"), explode(text.tokens("sentence")).alias("token")
    )
    rare_tokens = drop_common_words(
        tokens.select("address", evaluate_once(word=text.fold_case("token")))
    )
    rare_entries = drop_common_words(entries)
    matched = salted_join(rare_tokens, rare_entries, "word", counts=rare_entries)
    by_sentence = matched.groupBy("address").agg(collect_set("entry").alias("rare"))
    enriched = with_tokens(
        sentences.join(by_sentence, join_key == col("address"), "left")
    ).where("size(tokens) > 0")

    def classify_link(_: Column, pos: Column) -> Column:
        after_capital = (pos > 1) & get("tokens", pos - 1).rlike(r"^\p{Lu}")
        return when(
            get("gaps", pos).rlike(r"^[\s\p{Z}]+$"), 1 + after_capital.cast("int")
        ).otherwise(0)

    words = transform("tokens", text.fold_case).alias("words")
    links = transform("tokens", classify_link).alias("links")
    tokenized = enriched.select(
        "*", evaluate_once(gaps=text.split_on_pattern("sentence"))
    ).select(*SENTENCE_KEY, words, links, "rare")
    schema = f"news_id bigint, sent_no int, links array<int>, tokens array<int>, rare array<{_ENTRY_SCHEMA}>"
    return materialize(tokenized.mapInArrow(encode, schema)).frame, common_entries


def _unpack_lattice(
    sentences: pa.RecordBatch, common_entries: pa.StructArray
) -> tuple[Lattice, pa.StructArray]:
    """Decode a batch of encoded sentences into a lattice and each token's entry."""
    codes = sentences["tokens"].flatten().to_numpy()
    offsets = sentences["tokens"].offsets.to_numpy()
    rare_entries = sentences["rare"].flatten()
    entry_indices = (
        np.where(
            codes < 0, np.cumsum(codes < 0), len(rare_entries) + np.cumsum(codes >= 0)
        )
        - 1
    )
    entries = pa.concat_arrays(
        [rare_entries, common_entries.take(codes[codes >= 0])]
    ).take(entry_indices)
    tokens = pa.StructArray.from_arrays(
        [sentences["links"].flatten(), entries.field("tags")], ["link", "tags"]
    )
    return Lattice(pa.ListArray.from_arrays(offsets - offsets[0], tokens)), entries


def _tags_agree(left: Row, right: Row) -> bool:
    has_features = left.gender is not None and left.gram_case is not None
    features_match = (left.gender, left.gram_case) == (right.gender, right.gram_case)
    return (
        has_features
        and features_match
        and (left.word_class, right.word_class) in AGREEING_WORD_CLASSES
    )


def _expected_transitions(
    sentences: DataFrame, common_entries: Broadcast, potentials: np.ndarray
) -> np.ndarray:
    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(potentials.size)
        for batch in split_batches_by_tokens(batches):
            lattice, _ = _unpack_lattice(batch, common_entries.value)
            counts += lattice.posteriors(np.ones(len(lattice.tags)), potentials)[
                1
            ].ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = sentences.drop(*SENTENCE_KEY).mapInArrow(
        count_transitions, "cell bigint, count double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), potentials.size
    ).reshape(potentials.shape)


def _tagged(
    sentences: DataFrame, common_entries: Broadcast, potentials: np.ndarray
) -> DataFrame:
    def decode_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_tokens(batches):
            lattice, entries = _unpack_lattice(batch, common_entries.value)
            sentence_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["tokens"]).to_numpy()
            )
            keys = {name: batch[name].take(sentence_indices) for name in SENTENCE_KEY}
            keys["pos"] = (
                np.arange(len(sentence_indices))
                - np.searchsorted(sentence_indices, sentence_indices)
            ).astype(np.int32)
            tags = lattice.likeliest(np.ones(len(lattice.tags)), potentials)
            is_selected = lattice.tags == np.repeat(
                tags, pc.list_value_length(entries.field("tags")).to_numpy()
            )
            lemmas = entries.field("lemmas").flatten().filter(is_selected)
            yield pa.record_batch(
                {**keys, "word": entries.field("word"), "lemma": lemmas, "tag": tags}
            )

    return sentences.mapInArrow(
        decode_tags,
        "news_id bigint, sent_no int, pos int, word string, lemma string, tag int",
    )
