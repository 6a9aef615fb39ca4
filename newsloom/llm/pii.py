"""Pseudonymize PII with keyed surrogates, using only built-in Spark SQL functions.

Placeholders such as `[EMAIL]` teach a model to generate placeholders and make entities
indistinguishable. A surrogate preserves the type, gender, script and format of the original value.
The mapping is one-to-one across the corpus: an entity always gets the same surrogate, and distinct
entities get distinct surrogates.

Identifiers are detected by regex (`pii_patterns`), and names from corpus capitalization statistics
(`pii_names`). Once a full name is found in a document, each of its words is replaced throughout
that document, including inflected and uppercase forms.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from newsloom.functions.common import let, record
from newsloom.llm import pii_names
from newsloom.llm import pii_patterns as patterns
from newsloom.llm import pii_surrogates as surrogates
from newsloom.llm.inputs import create_literal_df, materialize_for_join, prepare_texts
from newsloom.operators.joins import salted_join
from newsloom.sources.scratch import materialize

PII_KINDS = (*patterns.IDENTIFIER_PATTERNS, "name")

# Segment delimiter, and a single-byte substitute for any occurrence in the input so that offsets are preserved.
_MARK, _NOT_MARK = "\x01", "\x02"


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: doc_id, start (0-based UTF-8 byte offset), kind, mention and canonical value.

    The kind is one of `PII_KINDS` or, for given names, `given_m`, `given_f` or `given_x` (gender unknown).
    """
    texts = prepare_texts(docs)
    names = pii_names.extract_name_words(texts)
    return _extract_mentions(_scan_texts(texts, names), names)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (kind, value) a unique `surrogate` that matches no real value of the same kind.

    Each attempt generates candidates for all pending entities. On a collision, the smallest value
    keeps the candidate and the rest retry, as do entities whose candidate matches a real value.
    Known given names are the exception: they are permuted within their gender and script, since a
    large corpus contains all of them. Unknown given names use the remaining known names, then fall
    back to hyphenated names.
    """
    name_mapping = create_literal_df(
        entities.sparkSession,
        surrogates.given_name_surrogates(key),
        "kind",
        "value",
        "surrogate",
    )
    real_values = entities.select("kind", "value")
    known_names = real_values.join(broadcast(name_mapping), ["kind", "value"])
    assigned_dfs = [known_names]
    pending = materialize(
        real_values.join(broadcast(name_mapping), ["kind", "value"], "left_anti")
    )
    for attempt in count():
        seed = surrogates.hmac_sha256(key, concat_ws("\0", "kind", "value", "attempt"))
        seeded_df = pending.frame.withColumn("attempt", lit(attempt)).withColumn(
            "seed", seed
        )
        candidate = surrogates.generate_surrogate(
            *map(col, ("kind", "value", "seed", "attempt"))
        )
        candidates = seeded_df.groupBy("kind", candidate.alias("surrogate")).agg(
            F.min("value").alias("value")
        )
        used_values = reduce(
            DataFrame.union, (df.select("kind", "surrogate") for df in assigned_dfs)
        ).union(real_values)
        accepted = materialize(
            candidates.join(used_values, ["kind", "surrogate"], "left_anti").select(
                known_names.columns
            )
        )
        assigned_dfs.append(accepted.frame)
        if accepted.rows == pending.rows:
            return reduce(DataFrame.union, assigned_dfs)
        pending = materialize(
            pending.frame.join(accepted.frame, ["kind", "value"], "left_anti")
        )


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace each detected PII mention with its surrogate, leaving all other text unchanged.

    Returns doc_id, text, n_replaced and kinds (sorted). The output is deterministic for a given key
    and corpus, and an entity keeps its surrogate across corpora unless a collision occurs. Keep the
    key secret, including from anyone who can read query plans: it enables dictionary attacks on the
    original values. Null text becomes an empty string. Rows without an ID are dropped, and rows that
    share an ID are treated as one document.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = prepare_texts(docs)
    names = pii_names.extract_name_words(texts)
    scanned_df = materialize(_scan_texts(texts, names)).frame
    mentions = materialize(_extract_mentions(scanned_df, names)).frame
    entities = materialize(mentions.groupBy("kind", "value").count()).frame
    mapping = assign_surrogates(entities, key)
    replacements = salted_join(
        mentions, mapping, ["kind", "value"], counts=entities, spread_by="doc_id"
    )

    new_text = surrogates.format_surrogate(
        *map(col, ("kind", "mention", "value", "surrogate"))
    )
    edit = struct(
        "start",
        expr("start + octet_length(mention) AS end"),
        new_text.alias("new_text"),
    )
    kind = when(col("kind").startswith(surrogates.GIVEN_KIND_PREFIX), "name").otherwise(
        col("kind")
    )
    edits = replacements.groupBy("doc_id").agg(
        sort_array(collect_list(edit)).alias("edits"),
        sort_array(collect_set(kind)).alias("kinds"),
    )
    rewritten_df = scanned_df.where("pieces IS NOT NULL").join(edits, "doc_id", "left")
    rewritten_df = rewritten_df.withColumns(
        {col_name: coalesce(col_name, array()) for col_name in ("edits", "kinds")}
    )
    rewritten_df = rewritten_df.select(
        "doc_id", _apply_edits(col("text"), col("edits")), size("edits"), "kinds"
    )
    unchanged_df = scanned_df.where("pieces IS NULL").selectExpr(
        "doc_id", "text", "0L AS n_replaced", "array() AS kinds"
    )
    return unchanged_df.union(rewritten_df)


def _scan_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Split each text into segments in one regex pass, with a capture group per kind. `pieces` is null if nothing matched."""
    identifier_groups = "|".join(
        f"({pattern})" for pattern in patterns.IDENTIFIER_PATTERNS.values()
    )
    prefix = f"{patterns.LEFT_BOUNDARY}(?:{identifier_groups}|("
    suffix = f")){patterns.RIGHT_BOUNDARY}"
    pattern = concat(lit(prefix), coalesce("own_names", lit("(?!)")), lit(suffix))
    replacement = _MARK + "".join(
        f"${group_index}{_MARK}" for group_index in range(1, len(PII_KINDS) + 1)
    )
    delimited_text = regexp_replace(
        replace("text", lit(_MARK), lit(_NOT_MARK)), pattern, lit(replacement)
    )

    def label_segment(segment: Column, index: Column) -> Column:
        kind = get(lit(list(PII_KINDS)), index % (len(PII_KINDS) + 1) - 1)
        return record(
            kind=kind,
            mention=when(kind.isNotNull(), segment),
            size=octet_length(segment),
        )

    def label_non_empty_segments(segments: Column) -> Column:
        return when(
            size(segments) > 1,
            F.filter(
                transform(segments, label_segment), lambda segment: segment["size"] > 0
            ),
        )

    texts_with_patterns = texts.join(
        materialize_for_join(pii_names.build_name_patterns(names)), "doc_id", "left"
    )
    return texts_with_patterns.select(
        "doc_id",
        "text",
        let(split(delimited_text, _MARK), label_non_empty_segments).alias("pieces"),
    )


def _extract_mentions(scanned_df: DataFrame, names: DataFrame) -> DataFrame:
    """Extract valid mentions, computing each start offset as the cumulative size of the preceding segments."""
    segments = scanned_df.selectExpr(
        "doc_id", "posexplode(pieces) AS (place, piece)"
    ).select("doc_id", "place", "piece.*")
    start = expr(
        "int(sum(size) OVER (PARTITION BY doc_id ORDER BY place ROWS UNBOUNDED PRECEDING) - size)"
    )
    matches = segments.select("doc_id", start.alias("start"), "kind", "mention").where(
        "kind IS NOT NULL"
    )
    kind, mention = col("kind"), col("mention")
    valid_matches = matches.where(surrogates.is_valid_mention(kind, mention))
    return pii_names.with_given_names(
        valid_matches.withColumn(
            "value", surrogates.canonicalize_mention(kind, mention)
        ),
        names,
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted edits to the text. Slices are taken from its bytes, where seeking to an offset is O(1)."""

    def rebuild_text(text_bytes: Column) -> Column:
        def text_before_edit(index: Column, end: Column) -> Column:
            start = coalesce(get(edits, index - 1)["end"], lit(0))
            return substr(text_bytes, start + 1, end - start).cast("string")

        segments = transform(
            edits,
            lambda edit, index: concat(
                text_before_edit(index, edit["start"]), edit["new_text"]
            ),
        )
        return concat(
            array_join(segments, ""), text_before_edit(size(edits), length(text_bytes))
        )

    return let(text.cast("binary"), rebuild_text)
