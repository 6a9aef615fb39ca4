"""License detection by canonical digest, using only Spark SQL functions.

Text is normalized to its legally significant content, similar to the SPDX matching guidelines, then hashed
and joined to the digests of known licenses. Most pages state their license in a single paragraph or line,
so each paragraph and line is also looked up. So is every passage of whole lines with the same prefix as a
known license and a similar length, such as a source file header. Partial matches are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    col,
    collect_list,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    split,
    translate,
    when,
)

from newsloom.functions.common import let, evaluate_once
from newsloom.llm.inputs import create_literal_df, materialize_for_join, prepare_texts
from newsloom.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENSES,
    iter_license_texts,
)
from newsloom.operators.joins import lookup_join
from newsloom.sources.scratch import SizedFrame, materialize

SCOPES = ("text", "paragraph", "passage", "line")

# A passage is hashed only if its canonical prefix matches a license's and its size is within a tolerance
# that allows for spelling variants and copyright holder names.
PREFIX_LENGTH = 16
_SIZE_TOLERANCE = 300

_CATALOG_COLUMNS = ("license", "digest", "opening", "size")

# Maps each spelling variant to its canonical form. Both are stems without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# The canonical text before and after each position where a licensor may insert its own name.
HOLDER_DELIMITERS = [
    ("neitherthenameof", "northenamesofitscontributors"),
    ("thissoftwareisprovidedby", "asisandanyexpress"),
    ("innoeventshall", "beliableforany"),
]

_COMMENT_MARKS = r"[ \t#*/;%!<>-]{0,40}+"
# A copyright statement runs to the end of its line, unless the terms begin on the same line.
_TERMS_START = (
    r"permission (?:is|to) |redistribution |all rights reserved|(?:licen[sc]ed|released|distributed) under "
    r"|this (?:work|project|program|library|software) is "
)
_COPYRIGHT = rf"(?:copyright:? {{0,4}}(?:\(c\)|©|\d{{4}}|[\[<{{])|\(c\) ?\d{{4}}|©)[^\n]*?(?={_TERMS_START}|\n|\z)"
# Without a year, only capitalization distinguishes a copyright statement from terms that wrap just before "copyright".
_UNDATED_COPYRIGHT = r"Copyright (?=(?:by )?(?:the )?\p{Lu})(?!(?i:holder|owner|notice|licen[cs]e|law|act|treaty)s?\b)"
_SPDX_TAG = "spdx-license-identifier:"
_IN_SPDX_TAG = rf"(?<={_SPDX_TAG}[^\n]{{1,200}})"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h])[.)](?= )"
_LINE_PREFIX = rf"\n{_COMMENT_MARKS}(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def canonicalize_lines(text: Column) -> Column:
    """Lowercase text and strip copyright statements, list numbers, punctuation and spaces, preserving line breaks.

    Each license in an SPDX expression is moved to its own tagged line.
    """
    text = concat(lit("\n"), lower(regexp_replace(text, _UNDATED_COPYRIGHT, "$0© ")))
    text = let(
        text,
        lambda lowered: when(
            lowered.contains(_SPDX_TAG), _split_spdx_expressions(lowered)
        ).otherwise(lowered),
    )
    for variant, canonical in (
        ("\r\n", "\n"),
        ("\r", "\n"),
        ("https:", "http:"),
        (" & ", " and "),
    ):
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(
        regexp_replace(text, _LINE_PREFIX, "\n"), r"[^a-z\n\p{L}\p{N}]+", ""
    )


def canonical_digest(lines: Column) -> Column:
    """Hash canonical lines with SHA-256, ignoring line wrapping, spelling variants and copyright holder names.

    An "all rights reserved" notice immediately before the terms is also ignored.
    """
    text = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    for first_word in ("permission", "redistribution", "licensed", "this"):
        text = replace(text, lit(f"allrightsreserved{first_word}"), lit(first_word))
    for before, after in HOLDER_DELIMITERS:
        text = regexp_replace(text, f"{before}.{{1,100}}?{after}", before + after)
    return sha2(text, 256)


def build_catalog(texts_df: DataFrame) -> DataFrame:
    """Build a catalog of license, digest, opening (canonical prefix) and size from (license, text) rows.

    Rows with blank text or a null license are dropped.
    """
    entries_df = texts_df.where("license IS NOT NULL").select(
        "license", canonicalize_lines(col("text")).alias("lines")
    )
    unwrapped_df = entries_df.withColumn("lines", replace("lines", lit("\n"))).where(
        "lines != ''"
    )
    lines = col("lines")
    return unwrapped_df.select(
        "license", canonical_digest(lines), _normalized_prefix(lines), length(lines)
    ).toDF(*_CATALOG_COLUMNS)


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the catalog of licenses and notices defined in `license_catalog`."""
    short_licenses_df = build_catalog(
        create_literal_df(spark, iter_license_texts(), "license", "text")
    )
    return short_licenses_df.union(
        create_literal_df(spark, LONG_LICENSES, *_CATALOG_COLUMNS).withColumn(
            "size", expr("int(size)")
        )
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, such as the SPDX list's `<identifier>.txt` files."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalog(
        spark.read.text(path, wholetext=True)
        .select(license_name, "value")
        .toDF("license", "text")
    )


def detect_licenses(
    docs_df: DataFrame, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Detect known licenses that match a document's full text or an entire paragraph, passage or line.

    Returns doc_id, text_digest (of the full canonical text), licenses (all matches, sorted), and the
    primary match as license and scope (one of `SCOPES`). The primary match is the longest license
    text; short notices are ranked by widest scope, then by name. Both columns are null if nothing
    matches. "All rights reserved" is reported only if nothing else matches a license prefix, since many
    grants begin with those words. Blank and null texts never match. Rows with a null id are dropped,
    and rows with the same id are treated as one document. For `catalog_df`, see `build_catalog`.
    """
    sized_catalog = materialize(
        (
            load_builtin_catalog(docs_df.sparkSession)
            if catalog_df is None
            else catalog_df
        ).distinct()
    )
    digest_lookup = sized_catalog.bounding(
        sized_catalog.frame.groupBy("digest", "license").agg(
            F.max("size").alias("size")
        )
    )
    texts_df = prepare_texts(docs_df)

    units_df = lookup_join(
        lookup_join(_digest_text_units(texts_df), digest_lookup, "digest", "left"),
        _build_prefix_index(sized_catalog),
        "opening",
        "left",
    )
    candidates_df = units_df.where(
        "scope = 0 OR license IS NOT NULL OR sizes IS NOT NULL"
    )
    candidates_df = materialize(
        candidates_df.withColumn("sizes", expr("if(license IS NULL, sizes, NULL)"))
    ).frame
    passages_df = lookup_join(
        _digest_passages(texts_df, candidates_df.where("sizes IS NOT NULL")),
        digest_lookup,
        "digest",
    )

    is_rights_reserved = f"license <=> '{ALL_RIGHTS_RESERVED}'"
    sort_key = f"struct(-(size DIV {_SIZE_TOLERANCE}), scope, license)"
    by_document = candidates_df.unionByName(
        passages_df, allowMissingColumns=True
    ).groupBy("doc_id")
    matches_df = by_document.agg(
        expr("max(if(scope = 0, digest, NULL)) AS text_digest"),
        expr(
            f"sort_array(collect_set(if(license IS NULL, NULL, {sort_key}))) AS found"
        ),
        expr(
            f"max(sizes IS NOT NULL OR (license IS NOT NULL AND NOT {is_rights_reserved})) AS may_grant"
        ),
    ).withColumn(
        "found",
        expr(f"filter(found, one -> NOT (may_grant AND one.{is_rights_reserved}))"),
    )
    scope = get(lit(list(SCOPES)), expr("get(found, 0).scope")).alias("scope")
    licenses = expr("sort_array(array_distinct(found.license)) AS licenses")
    return matches_df.select(
        "doc_id",
        expr("get(found, 0).license AS license"),
        scope,
        licenses,
        "text_digest",
    )


def _digest_text_units(texts_df: DataFrame) -> DataFrame:
    """Hash each full text, paragraph and line. Lines also get a `line_no` and the text prefix from there (`opening`)."""
    canonical_df = texts_df.select(
        "doc_id", btrim(canonicalize_lines(col("text")), lit("\n")).alias("whole")
    )
    paragraphs_sql = (
        r"filter(split(whole, '\n\n+'), part -> part != whole AND contains(part, '\n'))"
    )
    scopes_sql = rf"posexplode(array(array(whole), {paragraphs_sql}, array(), split(whole, '\n+'))) AS (scope, units)"
    units_df = canonical_df.selectExpr("doc_id", scopes_sql).selectExpr(
        "*", "posexplode(units) AS (line_no, unit)"
    )
    lookahead_sql = f"if(octet_length(unit) >= {4 * PREFIX_LENGTH}, unit, array_join(slice(units, line_no + 1, 8), ''))"
    prefix = when(
        col("scope") == SCOPES.index("line"), _normalized_prefix(expr(lookahead_sql))
    ).alias("opening")
    return units_df.select(
        "doc_id",
        "scope",
        "line_no",
        prefix,
        canonical_digest(col("unit")).alias("digest"),
    )


def _normalized_prefix(text: Column) -> Column:
    """Return the text's prefix, normalized so that `licence`/`license` and `-ise`/`-ize` compare equal."""
    return translate(left(text, lit(PREFIX_LENGTH)), "cz", "ss")


def _build_prefix_index(sized_catalog: SizedFrame) -> SizedFrame:
    """Map each license grant prefix to the accepted size ranges (`sizes`) of the grants with that prefix."""
    grants_df = sized_catalog.frame.where(col("license") != ALL_RIGHTS_RESERVED)
    by_size_bucket = grants_df.groupBy("opening", expr(f"size DIV {_SIZE_TOLERANCE}"))
    ranges_df = by_size_bucket.agg(
        expr(
            f"array(min(size) - {_SIZE_TOLERANCE}, max(size) + {_SIZE_TOLERANCE}) AS range"
        )
    )
    return sized_catalog.bounding(
        ranges_df.groupBy("opening").agg(collect_list("range").alias("sizes"))
    )


def _digest_passages(texts_df: DataFrame, start_lines_df: DataFrame) -> DataFrame:
    """Hash each run of lines that starts at a line in `start_lines_df` and falls within one of its size ranges."""
    ranges_by_document = start_lines_df.selectExpr(
        "doc_id", "line_no", "explode(sizes) AS range"
    ).groupBy("doc_id")
    candidates_df = materialize_for_join(
        ranges_by_document.agg(expr("collect_list(struct(line_no, range)) AS wanted"))
    )
    lines = array_remove(split(canonicalize_lines(col("text")), "\n"), "").alias(
        "lines"
    )
    lookahead_df = (
        texts_df.join(candidates_df, "doc_id")
        .select("doc_id", "wanted", lines)
        .selectExpr("*", "inline(wanted)")
    )
    lookahead_df = lookahead_df.selectExpr(
        "doc_id",
        "range",
        "explode(array(slice(lines, line_no + 1, range[1]))) AS ahead",
    )
    # The accumulator holds the running size and the line counts below the lower bound and up to the upper bound.
    line_counts_sql = """
        aggregate(ahead, array(0, 0, 0), (so_far, line) -> array(
            so_far[0] + length(line),
            so_far[1] + int(so_far[0] + length(line) < range[0]),
            so_far[2] + int(so_far[0] + length(line) <= range[1])
        ), so_far -> filter(sequence(so_far[1], so_far[2]), n -> n > 1))"""
    passages_df = lookahead_df.selectExpr("*", f"explode({line_counts_sql}) AS n_lines")
    digest = canonical_digest(expr("array_join(slice(ahead, 1, n_lines), '')"))
    return passages_df.select(
        "doc_id",
        lit(SCOPES.index("passage")).alias("scope"),
        evaluate_once(digest=digest),
    )


def _split_spdx_expressions(lowercase_text: Column) -> Column:
    expanded = regexp_replace(lowercase_text, rf"\+{_IN_SPDX_TAG}", "-or-later")
    return regexp_replace(
        expanded, f" (?:or|and|with) {_IN_SPDX_TAG}", f"\n{_SPDX_TAG}"
    )
