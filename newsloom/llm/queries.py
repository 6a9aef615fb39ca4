"""Queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, sha2, trim

from newsloom.llm import (
    decontamination,
    divergence,
    licenses,
    pii,
    quality,
    resampling,
    simhash,
    token_store,
    warc,
)
from newsloom.llm.exact_dedup import DigestIndex
from newsloom.llm.inputs import load, load_documents
from newsloom.llm.jaccard_join import cluster_near_duplicates
from newsloom.llm.pieces import SentencePiece
from newsloom.llm.substring_dedup import remove_duplicate_substrings
from newsloom.operators.joins import salted_join
from newsloom.sources.scratch import materialize, scratch_path
from newsloom.sources.tables import repartition_if_needed

log = logging.getLogger(__name__)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 1

# Environment variable holding the secret surrogate key, and a public fallback key for demo runs.
SURROGATE_KEY_ENV_VAR = "NEWSLOOM_SURROGATE_KEY"
DEMO_SURROGATE_KEY = "newsloom trial key"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Co-train on `docs` with the manual labels, using two criteria: quality and civility (not toxic)."""
    labels = load(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality", "1 - toxic AS civility"
    )
    return quality.co_train(docs, labels, criteria=("quality", "civility"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and map each to the canonical document for its text."""
    with DigestIndex.open(spark, scratch_path(spark, "digests")) as index:
        return index.add(load_documents(spark, data_dir))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    model = SentencePiece.from_file(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    return model.tokenize(load_documents(spark, data_dir))


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back as captures, and resolve each revisit to the page that stores its payload."""
    archive_dir = scratch_path(spark, "archives")
    warc.write(
        repartition_if_needed(load(spark, data_dir, "pages"), "page_id"), archive_dir
    )
    captures = warc.assemble_captures(
        warc.read(spark, archive_dir, payloads=False)
    ).selectExpr(
        "capture_id",
        "bigint(map_from_entries(metadata[0].fields)['page-id']) AS page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.type AS record_type",
        "response.refers_to AS original_id",
    )
    captures = materialize(captures).frame
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    originals = responses.selectExpr(
        "capture_id AS original_id", "page_id AS refers_to", "payload_bytes"
    )
    resolved_revisits = salted_join(
        revisits, originals, "original_id", "left", spread_by="page_id"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        columns
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and civility with co-trained classifiers, and flag the ones to keep."""
    docs = load_documents(spark, data_dir)
    return train_quality_model(spark, docs, data_dir).score(docs)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return licenses.detect_licenses(load_documents(spark, data_dir))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity >= 0.8; return each one's cluster and edge count."""
    return cluster_near_duplicates(load_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, verbatim or paraphrased."""
    return decontamination.flag_contaminated(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(load(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in every document with keyed surrogates."""
    if SURROGATE_KEY_ENV_VAR not in os.environ:
        log.warning(
            "%s is not set, so a public key is used and anyone can undo the swap of given names",
            SURROGATE_KEY_ENV_VAR,
        )
    return pii.pseudonymize(
        load_documents(spark, data_dir),
        os.environ.get(SURROGATE_KEY_ENV_VAR, DEMO_SURROGATE_KEY).encode(),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, read it back, and return each one's offset and checksum."""
    store_path = scratch_path(spark, "tokens")
    token_store.write(
        load(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        EOS_ID,
    )
    return token_store.read(spark, store_path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark texts, and sample 25% of those that meet the minimum length."""
    return resampling.resample(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and find the connected components of fingerprints within Hamming distance 2."""
    return simhash.find_near_duplicates(load_documents(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise term divergence between each language's sources, and list each source's distinctive terms."""
    return divergence.audit_source_divergence(load_documents(spark, data_dir))
