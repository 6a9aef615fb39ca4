"""Tests for concurrent writes to a table or store. All pages and articles are synthetic."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from unittest.mock import patch

import pytest

from newsloom.jobs import analyze, ingest, maintain, train
from newsloom.jobs.stages import Locations
from newsloom.jobs.workers import run_worker
from newsloom.operators import gazetteer, tone
from newsloom.sources import files
from newsloom.sources.batches import (
    BatchTable,
    CommitConflictError,
    retried,
    superseded,
)
from tests.support import article_html, frame, stop_before_finishing, collect_tuples
from tests.test_store import (
    GAZETTEER_ENTRIES,
    LISTING_URL,
    NOON,
    snapshot_store,
    run_all,
    create_seeded_store,
)

EXAMPLES = [(1, "открыл", "positive"), (2, "закрыт", "negative")]


def test_concurrent_claims_have_exactly_one_winner_per_slot(spark, tmp_path):
    barrier = Barrier(8)

    def claim_all(name):
        return [
            (barrier.wait(60), files.claim(spark, f"{tmp_path}/_{slot}", name))[1]
            for slot in range(30)
        ]

    with ThreadPoolExecutor(8) as pool:
        claim_results = list(pool.map(claim_all, "abcdefgh"))
    assert all(len(set(winners)) == 1 for winners in zip(*claim_results))


def test_concurrent_appends_do_not_lose_rows_or_duplicate_ids(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint, writer int", ids="id")

    @retried
    def append_next_id(writer_id):
        snapshot = table.pinned()
        snapshot.append(
            frame(spark, table.schema, [(snapshot.greatest_id() + 1, writer_id)])
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_next_id, range(12)))
    assert collect_tuples(table.read(), "id") == [(n,) for n in range(1, 13)]
    assert collect_tuples(table.read(), "writer") == [(n,) for n in range(12)]
    assert superseded(spark, table.path) == []


def test_next_writer_completes_commit_interrupted_after_claim(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    stale_snapshot = table.pinned()
    with stop_before_finishing(tmp_path.name, "write_marker"):
        table.append(spark.range(1), "first")
    assert collect_tuples(table.read()) == []
    with pytest.raises(CommitConflictError):
        stale_snapshot.append(spark.range(5, 6))
    table.append(spark.range(1), "first")
    assert collect_tuples(table.read()) == [(0,)]


def test_job_with_conflict_on_every_write_matches_serial_run(spark, tmp_path):
    index = gazetteer.build_index(frame(spark, "gazetteer", GAZETTEER_ENTRIES))
    model = tone.fit(frame(spark, "tone_examples", EXAMPLES))
    baseline_store, shared_store = (
        create_seeded_store(spark, tmp_path / name) for name in ("alone", "shared")
    )
    run_all(baseline_store, index, model)
    original_claim = files.claim
    pending_conflicts = ["rejects", "articles", "sentences", "extracted", "scores"]

    def claim_after_concurrent_run(spark, slot, name):
        if pending_conflicts and f"/{pending_conflicts[0]}/" in slot:
            pending_conflicts.pop(0)
            run_all(shared_store, index, model)
        return original_claim(spark, slot, name)

    with patch.object(files, "claim", claim_after_concurrent_run):
        run_all(shared_store, index, model)
    assert not pending_conflicts and snapshot_store(shared_store) == snapshot_store(
        baseline_store
    )
    assert collect_tuples(shared_store.scores.read()) == collect_tuples(
        baseline_store.scores.read()
    )


@pytest.mark.parametrize("upkeep", [maintain.repair_sentences, maintain.compact_store])
def test_maintenance_during_writes_does_not_lose_or_duplicate_rows(
    spark, tmp_path, upkeep
):
    index = gazetteer.build_index(frame(spark, "gazetteer", GAZETTEER_ENTRIES))
    model = tone.fit(frame(spark, "tone_examples", EXAMPLES))
    baseline_store, shared_store = (
        create_seeded_store(spark, tmp_path / name) for name in ("alone", "shared")
    )
    run_all(baseline_store, index, model)
    original_claim = files.claim
    pending_conflicts = ["articles", "sentences", "extracted", "scores"]

    def claim_after_maintenance(spark, slot, name):
        if pending_conflicts and f"/{pending_conflicts[0]}/" in slot:
            pending_conflicts.pop(0)
            upkeep(shared_store)
        return original_claim(spark, slot, name)

    with patch.object(files, "claim", claim_after_maintenance):
        run_all(shared_store, index, model)
    run_all(shared_store, index, model)
    assert not pending_conflicts and snapshot_store(shared_store) == snapshot_store(
        baseline_store
    )


@pytest.mark.parametrize("is_compacted", [False, True])
def test_upsert_during_extraction_leaves_no_stale_sentences(
    spark, tmp_path, is_compacted
):
    store = create_seeded_store(spark, tmp_path)
    index = gazetteer.build_index(frame(spark, "gazetteer", GAZETTEER_ENTRIES))
    original_claim = files.claim
    pending_edits = [
        (1, LISTING_URL + "known", NOON, article_html("T", "Планетарий открыт."))
    ]

    def claim_after_upsert(spark, slot, name):
        if pending_edits:
            ingest.upsert_latest(
                store, frame(spark, "article_pages", [pending_edits.pop()])
            )
        return original_claim(spark, slot, name)

    with patch.object(files, "claim", claim_after_upsert):
        analyze.extract_pending(store, index)
    if is_compacted:
        maintain.compact_store(store)
    analyze.extract_pending(store, index)
    assert collect_tuples(store.extracted_sentences(), "news_id", "sentence") == [
        (n, "Планетарий открыт.") for n in (1, 2)
    ]


def test_worker_processes_own_stage_and_times_out_on_stalled_upstream(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path / "store")
    train.train_tone_model(
        frame(spark, "tone_examples", EXAMPLES), str(tmp_path / "model")
    )
    with pytest.raises(TimeoutError):
        run_worker(
            spark,
            Locations(store.root, tone_model=str(tmp_path / "model")),
            "score",
            patience_seconds=1,
        )
    assert (
        store.pending_sentences().rows.isEmpty()
        and not store.pending_news().rows.isEmpty()
    )
