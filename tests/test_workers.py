"""Tests for two workers running the same stage, using synthetic sentences."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event
from unittest.mock import patch

import pytest

from newsloom.jobs import analyze, train
from newsloom.jobs.stages import Locations
from newsloom.jobs.workers import run_worker
from newsloom.sources import files
from newsloom.sources.store import NewsStore
from tests.support import frame, stop_before_finishing, collect_tuples


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    train.train_tone_model(
        frame(
            spark,
            "tone_examples",
            [(1, "открыл", "positive"), (2, "закрыт", "negative")],
        ),
        path,
    )
    return path


@pytest.fixture
def store(spark, tmp_path):
    store = NewsStore(spark, str(tmp_path))
    store.import_sentences(
        frame(spark, "mention_sentences", [(1, 1, "place", "закрыт", False)])
    )
    return store


def score(store, model):
    run_worker(
        store.spark, Locations(store.root, tone_model=model), "score", poll_seconds=0.1
    )


def test_concurrent_workers_process_batch_only_once(store, model):
    with patch.object(
        analyze, "best_tones", wraps=analyze.best_tones
    ) as best_tones_spy, ThreadPoolExecutor(2) as pool:
        list(pool.map(score, [store] * 2, [model] * 2))
    assert best_tones_spy.call_count == 1
    assert collect_tuples(store.scores.read(), "sentence_id") == [(1,)]


def test_failed_batch_is_retried_by_next_worker(spark, store, model):
    with stop_before_finishing("scores"):
        score(store, model)
    assert files.list_names(spark, f"{store.notices}/score") == []
    score(store, model)
    assert collect_tuples(store.scores.read(), "sentence_id") == [(1,)]


def test_takeover_from_stalled_worker_writes_no_duplicates(store, model):
    stalled = Event()
    resumed = Event()
    original_best_tones = analyze.best_tones

    def block_first_call(*args):
        if not stalled.is_set():
            stalled.set()
            assert resumed.wait(120)
        return original_best_tones(*args)

    with patch.object(analyze, "best_tones", block_first_call), ThreadPoolExecutor(
        1
    ) as pool:
        stalled_future = pool.submit(score, store, model)
        assert stalled.wait(120)
        score(store, model)
        assert not stalled_future.done()
        resumed.set()
        stalled_future.result()
    assert collect_tuples(store.scores.read(), "sentence_id") == [(1,)]
