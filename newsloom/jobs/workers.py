"""Pipeline workers that coordinate only through a shared store.

Writes use optimistic concurrency control: a worker reads a snapshot of the tables, and its write commits
only if the target table has not changed since. On conflict it continues with the remaining work, so a
worker can safely stop at any point.

Two workers running the same pass would waste cluster resources on duplicate work. Each therefore holds a
lease while it runs, and other workers for that stage wait for the next pass. The lease is advisory: it
expires within seconds if its worker stops or stalls, and correctness does not depend on it.
"""

from __future__ import annotations

import hashlib
import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from uuid import uuid4

from pyspark.sql import SparkSession

from newsloom.jobs.stages import Locations, run_stages
from newsloom.site_profile import DEFAULT_SITE, SiteProfile
from newsloom.sources import files
from newsloom.sources.store import NewsStore

# A lease expires if it is not renewed within this many seconds.
HEARTBEAT_SECONDS = 15


def run_worker(
    spark: SparkSession,
    at: Locations,
    stage: str,
    site: SiteProfile = DEFAULT_SITE,
    poll_seconds: float = 5,
    patience_seconds: float = 3600,
) -> None:
    """Poll the store and rerun one stage whenever it changes, until no stage has pending work.

    If the listings and pages paths are set, the worker also waits for that input to be ingested. Raises
    `TimeoutError` if other stages have pending work and the store is unchanged for `patience_seconds`.
    """
    store = NewsStore(spark, at.store)
    last_state = None
    changed_at = time.monotonic()
    fingerprint = _fingerprint_input(spark, at) if at.listings and at.pages else None

    def has_ingest_marker() -> bool:
        return fingerprint in files.list_names(spark, store.receipts)

    while time.monotonic() - changed_at <= patience_seconds:
        is_ingested = fingerprint is None or has_ingest_marker()
        state = is_ingested, [table.batches()[-1:] for table in store.queue_tables()]
        if state == last_state:
            time.sleep(poll_seconds)
            continue
        with _hold_worker_lease(
            spark, f"{store.notices}/{stage}", poll_seconds, patience_seconds / 2
        ):
            if stage != "ingest" or not has_ingest_marker():
                run_stages(spark, at, [stage], site)
            if stage == "ingest":
                files.make_folder(spark, f"{store.receipts}/{fingerprint}")
        # Each stage feeds only the next, so checking in pipeline order cannot miss work that advances between checks.
        if (
            is_ingested
            and store.pending_news().rows.isEmpty()
            and store.pending_sentences().rows.isEmpty()
        ):
            return
        last_state, changed_at = state, time.monotonic()
    raise TimeoutError(
        f"work is left in {at.store}, but no worker has written for {patience_seconds} seconds"
    )


@contextmanager
def _hold_worker_lease(
    spark: SparkSession, folder: str, poll_seconds: float, longest_wait: float
) -> Iterator[None]:
    """Wait up to `longest_wait` seconds for other workers' leases, then hold a lease until the block exits."""
    lease_id = uuid4().hex
    deadline = time.monotonic() + longest_wait
    stop_event = Event()
    fs, lease_dir = files.resolve_path(spark, files.make_folder(spark, folder))
    lease_path = files.resolve_path(spark, f"{folder}/{lease_id}")[1]

    def should_wait() -> bool:
        other_leases = (
            lease
            for lease in fs.listStatus(lease_dir)
            if lease.getPath().getName() != lease_id
        )
        ages = (
            abs(time.time() - lease.getModificationTime() / 1000)
            for lease in other_leases
        )
        return time.monotonic() < deadline and any(
            age < HEARTBEAT_SECONDS for age in ages
        )

    def renew_lease() -> None:
        while not stop_event.wait(HEARTBEAT_SECONDS / 30):
            if spark.sparkContext.statusTracker().getActiveJobsIds():
                fs.setTimes(lease_path, int(time.time() * 1000), -1)

    # If two workers create leases at the same time, both back off and retry with jitter.
    while True:
        if not should_wait():
            fs.create(lease_path, False).close()
            if not should_wait():
                break
            fs.delete(lease_path, False)
        time.sleep(poll_seconds * random.uniform(0.5, 1.5))
    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs.delete(lease_path, False)


def _fingerprint_input(spark: SparkSession, at: Locations) -> str:
    """Hash the input paths and sizes, so that a directory that has grown is ingested again."""
    input_metadata = [
        (files.address(spark, path), files.total_bytes(spark, path))
        for path in (at.listings, at.pages)
    ]
    return hashlib.sha256(repr(input_metadata).encode()).hexdigest()[:32]
