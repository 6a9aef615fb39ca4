from __future__ import annotations

import pytest

from newsloom.operators.joins import BROADCAST_BYTES_KEY
from newsloom.session import build_session

# Disable the optimizing JIT compiler (C2): its overhead outweighs the benefit for thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "newsloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose unintended shifts in wall-clock timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def without_broadcast(spark):
    """Disable broadcast joins to simulate production-sized tables."""
    settings = {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with each join strategy."""
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcast")
