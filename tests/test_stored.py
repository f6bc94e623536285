"""Stored tables leave no shuffled data behind."""

from __future__ import annotations

import time
from pathlib import Path

from tidewatch.sources.sinks import DROP_SHUFFLED, stored


def test_shuffled_data_goes_once_the_rows_are_stored(spark):
    home = Path(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()[0].getPath())
    files = lambda: set(home.rglob("shuffle_*.data"))
    before, setting = files(), spark.conf.get(DROP_SHUFFLED)
    assert len(stored(spark.range(1000).repartition(3, "id")).collect()) == 1000
    # Spark deletes them in the background.
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(DROP_SHUFFLED) == setting
