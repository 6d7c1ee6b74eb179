"""Streaming and incremental jobs: results independent of batching, and restarts
that neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epipanel.plans import panels
from epipanel.sources import tables as S
from epipanel.streaming import refresh
from tests.oracle import assert_same_rows, run_sql

BATCHES = 5


@pytest.fixture(scope="module")
def feed_files(tmp_path_factory, sf0001):
    """The feed split into files in published_at order, oldest file first."""
    table = pq.read_table(S.table_path(sf0001, S.FEED))
    table = table.take(pc.sort_indices(table, [("published_at", "ascending"),
                                               ("report_id", "ascending")]))
    folder = tmp_path_factory.mktemp("feed-batches")
    size = -(-table.num_rows // BATCHES)
    paths = []
    for i in range(BATCHES):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _source_with(tmp_path, files, name="source"):
    folder = tmp_path / name
    folder.mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy2(f, folder / f.name)
    return str(folder)


def test_incremental_refresh_matches_panel_after_every_batch(spark, sf0001, tmp_path):
    feed = S.read_feed(spark, sf0001)
    daily = S.read_daily(spark, sf0001)
    ends = [dt.datetime(2021, 6, 1), dt.datetime(2022, 6, 1), dt.datetime(2030, 1, 1)]
    root = str(tmp_path / "refresh")
    for n, end in enumerate(ends, start=1):
        stored = refresh.refresh_panel(spark, feed, daily, root, ends, max_batches=1)
        expected = panels.one_shot_panel_frame(
            feed.where(feed.published_at <= end), daily)
        assert_same_rows(stored.toPandas(), expected.toPandas(), ["location", "date"])
    before = refresh.refresh_panel(spark, feed, daily, root, ends).toPandas()
    assert_same_rows(before, run_sql(sf0001, panels.ONE_SHOT_PANEL_SQL), ["location", "date"])


def test_refresh_writes_only_the_rows_that_a_batch_changes(spark, sf0001, tmp_path):
    feed, daily = S.read_feed(spark, sf0001), S.read_daily(spark, sf0001)
    ends = [dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 8)]
    root = tmp_path / "refresh"
    stored = refresh.refresh_panel(spark, feed, daily, str(root), ends)
    expected = panels.one_shot_panel_frame(feed.where(feed.published_at <= ends[1]), daily)
    assert_same_rows(stored.toPandas(), expected.toPandas(), ["location", "date"])
    first, second = (spark.read.parquet(str(f)).count() for f in sorted((root / "panel").iterdir()))
    assert 0 < second < first / 4
