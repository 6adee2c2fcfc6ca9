"""The archive of a stream: each post once across batches, retries and restarts. Posts are made up for the tests."""

from __future__ import annotations

import os
from datetime import date

from loomkit.plans import stream_jobs
from loomkit.streaming import archive
from test_streaming import SCHEMA, _paths, _posts, _write_batches

DAY = 86_400


def _stored(df) -> list[tuple]:
    return sorted((r.post_id, str(r.day), r.text) for r in df.collect())


def test_copies_in_other_batches_and_a_restart_change_nothing(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    rows = _posts([(0, " a "), (5, ""), (DAY - 1, "late day"), (DAY, "next day"), (3 * DAY, "x"), (10, "late post")])
    _write_batches(spark, src, [[rows[0], rows[0], rows[1]], [rows[1], rows[2], rows[3]]])
    out, checkpoint = _paths(scratch, "archive")
    stream_jobs.stream_posts_archive(spark, src, out, checkpoint, pattern="posts-*.parquet", max_files=1)
    _write_batches(spark, src, [[rows[0], rows[4]], [rows[5], rows[3], rows[4]]], start=2)
    found = stream_jobs.stream_posts_archive(spark, src, out, checkpoint, pattern="posts-*.parquet", max_files=1)
    days = ["2026-05-04"] * 3 + ["2026-05-05", "2026-05-07", "2026-05-04"]
    assert found.columns[:2] == ["day", "post_id"]
    assert _stored(found) == [(i, days[i], rows[i][-1]) for i in range(6)]


def test_a_batch_tried_again_replaces_what_it_wrote(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = _posts([(0, "a"), (1, "b"), (DAY, "c")])
    first, second = (spark.createDataFrame(part, SCHEMA) for part in (rows[:2], rows[1:]))
    for batch_id, batch, ids in [(0, first, [0, 1]), (1, second, [0, 1, 2]), (1, second, [0, 1, 2])]:
        archive.add_batch(batch, batch_id, "post_id", "created_at", out)
        assert [x[0] for x in _stored(archive.read_archive(spark, out, first.schema))] == ids
    one_day = archive.read_archive(spark, out, first.schema).where(f"day = DATE'{date(2026, 5, 5)}'")
    assert _stored(one_day) == [(2, "2026-05-05", "c")]
    assert "PartitionFilters: [isnotnull(day" in one_day._jdf.queryExecution().executedPlan().toString()
