"""Records split at the first comma, ordered reductions, nested people and quarantined records."""

from __future__ import annotations
from loomkit.plans import record_jobs
from loomkit.streaming.jobs import latest_snapshot, seeded_running_counts


def test_key_value_files_split_at_the_first_comma(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'key,value\r\nk,a,b\r\nk,"q"\nkey,value\n\nlone\nk,')
    (tmp_path / "b.csv").write_bytes(b"key,value\nk,last\r")
    got = {r.key: r.vals for r in record_jobs.key_value_files_by_key(spark, str(tmp_path)).collect()}
    assert got == {"k": 'a,b,"q",,last\r', "key": "value", "lone": ""}


def test_seed_survives_an_interrupted_first_start(spark, tmp_path):
    posts = tmp_path / "posts"
    spark.createDataFrame([("a b",)], "text string").write.parquet(str(posts))
    (tmp_path / "ck-seed").mkdir()
    seed = spark.createDataFrame([("a", 2), ("z", 5)], "word string, n int")
    stream = spark.readStream.schema("text string").parquet(str(posts))
    seeded_running_counts(spark, stream, seed, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert {r.word: r.cnt for r in latest_snapshot(spark, str(tmp_path / "out")).collect()} == {"a": 3, "b": 1, "z": 5}
