"""Hooks for user code that has no built-in column expression.

All hooks run user Python in Arrow batches (pandas UDFs, ``mapInPandas``,
Arrow-backed UDTFs), never row by row through pickling. Prefer built-in
expressions when they exist; these are the slow path.
"""

from __future__ import annotations

import subprocess
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, repeat
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


def scalar_udf(fn: Callable[..., pd.Series | pd.DataFrame], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized user function (Series in, Series or DataFrame out).

    Return a struct type to give a pair or several values per row.
    """
    return F.pandas_udf(fn, return_type)


def flat_map(
    df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, inputs: list[str], keep: list[str] | None = None
) -> DataFrame:
    """Apply ``fn(*input values)`` yielding zero or more rows per input row.

    Rows reach ``fn`` in Arrow batches through ``mapInPandas``; each output
    row carries the ``keep`` columns of its input row. ``schema`` describes
    the tuples ``fn`` yields.
    """
    keep = keep or []
    out_names = [f.split()[0] for f in schema.split(",")]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    full_schema = ", ".join([f"{c} {types[c]}" for c in keep] + [schema])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            kept = pdf[keep].itertuples(index=False, name=None) if keep else repeat(())
            for base, args in zip(kept, pdf[inputs].itertuples(index=False, name=None)):
                for produced in fn(*args):
                    rows.append(tuple(base) + tuple(produced))
            yield pd.DataFrame.from_records(rows, columns=keep + out_names)

    return df.select(*dict.fromkeys(keep + inputs)).mapInPandas(run, schema=full_schema)


def flat_map_udtf(
    df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, inputs: list[str], keep: list[str] | None = None
) -> DataFrame:
    """As ``flat_map``, as an Arrow-backed Python UDTF joined laterally in SQL.

    The UDTF is registered in the session, so SQL users can call it too; it
    is slower per row than ``flat_map``.
    """

    class _Rows:
        def eval(self, *args: Any) -> Iterator[tuple]:
            yield from fn(*args)

    table_fn = udtf(_Rows, returnType=schema, useArrow=True)
    spark = df.sparkSession
    name = f"lk_flat_map_{abs(hash(fn)) % 10**9}"
    spark.udtf.register(name, table_fn)
    keep = keep or []
    out_cols = [f.split()[0] for f in schema.split(",")]
    select = ", ".join([f"d.`{c}`" for c in keep] + [f"t.`{c}`" for c in out_cols])
    args = ", ".join(f"d.`{c}`" for c in inputs)
    return spark.sql(f"SELECT {select} FROM {{d_in}} AS d, LATERAL {name}({args}) AS t", d_in=df)


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """Run ``fn`` once per partition over an iterator of pandas batches."""
    return df.mapInPandas(fn, schema=schema)


def map_partitions_indexed(
    df: DataFrame, fn: Callable[[int, int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str
) -> DataFrame:
    """As ``map_partitions``, also passing the partition id and task attempt id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        yield from fn(ctx.partitionId(), ctx.taskAttemptId(), batches)

    return df.mapInPandas(run, schema=schema)


def _plain_keys(keys: pd.Series) -> pd.Series:
    """Keys as Python objects with NULL as None, so a NULL key is a group of its own."""
    return keys.astype(object).where(keys.notna(), None)


def fold_by_key(
    df: DataFrame,
    key: str,
    value: str,
    zero: Any,
    add: Callable[[Any, Any], Any],
    merge: Callable[[Any, Any], Any],
    result_type: str,
    out: str = "result",
) -> DataFrame:
    """Aggregate ``value`` per ``key`` with a user zero, add and merge function.

    Each task folds its rows into one partial per key, starting from
    ``zero`` (as an RDD's aggregate-by-key does per partition); partials are
    then shuffled by key and combined with ``merge``. A key's merge step sees
    at most one partial per task, so even a key holding a third of all rows
    is merged from a bounded number of small inputs.
    """
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, _acc {result_type}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # NULL keys form one group, as in groupBy; pandas would turn them into NaN.
        accs: dict[Any, Any] = {}
        for pdf in batches:
            for k, group in pdf.groupby(_plain_keys(pdf[key]), sort=False, dropna=False):
                k = None if pd.isna(k) else k
                accs[k] = reduce(add, group[value].tolist(), accs.get(k, zero))
        if accs:
            yield pd.DataFrame({key: pd.Series(list(accs.keys()), dtype=object), "_acc": list(accs.values())})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        total = reduce(merge, pdf["_acc"].tolist())
        k = pdf[key].iloc[0]
        return pd.DataFrame({key: pd.Series([None if pd.isna(k) else k], dtype=object), out: [total]})

    return (
        df.select(key, value)
        .mapInPandas(partials, schema=schema)
        .groupBy(key)
        .applyInPandas(combine, schema=f"{key} {key_type}, {out} {result_type}")
    )


def _drain(stream, sink: deque[str]) -> None:
    """Move a process's output lines into ``sink`` as they are printed."""
    for raw in stream:
        sink.append(raw.decode("utf-8").rstrip("\r\n"))
    stream.close()


def pipe_groups(
    df: DataFrame, group: str, order: str, line: Column, command: list[str], partitions: int | None = None
) -> DataFrame:
    """Feed each group's lines, in ``order``, to its own ``command`` process.

    Rows are hash-partitioned by group and sorted inside each partition, so
    a task streams one group after another into a fresh process, writing
    lines as Arrow batches arrive and passing printed lines on after each
    batch; neither a group nor its output is held in memory. Every line the
    processes print becomes a row. A process exiting with a non-zero status
    fails the task, and so the job.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = (
        df.repartition(n, group)
        .sortWithinPartitions(group, order)
        .select(F.col(group).alias("_g"), line.alias("_line"))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Output lines move from a reader thread through this queue and are
        # yielded after every input batch, so a long or chatty group is never
        # held in memory, on either side of the process.
        produced: deque[str] = deque()
        state: dict[str, Any] = {"proc": None, "reader": None, "closed": False}
        current: Any = object()

        def finish() -> None:
            proc = state["proc"]
            if proc is None:
                return
            try:
                proc.stdin.close()
            except BrokenPipeError:
                pass
            state["reader"].join()
            code = proc.wait()
            if code != 0:
                raise RuntimeError(f"command {command!r} exited with status {code}")
            state["proc"] = None

        def start() -> None:
            proc = subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
            state.update(proc=proc, closed=False)
            state["reader"] = threading.Thread(target=_drain, args=(proc.stdout, produced), daemon=True)
            state["reader"].start()

        def send(lines: list[str]) -> None:
            if state["closed"]:
                return
            try:
                state["proc"].stdin.write(("\n".join(lines) + "\n").encode("utf-8"))
            except BrokenPipeError:
                # The command stopped reading (as head does); its exit status decides.
                state["closed"] = True

        def ready() -> Iterator[pd.DataFrame]:
            lines = [produced.popleft() for _ in range(len(produced))]
            if lines:
                yield pd.DataFrame({"line": lines})

        for pdf in batches:
            for g, rows in groupby(zip(pdf["_g"].tolist(), pdf["_line"].tolist()), key=lambda r: r[0]):
                if g != current:
                    finish()
                    start()
                    current = g
                send([text for _, text in rows])
            yield from ready()
        finish()
        yield from ready()

    return prepared.mapInPandas(run, schema="line string")


def foreach_partition(df: DataFrame, fn: Callable[[Iterator[Any]], None]) -> None:
    """Run a custom sink once per partition, e.g. with one connection each."""
    df.foreachPartition(fn)
