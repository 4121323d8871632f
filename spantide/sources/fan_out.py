"""Sending each micro-batch to several sinks.

A sink is any callable ``(DataFrame, batch_id) -> None``.  Every batch is
persisted once, handed to each sink in turn, and unpersisted; a failing sink is
tried again, and the remaining sinks still run.  The batch succeeds only when every
sink succeeded.  Used directly on a DataFrame or as a ``foreachBatch`` function
of a streaming query, which then repeats a failed batch when it is started again.  Sinks
must therefore replace what they wrote for the same ``batch_id`` before.

With ``side_by_side`` the sinks run at the same time, and each reads the batch from its
source.  This suits batches that are only read, like new files of a table: reading them
again costs less than keeping them, and a file that one task must read whole doesn't hold
up one sink after the other.  Batches that are costly to compute, random or stateful
should be persisted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RESULT_COLUMNS = "sink string, ok boolean, error string"
RESULT_TYPE = "array<struct<sink: string, ok: boolean, error: string>>"
Sink = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class SinkResult:
    batch_id: int
    sink: str
    ok: bool
    error: str | None


class SinksFailed(RuntimeError):
    """Some sinks did not take a batch, so it must be delivered again."""


def _deliver(df: DataFrame, batch_id: int, name: str, sink: Sink, attempts: int) -> SinkResult:
    error = None
    for _ in range(attempts):
        try:
            sink(df, batch_id)
            return SinkResult(batch_id, name, True, None)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return SinkResult(batch_id, name, False, error)


def _deliver_side_by_side(df: DataFrame, batch_id: int, sinks: Mapping[str, Sink], attempts: int) -> list[SinkResult]:
    with ThreadPoolExecutor(max(1, len(sinks))) as pool:
        # Each thread gets its own copy of the stream's job group, so that stopping the stream cancels its jobs.
        running = [
            pool.submit(inheritable_thread_target(df.sparkSession)(_deliver), df, batch_id, name, sink, attempts)
            for name, sink in sinks.items()
        ]
        return [r.result() for r in running]


def fan_out(
    df: DataFrame, batch_id: int, sinks: Mapping[str, Sink], attempts: int = 3, side_by_side: bool = False
) -> list[SinkResult]:
    """Write ``df`` to every sink, trying each up to ``attempts`` times; one result per sink."""
    if side_by_side:
        return _deliver_side_by_side(df, batch_id, sinks, attempts)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [_deliver(cached, batch_id, name, sink, attempts) for name, sink in sinks.items()]
    finally:
        cached.unpersist()


def _result_rows(spark: SparkSession, results: list[SinkResult]) -> DataFrame:
    """One row per result, made of literals: writing them starts no Python worker."""
    rows = F.array(*[F.struct(F.lit(r.sink), F.lit(r.ok), F.lit(r.error)) for r in results])
    return spark.range(0, 1, 1, 1).select(F.inline(rows.cast(RESULT_TYPE)))


def all_succeeded(results: list[SinkResult]) -> bool:
    return all(r.ok for r in results)


class FanOut:
    """A ``foreachBatch`` function that fans each micro-batch out.

    The results of each batch, one row per sink, are written under ``report``.  If a sink
    failed, :class:`SinksFailed` is raised after the others have run; the batch is then not
    committed and comes again with the next start of the query.
    """

    def __init__(self, sinks: Mapping[str, Sink], report: str, attempts: int = 3, side_by_side: bool = False):
        self.sinks = dict(sinks)
        self.report = report
        self.attempts = attempts
        self.side_by_side = side_by_side

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        results = fan_out(df, batch_id, self.sinks, self.attempts, self.side_by_side)
        _result_rows(df.sparkSession, results).write.mode("overwrite").parquet(f"{self.report}/batch_id={batch_id}")
        if not all_succeeded(results):
            raise SinksFailed("; ".join(f"{r.sink}: {r.error}" for r in results if not r.ok))


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """One row per batch and sink of its latest delivery, with the outcome of the whole batch."""
    schema = f"{RESULT_COLUMNS}, batch_id long"
    whole = F.min("ok").over(Window.partitionBy("batch_id"))
    results = spark.read.schema(schema).parquet(report)
    return results.select("batch_id", "sink", "ok", "error", whole.alias("batch_ok"))
