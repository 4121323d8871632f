"""Fan-out to several sinks: a failing sink does not stop the others."""

import os
import tempfile
import threading

import pytest
from pyspark.errors import StreamingQueryException
from spantide.sources.fan_out import FanOut, all_succeeded, fan_out, read_report
from spantide.streaming.runner import read_batches, run_available, write_batch
from spantide.tables import read_table, stream_table, table_path


def test_failing_sink_is_reported_and_the_rest_still_write(spark):
    out = tempfile.mkdtemp(prefix="fanout-")
    df = spark.range(10).withColumnRenamed("id", "n")

    def broken(batch, batch_id):
        raise RuntimeError("sink unavailable")

    def to_parquet(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    results = fan_out(df, 7, {"first": broken, "second": to_parquet})
    assert [(r.sink, r.ok) for r in results] == [("first", False), ("second", True)]
    assert "sink unavailable" in results[0].error
    assert not all_succeeded(results)
    assert spark.read.parquet(os.path.join(out, "batch=7")).count() == 10


def test_batch_of_a_failed_sink_comes_again(spark, sf001, tmp_path):
    out, down = str(tmp_path), [True]

    def recovering(batch, batch_id):
        if down[0]:
            raise RuntimeError("sink unavailable")
        write_batch(batch, f"{out}/late", batch_id)

    sinks = {"late": recovering, "steady": lambda batch, batch_id: write_batch(batch, f"{out}/steady", batch_id)}

    def run():
        stream = stream_table(spark, table_path(sf001, "span_versions"), "span_versions")
        writer = stream.writeStream.foreachBatch(FanOut(sinks, f"{out}/report")).option("checkpointLocation", f"{out}/progress")
        run_available(writer.trigger(availableNow=True).start())

    with pytest.raises(StreamingQueryException):
        run()
    assert {(r.sink, r.ok, r.batch_ok) for r in read_report(spark, f"{out}/report").collect()} == {
        ("late", False, False),
        ("steady", True, False),
    }
    down[0] = False
    run()
    assert all(r.batch_ok for r in read_report(spark, f"{out}/report").collect())
    sent = read_table(spark, sf001, "span_versions").count()
    assert [read_batches(spark, f"{out}/{name}").count() for name in sinks] == [sent, sent]


def test_sinks_side_by_side_do_not_wait_for_each_other(spark, tmp_path):
    both = threading.Barrier(2, timeout=60)

    def broken(batch, batch_id):
        both.wait()
        raise RuntimeError("sink unavailable")

    def to_parquet(batch, batch_id):
        both.wait()
        batch.write.parquet(f"{tmp_path}/batch={batch_id}")

    results = fan_out(spark.range(10), 7, {"first": broken, "second": to_parquet}, attempts=1, side_by_side=True)
    assert [(r.sink, r.ok, r.error) for r in results] == [
        ("first", False, "RuntimeError: sink unavailable"),
        ("second", True, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/batch=7").count() == 10
