"""Texts longer than JSON readers accept by default are kept whole.

All requests and calls are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from spantide.functions import json_columns
from spantide.operators import normalize
from spantide.sources import ingest

LONG = 150_000_000


def long_text():
    """LONG letters that the optimizer doesn't put in the plan."""
    return F.repeat(F.lit("x"), (F.col("id") + LONG).cast("int"))


def bodies(spark, template: str, route: str):
    """One ingest request whose body has LONG letters in place of @."""
    before, after = template.split("@")
    body = F.concat(F.lit(before), long_text(), F.lit(after))
    return spark.range(1).select(F.lit(1).cast("long").alias("batch_id"), F.timestamp_seconds(F.lit(0)).alias("received_at"), F.lit(route).alias("route"), body.alias("body"))


SPAN = '"trace_id":"t","name":"n"'


@pytest.mark.parametrize("route, read", [(ingest.NESTED_ROUTE, ingest.ingest_nested), (ingest.FLAT_ROUTE, ingest.ingest_flat)])
def test_requests_are_stored_whole(spark, route, read):
    body = f'{{"spans":[{{{SPAN},"span_id":"a","start_time":1.5,"input":"@"}},{{{SPAN},"span_id":"b","start_time":2}},{{{SPAN},"span_id":"c"}}]}}'
    batches = bodies(spark, body, route)
    stored = {r.span_id: r.n for r in read(batches).select("span_id", F.length("input").alias("n")).collect()}
    assert stored == {"a": LONG, "b": 0}
    if route == ingest.FLAT_ROUTE:
        return
    assert [(r.span_index, r.reasons) for r in ingest.validate_records(batches).collect()] == [(2, ["missing:start_time"])]
    report = ingest.batch_report(batches).first()
    assert (report.received, report.accepted, report.rejected) == (3, 2, 1)


def test_strings_that_hold_objects_are_no_spans(spark):
    span = f'{{{SPAN},"span_id":"a","start_time":1}}'
    text = '"' + span.replace('"', '\\"') + '"'
    spelled = text.replace('"{', '"\\u007b', 1)
    rows = {1: f'{{"spans":[{span},{text},null,5,{{}}]}}', 2: f'{{"spans":[{spelled}]}}', 3: f'{{"spans":[{span[:-1]},"alternatives":["{{"]}}]}}', 4: f'{{"spans":[{span},null],"x":["{{"]}}'}
    batches = spark.createDataFrame(list(rows.items()), "batch_id long, body string").withColumns({"received_at": F.timestamp_seconds(F.lit(0)), "route": F.lit(ingest.NESTED_ROUTE)})
    missing = [f"missing:{f}" for f in ("name", "span_id", "start_time", "trace_id")]
    got = {(r.batch_id, r.span_index): r.reasons for r in ingest.validate_records(batches).collect()}
    assert got == {(1, 1): [*missing, "not_object"], (1, 2): [*missing, "not_object"], (1, 3): [*missing, "not_object"], (1, 4): missing, (2, 0): [*missing, "not_object"], (4, 1): [*missing, "not_object"]}


@pytest.mark.parametrize(
    "run_type, request_, response",
    [
        ("openai.completion", '{"model":"m","prompt":"@"}', '{"choices":[{"text":"fine"}]}'),
        ("openai.chat", '{"model":"m","messages":[{"role":"user","content":"@"}]}', '{"choices":[{"message":{"content":"fine"}}]}'),
        ("anthropic.messages", '{"model":"m","messages":[{"role":"user","content":"@"}]}', '{"content":[{"type":"text","text":"fine"}]}'),
        ("langchain.llm", '{"model_name":"m","input":"@"}', '{"generations":[[{"text":"fine"}]],"llm_output":{"token_usage":{}}}'),
        ("fn.llm", '{"model":"m","args":{"messages":[{"role":"user","content":"@"}]}}', '{"return":"fine"}'),
    ],
)
def test_logged_calls_keep_long_prompts(spark, run_type, request_, response):
    before, after = request_.split("@")
    call = spark.range(1).select(
        *[F.lit("c").alias(c) for c in ("call_id", "trace_id", "parent_span_id", "service_name", "name", "class_name")], F.lit(run_type).alias("run_type"),
        F.lit(1.0).alias("start_time"), F.lit(2.0).alias("end_time"), F.lit(response).alias("response"),
        F.concat(F.lit(before), long_text(), F.lit(after)).alias("request"), F.lit(None).cast("struct<type:string,message:string,stack:string>").alias("exception"),
    )
    spans = normalize.all_call_spans(call.where(F.col("run_type") == run_type))
    got = spans.select("input", "output", F.col("llm_calls")[0]["model"].alias("model"), F.length(F.col("llm_calls")[0]["messages"][0]["content"]).alias("n")).first()
    assert (got.output, got.model, got.n) == ("fine", "m", LONG)
    assert run_type == "fn.llm" or "xxx" in got.input


def test_text_layout_goes_both_ways(spark):
    rows = [(1, 30_000_000), (2, 3)]
    tool = F.struct(F.lit("t").alias("name"), F.lit('{"a":[1,"b"]}').alias("arguments"), F.repeat(F.lit("x"), F.col("n")).alias("result"), F.lit(None).cast("string").alias("error"), F.lit(1.5).alias("duration_ms"))
    call = F.from_json(F.lit('{"model":"m","messages":[{"role":"user","content":"é"}],"token_usage":{"prompt_tokens":1,"completion_tokens":2,"total_tokens":3}}'), json_columns.LLM_CALL)
    event = F.from_json(F.lit('{"name":"e","timestamp":1.5,"attributes":"{\\"k\\":1}"}'), json_columns.EVENT)
    spans = spark.createDataFrame(rows, "id long, n int").select("id", F.array(tool).alias("tool_calls"), F.array(call).alias("llm_calls"), F.array(event).alias("events"))
    back = json_columns.from_text_layout(json_columns.to_text_layout(spans))
    digest = lambda df: sorted((r.id, r.h) for r in df.select("id", F.sha2(F.to_json(F.struct("tool_calls", "llm_calls", "events")), 256).alias("h")).collect())
    assert digest(back) == digest(spans)
