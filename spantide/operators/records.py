"""Attaching records logged against open spans (LLM calls, tool calls, events,
alternatives, reasoning, confidence) to their spans.

Records are first gathered per span in one aggregate, in order, then joined to the current
spans on (trace_id, span_id).  Records naming no current span are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.functions import array_size0, clamp_unit, empty_if_null, span_tokens
from spantide.functions.json_columns import ANY_LENGTH, members
from spantide.operators.rollup import finish_rollup, rollup_aggregates, with_call_measures
from spantide.schemas import EVENT, LLM_CALL, TOOL_CALL


def _payload(name: str) -> Column:
    return members(F.col("payload"), name)[name]


def _token_count(field: str) -> Column:
    """A token count of the payload; 0 unless it is a JSON number."""
    options = ANY_LENGTH | {"allowNonNumericNumbers": "false"}
    count = F.from_json("payload", f"token_usage struct<{field}:double>", options)["token_usage"][field]
    return F.coalesce(count.try_cast("long"), F.lit(0).cast("long")).alias(field)


def _in_order(record_type: str, value: Column) -> Column:
    """The values of one record type by ``seq``."""
    found = F.when(F.col("record_type") == record_type, F.struct("seq", value.alias("value")))
    by_seq = F.array_sort(F.collect_list(found), lambda a, b: F.when(a["seq"] < b["seq"], -1).otherwise(1))
    return F.transform(by_seq, lambda r: r["value"])


def _last(record_type: str, value: Column) -> Column:
    """The highest ``seq`` of one record type with its value; NULL without such a record."""
    return F.max_by(F.struct(value.alias("value")), F.when(F.col("record_type") == record_type, F.col("seq")))


def records_by_span(span_records: DataFrame) -> DataFrame:
    """Per (trace_id, span_id): the logged calls, events and alternatives in order, the
    last reasoning and confidence, and the number of records.

    A record sent again counts once.  A payload that does not parse gives an empty call.
    """
    records = span_records.dropDuplicates(["trace_id", "span_id", "seq"])
    usage = F.struct(*[_token_count(f) for f in ("prompt_tokens", "completion_tokens", "total_tokens")])
    llm_call = F.from_json("payload", LLM_CALL, ANY_LENGTH).withField("token_usage", usage)
    return records.groupBy("trace_id", "span_id").agg(
        F.count(F.lit(1)).alias("attached_records"),
        _in_order("llm_call", llm_call).alias("_llm_calls"),
        _in_order("tool_call", F.from_json("payload", TOOL_CALL, ANY_LENGTH)).alias("_tool_calls"),
        _in_order("event", F.from_json("payload", EVENT, ANY_LENGTH)).alias("_events"),
        _in_order("alternative", _payload("value")).alias("_alternatives"),
        _last("reasoning", _payload("text")).alias("_reasoning"),
        _last("confidence", _payload("value").try_cast("double")).alias("_confidence"),
    )


def complete_spans(current_spans: DataFrame, span_records: DataFrame) -> DataFrame:
    """Every current span with its logged records applied, and their number in
    ``attached_records`` (0 without any)."""
    joined = current_spans.join(records_by_span(span_records), ["trace_id", "span_id"], "left")
    extended = {}
    for name in ("llm_calls", "tool_calls", "events", "alternatives"):
        kind = current_spans.schema[name].dataType
        own, logged = (F.coalesce(F.col(c), F.array().cast(kind)) for c in (name, f"_{name}"))
        extended[name] = F.concat(own, logged.cast(kind))
    return joined.withColumns(
        {
            **extended,
            "reasoning": F.when(F.col("_reasoning").isNotNull(), empty_if_null("_reasoning.value")).otherwise(
                empty_if_null("reasoning")
            ),
            "confidence": F.when(F.col("_confidence").isNotNull(), clamp_unit("_confidence.value")).otherwise(
                F.col("confidence")
            ),
            "attached_records": F.coalesce("attached_records", F.lit(0).cast("long")),
        }
    ).select(*current_spans.columns, "attached_records")


def attach_span_records(current_spans: DataFrame, span_records: DataFrame) -> DataFrame:
    """Current spans that have records, with the records applied in order."""
    return (
        complete_spans(current_spans, span_records)
        .where(F.col("attached_records") > 0)
        .select(
            "service_name",
            "trace_id",
            "start_ms",
            "span_id",
            *[array_size0(c).alias(f"{c}_count") for c in ("llm_calls", "tool_calls", "events")],
            "alternatives",
            "reasoning",
            "confidence",
            span_tokens("llm_calls").alias("total_tokens"),
        )
    )


def completed_traces(completed: DataFrame) -> DataFrame:
    """One summary per trace of completed spans, in which logged calls count."""
    measured = with_call_measures(completed, "attached_records")
    attached = F.sum("attached_records").alias("attached_records")
    traces = finish_rollup(measured.groupBy("trace_id").agg(*rollup_aggregates(), attached), "attached_records")
    return traces.select(
        "trace_id",
        "service_name",
        "span_count",
        "error_count",
        "attached_records",
        "total_llm_calls",
        "total_tool_calls",
        "total_tokens",
        "total_cost",
        "status",
    )
