"""Ingest envelopes: unpack, validate, normalise and store spans.

An envelope is one JSON body ``{"spans": [...], "service_name", "service_version"}``
received on a route.  ``/v1/ingest`` carries nested spans (epoch-second times,
call arrays, enumerated kind and status); ``/ingest`` carries the legacy flat
shape (ISO 8601 or epoch times, one inline model call, ``tools_called`` names,
``metadata``).

Each span element is kept as JSON text after the body is parsed and exploded,
then checked and parsed on its own, so one bad span is quarantined with its
reasons while the good spans of the same body proceed.  Bodies and spans of any
length are parsed with declared schemas.  Times are read as numbers and as text,
which tells a JSON number from a string holding digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.functions import (
    duration_ms,
    empty_if_null,
    epoch_to_ms_timestamp,
    month_key,
    span_cost,
    span_tokens,
    token_cost,
)
from spantide.functions.json_columns import ANY_LENGTH, is_json_object
from spantide.schemas import EVENT, SPAN, SPAN_KINDS, SPAN_STATUSES, TOOL_CALL

NESTED_ROUTE = "/v1/ingest"
FLAT_ROUTE = "/ingest"
REQUIRED_SPAN_FIELDS = ["trace_id", "span_id", "name", "start_time"]
TIME_FIELDS = ["start_time", "end_time"]

BODY_SCHEMA = T.StructType(
    [
        T.StructField("spans", T.ArrayType(T.StringType())),
        T.StructField("service_name", T.StringType()),
        T.StructField("service_version", T.StringType()),
    ]
)

FLAT_SPAN = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("input", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("events", T.ArrayType(EVENT)),
        T.StructField("model", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("reasoning", T.StringType()),
        T.StructField("tools_called", T.ArrayType(T.StringType())),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("stack_trace", T.StringType()),
    ]
)

# Columns of a stored span row, in order.
STORED_SPAN_COLUMNS = [
    "batch_id",
    "span_index",
    "trace_id",
    "span_id",
    "parent_span_id",
    "name",
    "kind",
    "status",
    "start_time",
    "end_time",
    "duration_ms",
    "service_name",
    "service_version",
    "input",
    "output",
    "reasoning",
    "confidence",
    "alternatives",
    "tool_calls",
    "llm_calls",
    "context_tokens_used",
    "context_tokens_limit",
    "error_message",
    "error_type",
    "stack_trace",
    "attributes",
    "events",
    "total_tokens",
    "total_cost",
    "created_at",
    "month",
]

# The fields that decide on a span, as text and, for times, as numbers.
CHECKED_TEXT = "trace_id string, span_id string, name string, kind string, status string, start_time string, end_time string"
CHECKED_TIMES = "start_time double, end_time double"
_NUMBERS_ONLY = ANY_LENGTH | {"allowNonNumericNumbers": "false"}

# A string that may hold an object, where an array's element can stand.
_OBJECT_IN_STRING = r'[\[,]\s*"(?:\{|\\u007[bB])'
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _elements_that_are_objects() -> Column:
    """For a body in which a string may hold an object: whether each element is an object itself.

    Elements that all parse as objects are such; otherwise each one's value is looked at,
    which works for bodies up to about 100 MB.  NULL if that fails.
    """
    texts = F.col("_body.spans")
    all_objects = F.from_json("body", "spans array<struct<trace_id:string>>", ANY_LENGTH)["spans"].isNotNull()
    values = F.from_json("body", "spans array<variant>", ANY_LENGTH)["spans"]
    one_by_one = F.transform(values, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))
    return F.when(all_objects, F.transform(texts, lambda t: t.isNotNull())).otherwise(one_by_one)


def parse_bodies(span_batches: DataFrame) -> DataFrame:
    """Add ``_body``, the envelope parsed with its declared schema, and ``_objects``, whether each
    element of its spans array is an object.  Spans are NULL unless the whole body is
    one JSON object with a spans array, and the elements can be told from strings."""
    body = F.when(is_json_object(F.col("body")), F.from_json("body", BODY_SCHEMA, ANY_LENGTH))
    parsed = span_batches.withColumn("_body", body)
    by_text = F.transform(F.col("_body.spans"), lambda t: F.coalesce(t.startswith("{"), F.lit(False)))
    parsed = parsed.withColumn("_objects", F.when(F.col("body").rlike(_OBJECT_IN_STRING), _elements_that_are_objects()).otherwise(by_text))
    return parsed.withColumn("_body", F.col("_body").withField("spans", F.when(F.col("_objects").isNotNull(), F.col("_body.spans"))))


def bad_bodies(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_body.spans").isNull())


def span_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each good body's spans array: its position and JSON text,
    whether it is an object (``_object``; text that holds an object is still text), and the
    checked fields of an object as text (``_text``) and numbers (``_number``)."""
    good = parsed.where(F.col("_body.spans").isNotNull())
    exploded = good.select(
        "batch_id",
        "received_at",
        "route",
        F.col("_body.service_name").alias("_env_service"),
        F.col("_body.service_version").alias("_env_version"),
        F.posexplode(F.arrays_zip(F.col("_body.spans").alias("text"), F.col("_objects").alias("object"))).alias("span_index", "_element"),
    )
    elements = exploded.withColumns(
        {"span_index": F.col("span_index").cast("int"), "span_text": F.col("_element.text"), "_object": F.col("_element.object")}
    ).drop("_element")
    checked = lambda fields: F.when(F.col("_object"), F.from_json("span_text", fields, _NUMBERS_ONLY))
    return elements.withColumns({"_text": checked(CHECKED_TEXT), "_number": checked(CHECKED_TIMES)})


def _present(field: str) -> Column:
    """Whether a field is there and not null."""
    return F.col(f"_text.{field}").isNotNull()


def _numeric(field: str) -> Column:
    return F.col(f"_number.{field}").isNotNull()


def _iso_text(field: str) -> Column:
    text = F.col(f"_text.{field}")
    return F.coalesce(text.rlike(_ISO_WITH_OFFSET) & F.try_to_timestamp(text).isNotNull(), F.lit(False))


def span_reasons(route: Column | None = None) -> Column:
    """Sorted distinct rejection reasons of a span element (empty if accepted)."""
    route = F.col("route") if route is None else route
    nested = route == F.lit(NESTED_ROUTE)
    checks: list[Column] = [F.when(~F.col("_object"), F.lit("not_object"))]
    for f in REQUIRED_SPAN_FIELDS:
        checks.append(F.when(~_present(f), F.lit(f"missing:{f}")))
    for f in TIME_FIELDS:
        ok = F.when(nested, _numeric(f)).otherwise(_numeric(f) | _iso_text(f))
        checks.append(F.when(_present(f) & ~ok, F.lit(f"type:{f}")))
    for f, allowed in (("kind", SPAN_KINDS), ("status", SPAN_STATUSES)):
        ok = F.col(f"_text.{f}").isin(allowed)
        checks.append(F.when(nested & _present(f) & ~ok, F.lit(f"enum:{f}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def with_reasons(elements: DataFrame) -> DataFrame:
    return elements.withColumn("reasons", span_reasons())


def rejected_records(span_batches: DataFrame) -> DataFrame:
    """Every rejected body (span_index NULL, reason bad_body) and span, with its raw text."""
    parsed = parse_bodies(span_batches)
    bodies = bad_bodies(parsed).select(
        "batch_id",
        F.lit(None).cast("int").alias("span_index"),
        "route",
        F.array(F.lit("bad_body")).alias("reasons"),
        F.col("body").alias("raw"),
    )
    spans = (
        with_reasons(span_elements(parsed))
        .where(F.size("reasons") > 0)
        .select("batch_id", "span_index", "route", "reasons", F.col("span_text").alias("raw"))
    )
    return bodies.unionByName(spans)


def validate_records(span_batches: DataFrame) -> DataFrame:
    """Rejected bodies and spans of both routes with all their reasons."""
    return rejected_records(span_batches).drop("raw")


def _nested_stored(elements: DataFrame) -> DataFrame:
    s = F.from_json("span_text", SPAN, ANY_LENGTH)
    df = elements.select("batch_id", "span_index", "received_at", "_env_service", "_env_version", s.alias("s"))
    df = df.select("batch_id", "span_index", "received_at", "_env_service", "_env_version", "s.*")
    return df.select(
        "batch_id",
        "span_index",
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        F.coalesce("kind", F.lit("agent")).alias("kind"),
        F.coalesce("status", F.lit("unset")).alias("status"),
        epoch_to_ms_timestamp("start_time").alias("start_time"),
        epoch_to_ms_timestamp("end_time").alias("end_time"),
        duration_ms("start_time", "end_time").alias("duration_ms"),
        F.coalesce("_env_service", "service_name", F.lit("default")).alias("service_name"),
        F.coalesce("_env_version", "service_version", F.lit("")).alias("service_version"),
        empty_if_null("input").alias("input"),
        empty_if_null("output").alias("output"),
        empty_if_null("reasoning").alias("reasoning"),
        "confidence",
        F.coalesce("alternatives", F.array().cast("array<string>")).alias("alternatives"),
        F.coalesce("tool_calls", F.array().cast(T.ArrayType(TOOL_CALL))).alias("tool_calls"),
        F.coalesce("llm_calls", F.array().cast(SPAN["llm_calls"].dataType)).alias("llm_calls"),
        F.coalesce("context_tokens_used", F.lit(0).cast("long")).alias("context_tokens_used"),
        F.coalesce("context_tokens_limit", F.lit(0).cast("long")).alias("context_tokens_limit"),
        "error_message",
        "error_type",
        "stack_trace",
        F.coalesce("attributes", F.lit("{}")).alias("attributes"),
        F.coalesce("events", F.array().cast(T.ArrayType(EVENT))).alias("events"),
        span_tokens("llm_calls").alias("total_tokens"),
        span_cost("llm_calls").alias("total_cost"),
        F.col("received_at").alias("created_at"),
        month_key(epoch_to_ms_timestamp("start_time")).alias("month"),
    )


def _flat_time(field: str) -> Column:
    """A flat span's time: epoch seconds (number) or ISO 8601 text with an offset,
    as a UTC timestamp cut to milliseconds."""
    us = F.unix_micros(F.try_to_timestamp(F.col(f"_text.{field}")))
    from_text = F.timestamp_micros(us - F.pmod(us, F.lit(1000)))
    return F.when(_numeric(field), epoch_to_ms_timestamp(F.col(f"_number.{field}"))).when(_iso_text(field), from_text)


def _flat_seconds(field: str) -> Column:
    from_text = F.unix_micros(F.try_to_timestamp(F.col(f"_text.{field}"))) / F.lit(1_000_000.0)
    return F.when(_numeric(field), F.col(f"_number.{field}")).when(_iso_text(field), from_text)


def _flat_stored(elements: DataFrame) -> DataFrame:
    s = F.from_json("span_text", FLAT_SPAN, ANY_LENGTH)
    df = elements.select(
        "batch_id",
        "span_index",
        "received_at",
        "_env_service",
        "_env_version",
        _flat_time("start_time").alias("_start"),
        _flat_time("end_time").alias("_end"),
        _flat_seconds("start_time").alias("_start_s"),
        _flat_seconds("end_time").alias("_end_s"),
        s.alias("s"),
    ).select("*", "s.*").drop("s")
    has_call = (
        F.col("model").isNotNull()
        | F.col("input_tokens").isNotNull()
        | F.col("output_tokens").isNotNull()
        | F.col("total_tokens").isNotNull()
    )
    prompt = F.coalesce("input_tokens", F.lit(0).cast("long"))
    completion = F.coalesce("output_tokens", F.lit(0).cast("long"))
    total = F.coalesce(F.col("total_tokens"), prompt + completion)
    call = F.struct(
        F.coalesce("model", F.lit("unknown")).alias("model"),
        F.col("provider").alias("provider"),
        F.array().cast("array<struct<role:string,content:string>>").alias("messages"),
        F.lit(None).cast("string").alias("response"),
        F.struct(prompt.alias("prompt_tokens"), completion.alias("completion_tokens"), total.alias("total_tokens")).alias(
            "token_usage"
        ),
        F.lit(1.0).alias("temperature"),
        F.lit(None).cast("string").alias("error"),
    )
    llm_calls = F.when(has_call, F.array(call)).otherwise(F.array().cast(SPAN["llm_calls"].dataType))
    tool_calls = F.transform(
        F.coalesce("tools_called", F.array().cast("array<string>")),
        lambda n: F.struct(
            n.alias("name"),
            F.lit("{}").alias("arguments"),
            F.lit(None).cast("string").alias("result"),
            F.lit(None).cast("string").alias("error"),
            F.lit(0.0).alias("duration_ms"),
        ),
    )
    derived_cost = token_cost(prompt, completion).cast("double")
    return df.select(
        "batch_id",
        "span_index",
        "trace_id",
        "span_id",
        "parent_span_id",
        "name",
        F.coalesce("kind", F.lit("agent")).alias("kind"),
        F.coalesce("status", F.lit("ok")).alias("status"),
        F.col("_start").alias("start_time"),
        F.col("_end").alias("end_time"),
        F.coalesce(F.col("duration_ms"), (F.col("_end_s") - F.col("_start_s")) * F.lit(1000.0), F.lit(0.0)).alias(
            "duration_ms"
        ),
        F.coalesce("_env_service", F.lit("default")).alias("service_name"),
        F.coalesce("_env_version", F.lit("")).alias("service_version"),
        empty_if_null("input").alias("input"),
        empty_if_null("output").alias("output"),
        empty_if_null("reasoning").alias("reasoning"),
        F.lit(None).cast("double").alias("confidence"),
        F.array().cast("array<string>").alias("alternatives"),
        tool_calls.alias("tool_calls"),
        llm_calls.alias("llm_calls"),
        F.lit(0).cast("long").alias("context_tokens_used"),
        F.lit(0).cast("long").alias("context_tokens_limit"),
        "error_message",
        "error_type",
        "stack_trace",
        F.coalesce("metadata", F.lit("{}")).alias("attributes"),
        F.coalesce("events", F.array().cast(T.ArrayType(EVENT))).alias("events"),
        F.when(has_call, total).otherwise(F.lit(0).cast("long")).alias("total_tokens"),
        F.coalesce(F.col("cost"), F.when(has_call, derived_cost), F.lit(0.0)).alias("total_cost"),
        F.col("received_at").alias("created_at"),
        month_key("_start").alias("month"),
    )


def accepted_elements(span_batches: DataFrame, route: str) -> DataFrame:
    elements = with_reasons(span_elements(parse_bodies(span_batches.where(F.col("route") == F.lit(route)))))
    return elements.where(F.size("reasons") == 0)


def ingest_nested(span_batches: DataFrame) -> DataFrame:
    """Accepted nested spans of ``/v1/ingest`` envelopes as stored rows."""
    return _nested_stored(accepted_elements(span_batches, NESTED_ROUTE))


def ingest_flat(span_batches: DataFrame) -> DataFrame:
    """Accepted flat spans of ``/ingest`` envelopes as stored rows."""
    return _flat_stored(accepted_elements(span_batches, FLAT_ROUTE))


def ingest_all(span_batches: DataFrame) -> DataFrame:
    """Accepted spans of both routes as stored rows."""
    return ingest_nested(span_batches).unionByName(ingest_flat(span_batches))


def batch_report(span_batches: DataFrame) -> DataFrame:
    """Per batch: spans received, accepted and rejected (NULL received for a bad body)."""
    parsed = parse_bodies(span_batches)
    elements = with_reasons(span_elements(parsed))
    counts = elements.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.size("reasons") == 0).alias("accepted")
    )
    return (
        parsed.select("batch_id", "route", F.size("_body.spans").alias("_n"))
        .join(counts, "batch_id", "left")
        .select(
            "batch_id",
            "route",
            F.when(F.col("_n") >= 0, F.coalesce("received", F.lit(0).cast("long"))).alias("received"),
            F.coalesce("accepted", F.lit(0).cast("long")).alias("accepted"),
            (F.coalesce("received", F.lit(0).cast("long")) - F.coalesce("accepted", F.lit(0).cast("long"))).alias(
                "rejected"
            ),
        )
    )
