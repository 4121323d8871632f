"""Declared schemas for every table and wire shape.

Schemas are fixed and always passed to readers; nothing is inferred.  Open-ended
payloads (tool arguments and results, attributes, event attributes) are kept as
JSON text in string columns, which is how the span log stores them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Enumerations accepted on the nested ingest route.
SPAN_KINDS = ["agent", "thought", "tool_call", "llm", "decision", "action", "retrieval"]
SPAN_STATUSES = ["unset", "ok", "error"]

TOKEN_USAGE = T.StructType(
    [
        T.StructField("prompt_tokens", T.LongType()),
        T.StructField("completion_tokens", T.LongType()),
        T.StructField("total_tokens", T.LongType()),
    ]
)

MESSAGE = T.StructType([T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])

TOOL_CALL = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("arguments", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("duration_ms", T.DoubleType()),
    ]
)

LLM_CALL = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("messages", T.ArrayType(MESSAGE)),
        T.StructField("response", T.StringType()),
        T.StructField("token_usage", TOKEN_USAGE),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("attributes", T.StringType()),
    ]
)

# The fields of a span as senders produce it (epoch-second times, nested calls).
SPAN_FIELDS = [
    T.StructField("trace_id", T.StringType()),
    T.StructField("span_id", T.StringType()),
    T.StructField("parent_span_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("service_version", T.StringType()),
    T.StructField("input", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("reasoning", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("alternatives", T.ArrayType(T.StringType())),
    T.StructField("tool_calls", T.ArrayType(TOOL_CALL)),
    T.StructField("llm_calls", T.ArrayType(LLM_CALL)),
    T.StructField("context_tokens_used", T.LongType()),
    T.StructField("context_tokens_limit", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("stack_trace", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("events", T.ArrayType(EVENT)),
]
SPAN = T.StructType(SPAN_FIELDS)
SPAN_COLUMNS = [f.name for f in SPAN_FIELDS]

# The span version log: every copy of a span the store received.
SPAN_VERSIONS = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("created_at", T.TimestampType())] + SPAN_FIELDS
)

TRACE_FIELDS = [
    T.StructField("trace_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("root_span_id", T.StringType()),
    T.StructField("total_duration_ms", T.DoubleType()),
    T.StructField("total_tokens", T.LongType()),
    T.StructField("total_cost", T.DoubleType()),
    T.StructField("total_tool_calls", T.LongType()),
    T.StructField("total_llm_calls", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
]
TRACE = T.StructType(TRACE_FIELDS)
TRACE_COLUMNS = [f.name for f in TRACE_FIELDS]

TRACE_VERSIONS = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("created_at", T.TimestampType())] + TRACE_FIELDS
)

SPAN_RECORDS = T.StructType(
    [
        T.StructField("trace_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

SPAN_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CALL_LOGS = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("parent_span_id", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("start_time", T.DoubleType()),
        T.StructField("end_time", T.DoubleType()),
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField(
            "exception",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("message", T.StringType()),
                    T.StructField("stack", T.StringType()),
                ]
            ),
        ),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("required_scope", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("header_key", T.StringType()),
        T.StructField("authorization", T.StringType()),
        T.StructField("query_key", T.StringType()),
    ]
)

API_KEYS = T.StructType(
    [
        T.StructField("key_hash", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.DoubleType()),
        T.StructField("rate_limit", T.IntegerType()),
        T.StructField("scopes", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "span_versions": SPAN_VERSIONS,
    "trace_versions": TRACE_VERSIONS,
    "span_records": SPAN_RECORDS,
    "span_batches": SPAN_BATCHES,
    "export_lines": EXPORT_LINES,
    "call_logs": CALL_LOGS,
    "request_log": REQUEST_LOG,
    "api_keys": API_KEYS,
}
