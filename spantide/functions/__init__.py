"""Scalar column functions: times, durations, tokens, cost, text and ids."""

from spantide.functions.columns import (
    ARGUMENT_CHARS,
    CALL_TEXT_CHARS,
    COMPLETION_TOKEN_PRICE,
    PROMPT_TOKEN_PRICE,
    RESULT_CHARS,
    SNIPPET_CHARS,
    TOOL_DESCRIPTION_CHARS,
    array_size0,
    call_cost,
    call_tokens,
    clamp_unit,
    closed_duration_ms,
    context_utilization,
    cut,
    duration_ms,
    empty_if_null,
    epoch_micros,
    epoch_to_ms_timestamp,
    epoch_to_timestamp,
    hour_bucket,
    month_key,
    search_snippet,
    span_cost,
    span_cost_decimal,
    span_tokens,
    stable_hex_id,
    to_epoch_seconds,
    token_cost,
    truncate_with_ellipsis,
)

__all__ = [
    "ARGUMENT_CHARS",
    "CALL_TEXT_CHARS",
    "COMPLETION_TOKEN_PRICE",
    "PROMPT_TOKEN_PRICE",
    "RESULT_CHARS",
    "SNIPPET_CHARS",
    "TOOL_DESCRIPTION_CHARS",
    "array_size0",
    "call_cost",
    "call_tokens",
    "clamp_unit",
    "closed_duration_ms",
    "context_utilization",
    "cut",
    "duration_ms",
    "empty_if_null",
    "epoch_micros",
    "epoch_to_ms_timestamp",
    "epoch_to_timestamp",
    "hour_bucket",
    "month_key",
    "search_snippet",
    "span_cost",
    "span_cost_decimal",
    "span_tokens",
    "stable_hex_id",
    "to_epoch_seconds",
    "token_cost",
    "truncate_with_ellipsis",
]
