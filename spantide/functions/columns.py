"""Column expressions shared by the operators.

Everything here is a native Spark ``Column`` expression, so it stays inside
whole-stage code generation.  Times arrive as float epoch seconds; stored times
are UTC timestamps cut to whole milliseconds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-token prices of the cost estimate: prompt and completion tokens, the same
# rate whatever the model.
PROMPT_TOKEN_PRICE = Decimal("0.00003")
COMPLETION_TOKEN_PRICE = Decimal("0.00006")

# Characters kept of a model call's text input and output when a call log is
# turned into a span (a plain cut, no ellipsis), and of a tool's description.
CALL_TEXT_CHARS = 1000
TOOL_DESCRIPTION_CHARS = 200
# Rendered argument values and function results longer than these are cut and
# end in "...".
ARGUMENT_CHARS = 500
RESULT_CHARS = 1000
# Search snippets keep this many characters.
SNIPPET_CHARS = 200

COST_TYPE = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_micros(seconds: Column | str) -> Column:
    """Epoch seconds rounded to whole microseconds, as a long (NULL if not finite)."""
    return F.round(_c(seconds) * F.lit(1_000_000)).try_cast("long")


def epoch_to_ms_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp cut to milliseconds.

    Rounding to whole microseconds first keeps float noise (…999999) from moving
    the value into the previous millisecond.
    """
    us = epoch_micros(seconds)
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp at whole microseconds."""
    return F.timestamp_micros(epoch_micros(seconds))


def to_epoch_seconds(ts: Column | str) -> Column:
    """A timestamp back to float epoch seconds."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def month_key(ts: Column | str) -> Column:
    """Monthly partition key ``year * 100 + month`` (session time zone is UTC)."""
    t = _c(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def hour_bucket(ts: Column | str) -> Column:
    return F.date_trunc("hour", _c(ts))


def duration_ms(start: Column | str, end: Column | str) -> Column:
    """``(end - start) * 1000`` on the given seconds; 0 while the span is open."""
    return F.coalesce((_c(end) - _c(start)) * F.lit(1000.0), F.lit(0.0))


def closed_duration_ms(start: Column | str, end: Column | str) -> Column:
    """As :func:`duration_ms`, but NULL for an open span."""
    return (_c(end) - _c(start)) * F.lit(1000.0)


def call_tokens(call: Column) -> Column:
    return F.coalesce(call["token_usage"]["total_tokens"], F.lit(0).cast("long"))


def call_cost(call: Column) -> Column:
    """Estimated cost of one LLM call, as an exact decimal."""
    usage = call["token_usage"]
    prompt = F.coalesce(usage["prompt_tokens"], F.lit(0).cast("long")).cast("decimal(20,0)")
    completion = F.coalesce(usage["completion_tokens"], F.lit(0).cast("long")).cast("decimal(20,0)")
    return (prompt * F.lit(PROMPT_TOKEN_PRICE) + completion * F.lit(COMPLETION_TOKEN_PRICE)).cast(COST_TYPE)


def token_cost(prompt: Column | str, completion: Column | str) -> Column:
    """Estimated cost of prompt and completion token counts, as an exact decimal."""
    p = F.coalesce(_c(prompt), F.lit(0).cast("long")).cast("decimal(20,0)")
    c = F.coalesce(_c(completion), F.lit(0).cast("long")).cast("decimal(20,0)")
    return (p * F.lit(PROMPT_TOKEN_PRICE) + c * F.lit(COMPLETION_TOKEN_PRICE)).cast(COST_TYPE)


def span_tokens(llm_calls: Column | str = "llm_calls") -> Column:
    """Sum of the calls' ``token_usage.total_tokens``; missing usage counts 0."""
    return F.aggregate(
        F.coalesce(_c(llm_calls), F.array()),
        F.lit(0).cast("long"),
        lambda acc, c: acc + call_tokens(c),
    )


def span_cost_decimal(llm_calls: Column | str = "llm_calls") -> Column:
    """Exact decimal cost of a span: summing decimals makes the total independent
    of partitioning and order."""
    return F.aggregate(
        F.coalesce(_c(llm_calls), F.array()),
        F.lit(0).cast(COST_TYPE),
        lambda acc, c: (acc + call_cost(c)).cast(COST_TYPE),
    )


def span_cost(llm_calls: Column | str = "llm_calls") -> Column:
    return span_cost_decimal(llm_calls).cast("double")


def array_size0(arr: Column | str) -> Column:
    """Array length, 0 for NULL or empty."""
    return F.coalesce(F.size(_c(arr)), F.lit(0)).cast("int")


def context_utilization(used: Column | str, limit: Column | str) -> Column:
    """used / limit as a double, 0.0 when the limit is 0 (unknown); not capped."""
    return F.coalesce(F.try_divide(_c(used).cast("double"), _c(limit).cast("double")), F.lit(0.0))


def clamp_unit(value: Column | str) -> Column:
    """Clamp into [0, 1]; NULL stays NULL."""
    v = _c(value)
    return F.when(v.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), v.cast("double"))))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(_c(text), F.lit(""))


def truncate_with_ellipsis(text: Column | str, n: int) -> Column:
    """Text longer than ``n`` characters becomes its first ``n - 3`` and ``...``."""
    s = _c(text)
    return F.when(F.length(s) > F.lit(n), F.concat(F.substring(s, 1, n - 3), F.lit("..."))).otherwise(s)


def cut(text: Column | str, n: int) -> Column:
    """The first ``n`` characters, no ellipsis."""
    return F.substring(_c(text), 1, n)


def search_snippet(error_message, reasoning, output, input_) -> Column:
    """First 200 characters of the first non-empty of error, reasoning, output, input."""
    first = F.coalesce(
        F.nullif(_c(error_message), F.lit("")),
        F.nullif(_c(reasoning), F.lit("")),
        F.nullif(_c(output), F.lit("")),
        empty_if_null(input_),
    )
    return F.substring(first, 1, SNIPPET_CHARS)


def stable_hex_id(key: Column, n: int) -> Column:
    """``n`` lower-case hex characters derived from ``key`` (SHA-256), the same on
    every run."""
    return F.substring(F.sha2(key, 256), 1, n)
