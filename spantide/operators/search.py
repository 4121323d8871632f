"""Free-text search over current spans.

The query is lower-cased by Unicode rules and split on white space.  A span
matches if any term is a literal substring of its lower-cased name, input,
output, reasoning or error message.  Terms are compared with ``contains`` (a
plain substring test), so ``%``, ``_``, quotes and backslashes are ordinary
characters.  A blank query matches nothing and becomes an empty plan.

Text filters run after version resolution: an older version's text never
matches.  Filters on service and time do not depend on the version and are
applied before it, where Parquet statistics can skip data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantide.functions import duration_ms, empty_if_null, search_snippet
from spantide.operators.skew import with_scalars
from spantide.operators.versions import SPAN_IDENTITY, latest_spans, with_start_ms

SEARCH_FIELDS = ["name", "input", "output", "reasoning", "error_message"]
DEFAULT_LIMIT = 20
MAX_LIMIT = 1000


def query_terms(q: str | None) -> list[str]:
    """Distinct lower-cased terms of a query, in first-seen order."""
    if q is None:
        return []
    seen: list[str] = []
    for term in q.lower().split():
        if term not in seen:
            seen.append(term)
    return seen


def _haystack() -> Column:
    # One lower-cased text per span; the unit separator cannot occur in a term
    # because terms hold no white space or control characters.
    return F.lower(F.concat_ws("\u001f", *[empty_if_null(c) for c in SEARCH_FIELDS]))


def _term_hits(terms: list[str]) -> list[Column]:
    hay = _haystack()
    return [hay.contains(F.lit(t)) for t in terms]


def match_predicate(terms: list[str]) -> Column:
    if not terms:
        return F.lit(False)
    hits = _term_hits(terms)
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def matched_terms(terms: list[str]) -> Column:
    if not terms:
        return F.lit(0)
    total = F.lit(0)
    for h in _term_hits(terms):
        total = total + F.when(h, 1).otherwise(0)
    return total.cast("int")


def search_spans(current_spans: DataFrame, q: str | None) -> DataFrame:
    """Every current span matching any term, with the number of distinct terms found."""
    terms = query_terms(q)
    hits = current_spans.where(match_predicate(terms))
    return hits.select(
        "service_name", "trace_id", "start_ms", "span_id", "name", matched_terms(terms).alias("matched_terms")
    )


def _check_limit(limit: int) -> None:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}")


def newest_first() -> list[Column]:
    return [F.col("start_ms").desc(), F.col("trace_id").asc(), F.col("span_id").asc()]


def search_top_k(current_spans: DataFrame, q: str | None, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The newest ``limit`` matches with a snippet; the score is always 1.0."""
    _check_limit(limit)
    hits = current_spans.where(match_predicate(query_terms(q)))
    top = hits.orderBy(*newest_first()).limit(limit)
    return top.select(
        "trace_id",
        "span_id",
        F.col("name").alias("span_name"),
        F.col("start_ms").alias("timestamp"),
        search_snippet("error_message", "reasoning", "output", "input").alias("snippet"),
        F.lit(1.0).alias("relevance_score"),
    )


def search_spans_filtered(
    current_spans: DataFrame,
    q: str | None,
    service_name: str | None = None,
    status: str | None = None,
    min_duration_ms: float | None = None,
    max_duration_ms: float | None = None,
    start_from=None,
    start_to=None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Span search narrowed by service, status, duration and start range.

    Returns the newest ``limit`` matches and, on every row, ``total``: the number
    of all matches.
    """
    _check_limit(limit)
    df = current_spans.withColumn("duration_ms", duration_ms("start_time", "end_time"))
    cond = match_predicate(query_terms(q))
    if service_name not in (None, ""):
        cond = cond & (F.col("service_name") == F.lit(service_name))
    if status not in (None, ""):
        cond = cond & (F.col("status") == F.lit(status))
    if min_duration_ms is not None:
        cond = cond & (F.col("duration_ms") >= F.lit(float(min_duration_ms)))
    if max_duration_ms is not None:
        cond = cond & (F.col("duration_ms") <= F.lit(float(max_duration_ms)))
    if start_from not in (None, ""):
        cond = cond & (F.col("start_ms") >= F.to_timestamp(F.lit(str(start_from))))
    if start_to not in (None, ""):
        cond = cond & (F.col("start_ms") <= F.to_timestamp(F.lit(str(start_to))))
    hits = df.where(cond)
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    top = hits.orderBy(*newest_first()).limit(limit)
    return with_scalars(top, total).select(
        "trace_id",
        "span_id",
        "name",
        "kind",
        "status",
        "start_ms",
        "duration_ms",
        empty_if_null("input").alias("input"),
        empty_if_null("output").alias("output"),
        "total",
    )


def current_matches(span_versions: DataFrame, q: str | None) -> DataFrame:
    """Current spans whose text matches ``q``, resolving versions only where needed.

    The text test runs first on every received version (inside the scan tasks);
    only identities with a matching version are resolved to their current
    version, which must match too.  The result equals resolving everything and
    then filtering, but the shuffle carries the candidate identities' versions
    instead of the whole span log.
    """
    predicate = match_predicate(query_terms(q))
    versions = with_start_ms(span_versions)
    candidates = versions.where(predicate).select(*SPAN_IDENTITY).distinct()
    return latest_spans(versions.join(candidates, SPAN_IDENTITY, "left_semi")).where(predicate)
