"""Insights beyond the fixed reports: similar-failure search, anomaly scores per
run, root-cause summaries and OpenTelemetry export.

All of them are joins and aggregates: the failure search compares one query
failure with every other failure (never all pairs), using TF-IDF vectors over a
hashed vocabulary whose size is fixed, so the term-weight table is safe to
broadcast; the anomaly model is a per-service robust centre and spread from
bounded-size quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantide.functions import closed_duration_ms, empty_if_null, epoch_micros, epoch_to_ms_timestamp, span_tokens
from spantide.functions.json_columns import llm_calls_json, tool_calls_json
from spantide.operators.rollup import rollup_traces
from spantide.operators.skew import with_scalars
from spantide.operators.tree import resolve_chains, tree_nodes

# Size of the hashed vocabulary of the failure search (2**18 buckets).
VOCABULARY_BUCKETS = 1 << 18
# Robust z-score above which a run is flagged (in units of the scaled MAD).
ANOMALY_THRESHOLD = 3.5
# Consistency constant that makes the MAD estimate a standard deviation.
MAD_SCALE = 1.4826


def failure_text() -> Column:
    return F.concat_ws(" ", empty_if_null("error_type"), empty_if_null("error_message"), empty_if_null("reasoning"))


def term_ids(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` hashed into the fixed vocabulary."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), lambda w: F.length(w) > 1)
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(VOCABULARY_BUCKETS)))


def failure_vectors(failed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights per (failure, term) and the L2 norm per failure."""
    docs = failed.select("_doc", F.explode(term_ids(failure_text())).alias("term"))
    tf = docs.groupBy("_doc", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = failed.agg(F.count(F.lit(1)).alias("_n"))
    # One row per hashed term at most: a bounded table.
    df = with_scalars(tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")), n)
    idf = df.select("term", (F.log((F.col("_n") + 1.0) / (F.col("df") + 1)) + F.lit(1.0)).alias("idf"))
    weights = tf.join(F.broadcast(idf), "term").select("_doc", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = weights.groupBy("_doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weights, norms


def failure_key() -> Column:
    """A span identity as one string key."""
    return F.concat_ws("\u0001", "service_name", "trace_id", F.col("start_ms").cast("string"), "span_id")


def similar_failures(current_spans: DataFrame, query_key: str, query_start, k: int = 10) -> DataFrame:
    """The ``k`` failed spans most similar to the query failure, earlier than it.

    The query failure is named by its identity key (see :func:`failure_key`) and
    start.  Similarity is the cosine of TF-IDF vectors of error type, message and
    reasoning; only the query's terms are joined, so the work is one comparison
    per failure, never one per pair.
    """
    failed = current_spans.where(F.col("status") == "error").withColumn("_doc", failure_key())
    weights, norms = failure_vectors(failed)
    # The query's terms: one document, bounded by the length of its text.
    q_weights = F.broadcast(weights.where(F.col("_doc") == F.lit(query_key)).select("term", F.col("w").alias("qw")))
    q_len = q_weights.agg(F.sqrt(F.sum(F.col("qw") * F.col("qw"))).alias("qn"))
    dots = weights.join(q_weights, "term").groupBy("_doc").agg(F.sum(F.col("w") * F.col("qw")).alias("dot"))
    scored = with_scalars(dots.join(norms, "_doc"), q_len).select(
        "_doc", (F.col("dot") / (F.col("norm") * F.col("qn"))).alias("score")
    )
    candidates = failed.where((F.col("_doc") != F.lit(query_key)) & (F.col("start_ms") < F.lit(query_start)))
    order = [F.col("score").desc(), F.col("start_ms").desc(), F.col("span_id")]
    ranked = candidates.join(scored, "_doc").orderBy(*order).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "trace_id",
        "span_id",
        "service_name",
        "start_ms",
        "name",
        "error_type",
        "error_message",
        "score",
    )


def anomaly_scores(current_spans: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Per trace: robust z-scores of log duration, log tokens, span count and error
    count against its service's median and MAD, and the largest as its score."""
    traces = rollup_traces(current_spans).select(
        "trace_id",
        "service_name",
        "start_time",
        "duration_ms",
        "total_tokens",
        "span_count",
        "error_count",
        F.log1p("duration_ms").alias("f_duration"),
        F.log1p("total_tokens").alias("f_tokens"),
        F.col("span_count").cast("double").alias("f_spans"),
        F.col("error_count").cast("double").alias("f_errors"),
    )
    features = ["f_duration", "f_tokens", "f_spans", "f_errors"]
    centre = traces.groupBy("service_name").agg(
        *[F.percentile_approx(f, 0.5, 10_000).alias(f"_med_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"_sd_{f}") for f in features],
    )
    with_centre = traces.join(centre, "service_name")
    spread = with_centre.groupBy("service_name").agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"_med_{f}")), 0.5, 10_000).alias(f"_mad_{f}") for f in features]
    )
    model = with_centre.join(spread, "service_name")
    zs = []
    for f in features:
        scale = F.when(F.col(f"_mad_{f}") > 0, F.col(f"_mad_{f}") * MAD_SCALE).when(
            F.col(f"_sd_{f}") > 0, F.col(f"_sd_{f}")
        )
        zs.append(F.coalesce((F.col(f) - F.col(f"_med_{f}")) / scale, F.lit(0.0)).alias("z_" + f[2:]))
    scored = model.select("trace_id", "service_name", "start_time", "duration_ms", "total_tokens", "span_count",
                          "error_count", *zs)
    z_cols = ["z_duration", "z_tokens", "z_spans", "z_errors"]
    score = F.greatest(*[F.abs(c) for c in z_cols])
    return scored.withColumn("score", score).withColumn("anomalous", F.col("score") > F.lit(threshold))


def root_cause_summaries(current_spans: DataFrame) -> DataFrame:
    """A one-paragraph summary per failed trace: where it failed, with what error,
    how many spans failed, and the nearest reasoning recorded on the way there."""
    nodes = tree_nodes(current_spans)
    tree = resolve_chains(nodes)
    info = current_spans.groupBy("trace_id", "span_id").agg(
        F.max_by(F.struct("kind", "reasoning", "service_name"), F.struct("created_at", "ingest_seq")).alias("_s")
    )
    joined = nodes.join(tree, ["trace_id", "span_id"]).join(info, ["trace_id", "span_id"])
    failed = joined.where(F.col("status") == "error")
    pick = F.when(~F.col("orphan"), F.struct((-F.col("depth")).alias("d"), F.col("_row.start_time"), F.col("span_id")))
    causes = failed.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("failed_spans"),
        F.min_by(F.struct("span_id", "depth", "path", "_row", "_s"), pick).alias("c"),
    ).where(F.col("c").isNotNull())
    steps = causes.select("trace_id", F.posexplode("c.path").alias("pos", "span_id"))
    reasoning = steps.join(info, ["trace_id", "span_id"]).where(empty_if_null(F.col("_s.reasoning")) != "")
    nearest = reasoning.groupBy("trace_id").agg(F.max_by(F.col("_s.reasoning"), F.col("pos")).alias("reasoning"))
    out = causes.join(nearest, "trace_id", "left")
    c = F.col("c")
    text = F.concat(
        F.lit("Run "),
        F.col("trace_id"),
        F.lit(" of "),
        F.coalesce(c["_s"]["service_name"], F.lit("an unknown service")),
        F.lit(" failed at step '"),
        c["_row"]["name"],
        F.lit("' ("),
        F.coalesce(c["_s"]["kind"], F.lit("span")),
        F.lit(", depth "),
        c["depth"].cast("string"),
        F.lit(") with "),
        F.coalesce(c["_row"]["error_type"], F.lit("an error")),
        F.when(F.coalesce(c["_row"]["error_message"], F.lit("")) != "", F.concat(F.lit(": "), c["_row"]["error_message"])).otherwise(
            F.lit("")
        ),
        F.lit(". "),
        F.col("failed_spans").cast("string"),
        F.when(F.col("failed_spans") == 1, F.lit(" span failed in total.")).otherwise(F.lit(" spans failed in total.")),
        F.when(F.col("reasoning").isNotNull(), F.concat(F.lit(" The last reasoning before it: \""), F.col("reasoning"), F.lit("\"."))).otherwise(
            F.lit("")
        ),
    )
    return out.select(
        "trace_id",
        c["span_id"].alias("span_id"),
        c["_row"]["name"].alias("name"),
        c["_row"]["error_type"].alias("error_type"),
        "failed_spans",
        text.alias("summary"),
    )


# Span kinds and status codes of the OTLP protocol, which its JSON form writes as integers.
OTLP_INTERNAL, OTLP_CLIENT = 1, 3
OTLP_STATUS = {"unset": 0, "ok": 1, "error": 2}
CLIENT_KINDS = ["llm", "tool_call", "retrieval"]


def _nanos(seconds: Column) -> Column:
    return (epoch_micros(seconds) * F.lit(1000)).cast("string")


def _attr(key: str, kind: str, value: Column) -> Column:
    """One OTLP attribute; the value struct carries the one field of its kind."""
    fields = [
        (value.cast("string") if k == kind else F.lit(None).cast("string")).alias(k)
        for k in ("stringValue", "intValue")
    ] + [(value.cast("double") if kind == "doubleValue" else F.lit(None).cast("double")).alias("doubleValue")]
    return F.when(value.isNotNull(), F.struct(F.lit(key).alias("key"), F.struct(*fields).alias("value")))


def _json_attributes(text: Column | str) -> Column:
    """The members of a JSON object text as OTLP text attributes."""
    members = F.coalesce(F.from_json(text, "map<string,string>"), F.create_map().cast("map<string,string>"))
    return F.transform(
        F.map_entries(members),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.struct(
                e["value"].alias("stringValue"),
                F.lit(None).cast("string").alias("intValue"),
                F.lit(None).cast("double").alias("doubleValue"),
            ).alias("value"),
        ),
    )


def _text_attributes(**texts: Column | str) -> Column:
    """Non-empty texts as OTLP attributes; a double underscore in a name stands for a dot."""
    return F.array_compact(
        F.array(*[_attr(k.replace("__", "."), "stringValue", F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(""))) for k, c in texts.items()])
    )


def otel_spans(current_spans: DataFrame) -> DataFrame:
    """Current spans as OpenTelemetry (OTLP JSON) span records, one per span.

    The service becomes resource attributes, LLM usage ``gen_ai`` attributes, and texts,
    alternatives and calls ``agent`` attributes (calls as JSON).  A failed span gets an
    ``exception`` event with its type, message and stack trace.
    """
    status_map = F.create_map(*[F.lit(x) for kv in OTLP_STATUS.items() for x in kv])
    calls = F.coalesce(F.col("llm_calls"), F.array())
    prompt = F.aggregate(calls, F.lit(0).cast("long"), lambda a, c: a + F.coalesce(c["token_usage"]["prompt_tokens"], F.lit(0).cast("long")))
    completion = F.aggregate(
        calls, F.lit(0).cast("long"), lambda a, c: a + F.coalesce(c["token_usage"]["completion_tokens"], F.lit(0).cast("long"))
    )
    has_calls = F.size(calls) > 0
    content = _text_attributes(
        agent__input="input",
        agent__output="output",
        agent__reasoning="reasoning",
        agent__alternatives=F.when(F.size("alternatives") > 0, F.to_json("alternatives")),
        agent__tool_calls=F.when(F.size("tool_calls") > 0, tool_calls_json()),
        agent__llm_calls=F.when(has_calls, llm_calls_json()),
    )
    attrs = F.concat(
        F.array_compact(
            F.array(
                _attr("agent.span.kind", "stringValue", F.col("kind")),
                _attr("gen_ai.request.model", "stringValue", F.when(has_calls, F.get(calls, 0)["model"])),
                _attr("gen_ai.system", "stringValue", F.when(has_calls, F.get(calls, 0)["provider"])),
                _attr("gen_ai.usage.input_tokens", "intValue", F.when(has_calls, prompt.cast("string"))),
                _attr("gen_ai.usage.output_tokens", "intValue", F.when(has_calls, completion.cast("string"))),
                _attr("agent.total_tokens", "intValue", span_tokens("llm_calls").cast("string")),
                _attr("agent.confidence", "doubleValue", F.col("confidence")),
            )
        ),
        content,
        _json_attributes("attributes"),
    )
    events = F.transform(
        F.coalesce(F.col("events"), F.array()),
        lambda e: F.struct(
            _nanos(e["timestamp"]).alias("timeUnixNano"),
            e["name"].alias("name"),
            _json_attributes(e["attributes"]).alias("attributes"),
        ),
    )
    exception = F.when(
        F.col("status") == "error",
        F.array(
            F.struct(
                _nanos(F.coalesce("end_time", "start_time")).alias("timeUnixNano"),
                F.lit("exception").alias("name"),
                _text_attributes(
                    exception__type="error_type", exception__message="error_message", exception__stacktrace="stack_trace"
                ).alias("attributes"),
            )
        ),
    ).otherwise(F.array())
    span = F.struct(
        F.col("trace_id").alias("traceId"),
        F.col("span_id").alias("spanId"),
        F.col("parent_span_id").alias("parentSpanId"),
        F.col("name").alias("name"),
        F.when(F.col("kind").isin(CLIENT_KINDS), OTLP_CLIENT).otherwise(OTLP_INTERNAL).alias("kind"),
        _nanos(F.col("start_time")).alias("startTimeUnixNano"),
        _nanos(F.col("end_time")).alias("endTimeUnixNano"),
        attrs.alias("attributes"),
        F.concat(events, exception).alias("events"),
        F.struct(
            F.coalesce(status_map[F.col("status")], F.lit(OTLP_STATUS["unset"])).alias("code"),
            F.col("error_message").alias("message"),
        ).alias("status"),
    )
    resource = F.struct(
        F.array_compact(
            F.array(
                _attr("service.name", "stringValue", F.col("service_name")),
                _attr("service.version", "stringValue", F.nullif(F.col("service_version"), F.lit(""))),
            )
        ).alias("attributes")
    )
    return current_spans.select(
        "service_name",
        "trace_id",
        "start_ms",
        "span_id",
        F.to_json(resource).alias("resource"),
        F.to_json(span).alias("otlp_span"),
        closed_duration_ms("start_time", "end_time").alias("duration_ms"),
        epoch_to_ms_timestamp("end_time").alias("end_ms"),
    )
