"""Turning logged model, framework and function calls into spans.

Each logged call (request and response as JSON text in each API's own layout,
an exception struct when the call failed) becomes one span with the fields a
tracing wrapper would have recorded around the call:

* text completions, chat completions and message-API calls become ``llm`` spans
  with one LLM call (chat tool requests become tool calls);
* agent-framework runs map by run type (llm, chat, chain, tool, agent executor);
* traced function steps (agent, tool, llm, thought, decision) get formatted
  input and output.

A failed call gives an error span with no call record, because recording
follows the call; traced tool steps keep their tool call even on failure.
Everything is column expressions over the parsed JSON, apart from the bounded
copy of function arguments, whose depth is unknown (a small vectorised UDF).
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.functions import (
    ARGUMENT_CHARS,
    CALL_TEXT_CHARS,
    RESULT_CHARS,
    TOOL_DESCRIPTION_CHARS,
    cut,
    duration_ms,
    epoch_to_ms_timestamp,
    stable_hex_id,
    truncate_with_ellipsis,
)
from spantide.functions.json_columns import ANY_LENGTH, has_key, is_json, members
from spantide.schemas import LLM_CALL, MESSAGE, SPAN_FIELDS, TOOL_CALL

# Items kept of every list and object inside a traced function's arguments.
ARGUMENT_ITEMS = 10

_LLM_CALLS = T.ArrayType(LLM_CALL)
_MESSAGES = T.ArrayType(MESSAGE)
_TOOL_CALLS = T.ArrayType(TOOL_CALL)

# What is read of a request, for all kinds of calls.
_REQUEST = ["model", "model_name", "provider", "temperature", "prompt", "messages", "input", "args", "description", "capture_input", "capture_output"]
_USAGE = "struct<prompt_tokens:bigint,completion_tokens:bigint,input_tokens:bigint,output_tokens:bigint>"
_OPENAI_RESPONSE = (
    "struct<choices:array<struct<text:string,message:struct<content:string,"
    "tool_calls:array<struct<function:struct<name:string,arguments:string>>>>>>,usage:" + _USAGE + ">"
)
_ANTHROPIC_RESPONSE = "struct<content:array<struct<type:string,text:string>>,usage:" + _USAGE + ">"
_FRAMEWORK_RESPONSE = (
    "struct<generations:array<array<struct<text:string,message:struct<content:string>>>>,"
    "llm_output:struct<token_usage:struct<prompt_tokens:bigint,completion_tokens:bigint>>>"
)


def _req(name: str, type_: str = "string") -> Column:
    """A member of the request: a string as itself, anything else as compact JSON with
    keys in their given order; read as another type if one is named."""
    value = F.col(f"_req.{name}")
    return value if type_ == "string" else value.try_cast(type_)


def _of_response(name: str) -> Column:
    return members(F.col("response"), name)[name]


def _failed() -> Column:
    return F.col("exception").isNotNull()


def _messages(text: Column) -> Column:
    """Role and content of each message of the request, uncut; content that is not text
    as compact JSON."""
    return F.coalesce(F.from_json(text, _MESSAGES, ANY_LENGTH), _no_messages())


def _no_messages() -> Column:
    return F.array().cast(_MESSAGES)


def _prompt(role: str | None, text: Column) -> Column:
    """A plain prompt as one message."""
    return F.array(F.struct(F.lit(role).cast("string").alias("role"), text.alias("content")))


def _llm_call(
    model: Column,
    provider: Column,
    messages: Column,
    response: Column,
    prompt: Column,
    completion: Column,
    temperature: Column,
) -> Column:
    prompt = F.coalesce(prompt, F.lit(0).cast("long"))
    completion = F.coalesce(completion, F.lit(0).cast("long"))
    return F.struct(
        model.alias("model"),
        provider.alias("provider"),
        messages.alias("messages"),
        response.alias("response"),
        F.struct(
            prompt.alias("prompt_tokens"), completion.alias("completion_tokens"), (prompt + completion).alias("total_tokens")
        ).alias("token_usage"),
        temperature.cast("double").alias("temperature"),
        F.lit(None).cast("string").alias("error"),
    )


def _no_llm_calls() -> Column:
    return F.array().cast(_LLM_CALLS)


def _no_tool_calls() -> Column:
    return F.array().cast(_TOOL_CALLS)


def _base(calls: DataFrame) -> DataFrame:
    """Common columns: ids, times, duration, error fields, parsed request."""
    return calls.select(
        "*",
        stable_hex_id(F.col("call_id"), 16).alias("span_id"),
        members(F.col("request"), *_REQUEST).alias("_req"),
        epoch_to_ms_timestamp("start_time").alias("start_ms"),
        epoch_to_ms_timestamp("end_time").alias("end_ms"),
        duration_ms("start_time", "end_time").alias("duration_ms"),
        F.col("exception.type").alias("error_type"),
        F.col("exception.message").alias("error_message"),
        F.col("exception.stack").alias("stack_trace"),
        F.when(_failed(), F.lit("error")).otherwise(F.lit("ok")).alias("status"),
    )


SPAN_OUTPUT = [
    "call_id",
    "run_type",
    "trace_id",
    "span_id",
    "parent_span_id",
    "service_name",
    "name",
    "kind",
    "status",
    "start_ms",
    "end_ms",
    "start_time",
    "end_time",
    "duration_ms",
    "input",
    "output",
    "reasoning",
    "llm_calls",
    "tool_calls",
    "error_type",
    "error_message",
    "stack_trace",
    "tool_description",
    "unparsed_arguments",
    "tool_arguments",
]


def _finish(df: DataFrame, **cols: Column) -> DataFrame:
    defaults = {
        "reasoning": F.lit(""),
        "tool_description": F.lit(None).cast("string"),
        "unparsed_arguments": F.lit(0),
        "tool_arguments": F.lit(None).cast("string"),
        "tool_calls": _no_tool_calls(),
        "llm_calls": _no_llm_calls(),
    }
    defaults.update(cols)
    return df.withColumns(defaults).select(*SPAN_OUTPUT)


def _model() -> Column:
    return F.coalesce(_req("model"), F.lit("unknown"))


def completion_spans(calls: DataFrame) -> DataFrame:
    """Text completions: ``openai_completion_{model}`` spans, prompt in, first choice out."""
    df = _base(calls.where(F.col("run_type") == "openai.completion"))
    df = df.withColumn("_resp", F.from_json("response", _OPENAI_RESPONSE, ANY_LENGTH))
    usage = F.col("_resp.usage")
    output = F.coalesce(cut(F.get(F.col("_resp.choices"), 0)["text"], CALL_TEXT_CHARS), F.lit(""))
    call = _llm_call(
        _model(),
        F.lit("openai"),
        _prompt("user", _req("prompt")),
        output,
        usage["prompt_tokens"],
        usage["completion_tokens"],
        F.coalesce(_req("temperature", "double"), F.lit(1.0)),
    )
    return _finish(
        df,
        name=F.concat(F.lit("openai_completion_"), _model()),
        kind=F.lit("llm"),
        input=F.coalesce(cut(_req("prompt"), CALL_TEXT_CHARS), F.lit("")),
        output=F.when(_failed(), F.lit("")).otherwise(output),
        llm_calls=F.when(_failed(), _no_llm_calls()).otherwise(F.array(call)),
    )


def chat_spans(calls: DataFrame) -> DataFrame:
    """Chat completions: ``openai_chat_{model}`` spans; requested functions become
    tool calls with parsed arguments (NULL when not valid JSON)."""
    df = _base(calls.where(F.col("run_type") == "openai.chat"))
    df = df.withColumn("_resp", F.from_json("response", _OPENAI_RESPONSE, ANY_LENGTH))
    message = F.get(F.col("_resp.choices"), 0)["message"]
    usage = F.col("_resp.usage")
    output = F.coalesce(cut(message["content"], CALL_TEXT_CHARS), F.lit(""))
    call = _llm_call(
        _model(),
        F.lit("openai"),
        _messages(_req("messages")),
        output,
        usage["prompt_tokens"],
        usage["completion_tokens"],
        F.coalesce(_req("temperature", "double"), F.lit(1.0)),
    )
    requested = F.coalesce(message["tool_calls"], F.array().cast("array<struct<function:struct<name:string,arguments:string>>>"))
    tools = F.transform(
        requested,
        lambda t: F.struct(
            t["function"]["name"].alias("name"),
            F.when(is_json(t["function"]["arguments"]), t["function"]["arguments"]).alias(
                "arguments"
            ),
            F.lit(None).cast("string").alias("result"),
            F.lit(None).cast("string").alias("error"),
            F.lit(0.0).alias("duration_ms"),
        ),
    )
    unparsed = F.size(F.filter(requested, lambda t: ~is_json(t["function"]["arguments"])))
    return _finish(
        df,
        name=F.concat(F.lit("openai_chat_"), _model()),
        kind=F.lit("llm"),
        input=F.coalesce(cut(_req("messages"), CALL_TEXT_CHARS), F.lit("")),
        output=F.when(_failed(), F.lit("")).otherwise(output),
        llm_calls=F.when(_failed(), _no_llm_calls()).otherwise(F.array(call)),
        tool_calls=F.when(_failed(), _no_tool_calls()).otherwise(tools),
        unparsed_arguments=F.when(_failed(), F.lit(0)).otherwise(unparsed),
    )


def message_spans(calls: DataFrame) -> DataFrame:
    """Message-API calls: ``anthropic_{model}`` spans whose output joins the text blocks."""
    df = _base(calls.where(F.col("run_type") == "anthropic.messages"))
    df = df.withColumn("_resp", F.from_json("response", _ANTHROPIC_RESPONSE, ANY_LENGTH))
    usage = F.col("_resp.usage")
    texts = F.filter(F.coalesce(F.col("_resp.content"), F.array().cast("array<struct<type:string,text:string>>")), lambda b: b["text"].isNotNull())
    output = cut(F.array_join(F.transform(texts, lambda b: b["text"]), " "), CALL_TEXT_CHARS)
    call = _llm_call(
        _model(), F.lit("anthropic"), _messages(_req("messages")), output, usage["input_tokens"], usage["output_tokens"], F.lit(None)
    )
    return _finish(
        df,
        name=F.concat(F.lit("anthropic_"), _model()),
        kind=F.lit("llm"),
        input=F.coalesce(cut(_req("messages"), CALL_TEXT_CHARS), F.lit("")),
        output=F.when(_failed(), F.lit("")).otherwise(output),
        llm_calls=F.when(_failed(), _no_llm_calls()).otherwise(F.array(call)),
    )


def framework_spans(calls: DataFrame) -> DataFrame:
    """Agent-framework runs mapped by run type."""
    df = _base(calls.where(F.col("run_type").startswith("langchain.")))
    df = df.withColumn("_resp", F.from_json("response", _FRAMEWORK_RESPONSE, ANY_LENGTH))
    rt = F.col("run_type")
    model = F.coalesce(_req("model_name"), F.lit("unknown"))
    first = F.get(F.get(F.col("_resp.generations"), 0), 0)
    usage = F.col("_resp.llm_output.token_usage")
    has_output_key = has_key(F.col("response"), "output")
    output = (
        F.when(rt == "langchain.llm", first["text"])
        .when(rt == "langchain.chat", first["message"]["content"])
        .when(rt == "langchain.chain", F.col("response"))
        .when(rt == "langchain.tool", _of_response("output"))
        .when(
            rt == "langchain.agent_executor",
            F.when(has_output_key, _of_response("output")).otherwise(F.col("response")),
        )
    )
    name = (
        F.when(rt == "langchain.llm", F.concat(F.lit("llm_"), model))
        .when(rt == "langchain.chat", F.concat(F.lit("chat_"), model))
        .when(rt == "langchain.chain", F.concat(F.lit("chain_"), F.col("name")))
        .when(rt == "langchain.tool", F.concat(F.lit("tool_"), F.col("name")))
        .when(rt == "langchain.agent_executor", F.lit("agent_executor"))
        .otherwise(F.col("name"))
    )
    kind = (
        F.when(rt.isin("langchain.llm", "langchain.chat"), F.lit("llm"))
        .when(rt == "langchain.tool", F.lit("tool_call"))
        .otherwise(F.lit("agent"))
    )
    output = F.coalesce(cut(output, CALL_TEXT_CHARS), F.lit(""))
    llm_call = _llm_call(
        model,
        F.coalesce("class_name", F.lit("unknown")),
        _prompt(None, _req("input")),
        output,
        usage["prompt_tokens"],
        usage["completion_tokens"],
        F.lit(1.0),
    )
    with_call = (rt == "langchain.llm") & F.col("_resp.llm_output").isNotNull() & ~_failed()
    given = F.from_json("request", "input variant", ANY_LENGTH)["input"]
    tool_args = F.to_json(F.struct(given.alias("input")), {"ignoreNullFields": "false"})
    tool_call = F.struct(
        F.col("name").alias("name"),
        tool_args.alias("arguments"),
        F.lit(None).cast("string").alias("result"),
        F.lit(None).cast("string").alias("error"),
        F.lit(0.0).alias("duration_ms"),
    )
    return _finish(
        df,
        name=name,
        kind=kind,
        input=F.coalesce(cut(_req("input"), CALL_TEXT_CHARS), F.lit("")),
        output=F.when(_failed(), F.lit("")).otherwise(output),
        llm_calls=F.when(with_call, F.array(llm_call)).otherwise(_no_llm_calls()),
        tool_calls=F.when((rt == "langchain.tool") & ~_failed(), F.array(tool_call)).otherwise(_no_tool_calls()),
        tool_description=F.when(rt == "langchain.tool", cut(_req("description"), TOOL_DESCRIPTION_CHARS)),
    )


def _bound(value, n: int):
    if isinstance(value, list):
        return [_bound(v, n) for v in value[:n]]
    if isinstance(value, dict):
        return {k: _bound(v, n) for k, v in list(value.items())[:n]}
    return value


def _bounded_arguments_text(texts: pd.Series) -> pd.Series:
    def one(text):
        if text is None:
            return None
        try:
            args = json.loads(text)
        except ValueError:
            return None
        if isinstance(args, dict):
            bounded = {k: _bound(v, ARGUMENT_ITEMS) for k, v in args.items()}
        else:
            bounded = _bound(args, ARGUMENT_ITEMS)
        return json.dumps(bounded, separators=(",", ":"), ensure_ascii=False)

    return texts.map(one)


bounded_arguments = F.pandas_udf(_bounded_arguments_text, T.StringType())
bounded_arguments.__doc__ = """JSON arguments with every list and object inside each argument cut to its
first items, at every depth; the arguments themselves and strings are kept."""


def _returned() -> Column:
    """What a function returned, as text (strings as is, others compact JSON, null as 'null')."""
    return F.coalesce(_of_response("return"), F.when(has_key(F.col("response"), "return"), F.lit("null")))


def function_spans(calls: DataFrame) -> DataFrame:
    """Traced function steps (fn.agent, fn.tool, fn.llm, fn.thought, fn.decision)."""
    steps = ["fn.agent", "fn.tool", "fn.llm", "fn.thought", "fn.decision"]
    df = _base(calls.where(F.col("run_type").isin(steps)))
    rt = F.col("run_type")
    capture_in = F.coalesce(_req("capture_input", "boolean"), F.lit(True))
    capture_out = F.coalesce(_req("capture_output", "boolean"), F.lit(True))
    args = F.from_json(_req("args"), "map<string,string>", ANY_LENGTH)
    rendered_args = F.array_join(
        F.transform(
            F.map_entries(F.coalesce(args, F.create_map().cast("map<string,string>"))),
            lambda e: F.concat(
                e["key"], F.lit("="), truncate_with_ellipsis(F.coalesce(e["value"], F.lit("null")), ARGUMENT_CHARS)
            ),
        ),
        ", ",
    )
    returned = _returned()
    result = truncate_with_ellipsis(returned, RESULT_CHARS)
    output = F.when(_failed() | ~capture_out, F.lit("")).otherwise(F.coalesce(result, F.lit("")))
    kind = (
        F.when(rt == "fn.agent", F.lit("agent"))
        .when(rt == "fn.tool", F.lit("tool_call"))
        .when(rt == "fn.llm", F.lit("llm"))
        .when(rt == "fn.thought", F.lit("thought"))
        .otherwise(F.lit("decision"))
    )
    provider = F.coalesce(_req("provider"), F.lit("unknown"))
    model = F.coalesce(_req("model"), F.lit("unknown"))
    name = F.when(rt == "fn.llm", F.concat(F.lit("llm_"), provider, F.lit("_"), model)).otherwise(F.col("name"))
    df = df.withColumn("_tool_args", F.when((rt == "fn.tool") & capture_in, bounded_arguments(_req("args"))))
    tool_call = F.struct(
        F.col("name").alias("name"),
        F.col("_tool_args").alias("arguments"),
        F.when(~_failed() & capture_out, _of_response("return")).alias("result"),
        F.col("exception.message").alias("error"),
        F.col("duration_ms").alias("duration_ms"),
    )
    messages = F.when(capture_in, _messages(members(_req("args"), "messages")["messages"])).otherwise(_no_messages())
    llm_call = _llm_call(model, provider, messages, F.when(capture_out, returned), F.lit(0), F.lit(0), F.lit(1.0))
    return _finish(
        df,
        name=name,
        kind=kind,
        input=F.when(~capture_in | (rt == "fn.llm"), F.lit("")).otherwise(rendered_args),
        output=output,
        reasoning=F.when(rt == "fn.thought", output).otherwise(F.lit("")),
        tool_calls=F.when(rt == "fn.tool", F.array(tool_call)).otherwise(_no_tool_calls()),
        llm_calls=F.when((rt == "fn.llm") & ~_failed(), F.array(llm_call)).otherwise(_no_llm_calls()),
        tool_arguments=F.col("_tool_args"),
    )


# The normaliser of every call whose run type starts with the key.
NORMALIZERS = {
    "openai.completion": completion_spans,
    "openai.chat": chat_spans,
    "anthropic.messages": message_spans,
    "langchain.": framework_spans,
    "fn.": function_spans,
}


def distinct_calls(call_logs: DataFrame, run_type: str = "") -> DataFrame:
    """One row per call_id (rows sharing it are copies) of the calls whose type starts with
    ``run_type``.  Copies share their type, so only those calls are shuffled."""
    return call_logs.where(F.col("run_type").startswith(run_type)).dropDuplicates(["call_id"])


def all_call_spans(call_logs: DataFrame) -> DataFrame:
    """Every logged call of every kind as one span."""
    parts = [normalizer(distinct_calls(call_logs, run_type)) for run_type, normalizer in NORMALIZERS.items()]
    return reduce(DataFrame.unionByName, parts)


def call_versions(spans: DataFrame) -> DataFrame:
    """Call spans in the layout of ``span_versions``, received when the call ended."""
    given = set(spans.columns)
    empty = {
        "service_version": F.lit(""),
        "alternatives": F.array(),
        "events": F.array(),
        "context_tokens_used": F.lit(0),
        "context_tokens_limit": F.lit(0),
        "attributes": F.lit("{}"),
    }
    columns = [
        (F.col(f.name) if f.name in given else empty.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in SPAN_FIELDS
    ]
    return spans.select(
        F.monotonically_increasing_id().alias("ingest_seq"), F.col("end_ms").alias("created_at"), *columns, "call_id"
    )
