"""Converting span call arrays, events and attributes between nested values and
JSON text.

Some dumps keep ``tool_calls``, ``llm_calls``, ``events`` and ``attributes`` as
JSON text columns.  ``to_text_layout`` renders the nested columns as JSON arrays
in which tool arguments, tool results and event attributes appear as the JSON
values their text holds; ``from_text_layout`` parses such text back with the
declared element types.  Object key order and number spelling are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spantide.schemas import EVENT, LLM_CALL, TOOL_CALL

_ALL_FIELDS = {"ignoreNullFields": "false"}
#: Spark refuses longer strings in JSON by default.
ANY_LENGTH = {"maxStringLen": "2147483647"}


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    JSON readers stop after the first value; inside an array, text behind it is an
    error or a second element.
    """
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & is_json(text), F.lit(False))


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def has_key(text: Column, name: str) -> Column:
    """Whether a text is a JSON object with this key, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), name), F.lit(False))


def members(text: Column, *names: str) -> Column:
    """Members of a JSON object as text, whatever their length: strings as they are, other
    values as compact JSON; NULL for a missing or null one."""
    return F.from_json(text, ", ".join(f"`{name}` string" for name in names), ANY_LENGTH)


def json_value(text: Column) -> Column:
    """JSON text as a variant of the value it holds; text that is not JSON
    becomes a string value, so nothing is lost."""
    value = lambda doc: F.from_json(doc, "v variant", ANY_LENGTH)["v"]
    parsed = F.when(is_json(text), value(F.concat(F.lit('{"v":'), text, F.lit("}"))))
    return F.when(text.isNull(), F.lit(None)).otherwise(F.coalesce(parsed, value(F.to_json(F.struct(text.alias("v"))))))


def tool_calls_json(col: Column | str = "tool_calls") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(
        F.coalesce(c, F.array().cast(T.ArrayType(TOOL_CALL))),
        lambda t: F.struct(
            t["name"].alias("name"),
            json_value(t["arguments"]).alias("arguments"),
            json_value(t["result"]).alias("result"),
            t["error"].alias("error"),
            t["duration_ms"].alias("duration_ms"),
        ),
    )
    return F.to_json(items, _ALL_FIELDS)


def llm_calls_json(col: Column | str = "llm_calls") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_json(F.coalesce(c, F.array().cast(T.ArrayType(LLM_CALL))), _ALL_FIELDS)


def events_json(col: Column | str = "events") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(
        F.coalesce(c, F.array().cast(T.ArrayType(EVENT))),
        lambda e: F.struct(
            e["name"].alias("name"), e["timestamp"].alias("timestamp"), json_value(e["attributes"]).alias("attributes")
        ),
    )
    return F.to_json(items, _ALL_FIELDS)


def attribute_key_count(col: Column | str = "attributes") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.size(F.json_object_keys(c)).cast("int")


def to_text_layout(spans: DataFrame) -> DataFrame:
    """Replace the nested columns by their JSON text."""
    return spans.withColumns(
        {
            "tool_calls": tool_calls_json("tool_calls"),
            "llm_calls": llm_calls_json("llm_calls"),
            "events": events_json("events"),
        }
    )


def from_text_layout(spans: DataFrame) -> DataFrame:
    """Parse JSON text columns back into the declared nested types."""
    return spans.withColumns(
        {
            "tool_calls": F.from_json("tool_calls", T.ArrayType(TOOL_CALL), ANY_LENGTH),
            "llm_calls": F.from_json("llm_calls", T.ArrayType(LLM_CALL), ANY_LENGTH),
            "events": F.from_json("events", T.ArrayType(EVENT), ANY_LENGTH),
        }
    )
