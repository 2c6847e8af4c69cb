"""Link tool calls of chats to their results and write them as canonical JSON.

Calls and results are joined by identifier, ordered so that every call comes
after the call whose result it builds on, and checked against the argument
schema of their tool.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from triagekit.llm.tables import stored
from triagekit.operators.ordering import global_position
from triagekit.session import ship_package

FORMATTED = StructType().add("problem", StringType()).add("messages", StringType())

_TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}

# What each known keyword of a schema may hold.
_KEYWORDS = {
    "type": (str, list), "enum": list, "minimum": (int, float), "maximum": (int, float), "minLength": int, "maxLength": int,
    "required": list, "properties": dict, "additionalProperties": (bool, dict), "items": (bool, dict),
}


def has_type(value, name: str) -> bool:
    if name in ("integer", "number"):
        return isinstance(value, int) and not isinstance(value, bool) or name == "number" and isinstance(value, float)
    return isinstance(value, _TYPES[name])


def schema_fault(schema, at: str = "schema") -> str | None:
    """The first place where a schema can't be followed, or null."""
    if isinstance(schema, bool):
        return None
    if not isinstance(schema, dict):
        return f"{at}: neither an object nor true or false"
    for word in sorted(set(schema) & set(_KEYWORDS)):
        if not isinstance(schema[word], _KEYWORDS[word]):
            return f"{at}: {word} can't be {json.dumps(schema[word])}"
    types = schema.get("type", [])
    if unknown := [t for t in ([types] if isinstance(types, str) else types) if t not in [*_TYPES, "integer", "number"]]:
        return f"{at}: unknown type {json.dumps(unknown[0])}"
    if not all(isinstance(name, str) for name in schema.get("required", [])):
        return f"{at}: required holds something other than names"
    inner = {**schema.get("properties", {}), "items": schema.get("items", True), "additionalProperties": schema.get("additionalProperties", True)}
    return next((f for name, x in inner.items() if (f := schema_fault(x, f"{at}.{name}"))), None)


def fault(value, schema: dict | bool, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema without faults of its own, or null.

    Understands type, enum, minimum, maximum, minLength, maxLength, required,
    properties, additionalProperties (true or false) and items.  The schema
    ``true`` allows everything, ``false`` nothing.
    """
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    types = schema.get("type", [])
    if types and not any(has_type(value, t) for t in ([types] if isinstance(types, str) else types)):
        return f"{at}: not of type {types}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the allowed values"
    if has_type(value, "number"):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            return f"{at}: out of range"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        return f"{at}: length out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = sorted(set(schema.get("required", [])) - set(value))
        extra = sorted(set(value) - set(known)) if schema.get("additionalProperties") is False else []
        if missing or extra:
            return f"{at}: lacks {missing[0]}" if missing else f"{at}: unknown {extra[0]}"
        return next((f for k in sorted(set(value) & set(known)) if (f := fault(value[k], known[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value) if (f := fault(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys and no white space; equal values give equal strings."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


@lru_cache(maxsize=1024)
def parsed_schema(schema: str):
    """A schema, and what is wrong with it if anything."""
    try:
        value = json.loads(schema)
        return value, schema_fault(value)
    except (ValueError, RecursionError):
        return None, "schema: not JSON"


def finite(number: str) -> float:
    value = float(number)
    if value in (float("inf"), float("-inf")):
        raise OverflowError(number)
    return value


def no_constant(name: str) -> None:
    raise ValueError(name)


def parsed_arguments(arguments: str | None) -> tuple[object, str | None]:
    """The value of JSON arguments; or the arguments as they are, and why they have none."""
    try:
        value = json.loads(arguments or "", parse_constant=no_constant, parse_float=finite)
        canonical(value).encode()
        return value, None
    except UnicodeEncodeError:
        return arguments, "arguments hold half a character"
    except OverflowError:
        return arguments, "arguments hold a number that is too large"
    except RecursionError:
        return arguments, "arguments are nested too deeply"
    except ValueError:
        return arguments, "arguments aren't JSON"


def format_call(call_id, name, arguments, schema, content) -> tuple[str | None, str]:
    """What is wrong with a call, if anything, and its messages as canonical JSON; arguments without a value stay a string."""
    value, problem = parsed_arguments(arguments)
    if schema is None:
        problem = "unknown tool"
    elif problem is None:
        known, broken = parsed_schema(schema)
        problem = f"broken {broken}" if broken else fault(value, known)
    messages = [{"role": "assistant", "tool_calls": [{"id": call_id, "type": "function", "function": {"name": name, "arguments": value}}]}]
    if content is not None:
        messages.append({"role": "tool", "tool_call_id": call_id, "content": content})
    return problem, canonical(messages)


@F.pandas_udf(FORMATTED)
def _formatted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for columns in batches:
        rows = zip(*(c.astype(object).where(c.notna(), None) for c in columns))
        yield pd.DataFrame([format_call(*row) for row in rows], columns=FORMATTED.names)


def steps(calls: DataFrame) -> DataFrame:
    """``conv``, ``call``, ``number`` and ``step``: how many calls come before each along its chain of parents; null in a cycle.

    A parent is the first call with its identifier.  Every round doubles the
    distance that each call looks back, so long chains take few rounds; each
    round is written to the shared folder.
    """
    known = calls.where("number = 0").select(F.col("conv").alias("p_conv"), F.col("call").alias("p_call"))
    chain = stored(
        calls.join(known, (F.col("conv") == F.col("p_conv")) & (F.col("parent") == F.col("p_call")), "left")
        .select("conv", "call", "number", F.col("p_call").alias("up"), F.when(F.col("p_call").isNull(), 0).otherwise(1).cast("long").alias("step")), "steps")
    for _ in range(max(1, chain.count()).bit_length()):
        if not chain.where("up is not null").limit(1).count():
            break
        above = chain.where("number = 0").select(
            F.col("conv").alias("p_conv"), F.col("call").alias("p_call"), F.col("up").alias("p_up"), F.col("step").alias("p_step"))
        chain = stored(chain.join(above, (F.col("conv") == F.col("p_conv")) & (F.col("up") == F.col("p_call")), "left").select(
            "conv", "call", "number", F.col("p_up").alias("up"), (F.col("step") + F.coalesce("p_step", F.lit(0))).alias("step")), "steps")
    return chain.select("conv", "call", "number", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def numbered(rows: DataFrame) -> DataFrame:
    """Calls and results with their ``number`` among those of their identifier, and how many calls and results it has."""
    placed = global_position(rows, [F.col(c) for c in ("conv", "call", "is_call", "turn", "name", "arguments", "parent", "content")])

    def of(is_call: bool):
        return F.when(F.col("is_call") == is_call, F.col("position"))

    totals = placed.groupBy(F.col("conv").alias("t_conv"), F.col("call").alias("t_call")).agg(
        F.count(of(True)).alias("n_calls"), F.count(of(False)).alias("n_results"), F.min(of(True)).alias("call_0"), F.min(of(False)).alias("result_0"))
    first = F.when(F.col("is_call"), F.col("call_0")).otherwise(F.col("result_0"))
    return placed.join(totals, (F.col("conv") == F.col("t_conv")) & (F.col("call") == F.col("t_call"))).select(
        *rows.columns, (F.col("position") - first).alias("number"), "n_calls", "n_results")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call and every result, a call and its result in one row.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON), parent_id (a call
    whose result this one uses, or null).  ``results``: conv_id, call_id,
    content and, if known, turn.  ``tools``: name, schema (JSON).  Returns
    conv_id, call_id, ``number``, ``step`` and ``turn`` (sorted by step and
    turn, a conversation is in topological order), ``n_calls`` and
    ``n_results`` of the identifier, ``problem`` and ``messages``.

    Problems, the first that holds: no identifier, no call, cycle, unknown
    tool, arguments without a value (not JSON, half a character, a number too
    large, nested too deeply), a broken schema, arguments that break it, no result.  Calls
    that share an identifier are numbered from 0 by turn and text, so are
    results, and those with equal numbers belong together.  Rows without
    conversation or identifier can't be linked; each is returned by itself.  A
    parent that doesn't exist is ignored.
    """
    ship_package(calls.sparkSession)
    kinds = dict(calls.dtypes)
    turn = F.col("turn") if "turn" in results.columns else F.lit(None)
    rows = calls.select(
        F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), F.lit(True).alias("is_call"), "turn", "name", "arguments",
        F.col("parent_id").alias("parent"), F.lit(None).cast("string").alias("content"),
    ).unionByName(results.select(
        F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), F.lit(False).alias("is_call"), turn.cast(kinds["turn"]).alias("turn"),
        *(F.lit(None).cast(kinds[c]).alias(k) for c, k in (("name", "name"), ("arguments", "arguments"), ("parent_id", "parent"))), "content"))
    identified = F.col("conv").isNotNull() & F.col("call").isNotNull()
    every = stored(numbered(rows.where(identified)), "calls")
    once = every.where("is_call").drop("is_call", "content")
    answers = every.where("not is_call").select("conv", "call", "number", F.col("turn").alias("r_turn"), "content", F.lit(True).alias("answered"),
                                                F.col("n_calls").alias("r_calls"), F.col("n_results").alias("r_results"))
    key = ["conv", "call", "number"]
    linked = once.join(steps(once), key, "left").withColumn("called", F.lit(True)).join(answers, key, "full").select(
        *key, "step", F.coalesce("turn", "r_turn").alias("turn"), F.coalesce("n_calls", "r_calls").alias("n_calls"),
        F.coalesce("n_results", "r_results").alias("n_results"), "name", "arguments", "content",
        F.when(F.col("called").isNull(), "no call").when(F.col("step").isNull(), "cycle").alias("before"),
        F.when(F.col("answered").isNull(), "no result").alias("after"))
    alone = rows.where(~identified).select(
        "conv", "call", F.lit(0).cast("long").alias("number"), F.lit(None).cast("long").alias("step"), "turn", F.col("is_call").cast("long").alias("n_calls"),
        (~F.col("is_call")).cast("long").alias("n_results"), "name", "arguments", "content", F.lit("no identifier").alias("before"), F.lit(None).cast("string").alias("after"))
    known = tools.groupBy(F.col("name").alias("tool")).agg(F.min("schema").alias("schema"))
    out = linked.unionByName(alone).join(known, F.col("name") == F.col("tool"), "left").withColumn(
        "made", _formatted("call", "name", "arguments", "schema", "content"))
    return out.select(F.col("conv").alias("conv_id"), F.col("call").alias("call_id"), "number", "step", "turn", "n_calls", "n_results",
                      F.coalesce("before", "made.problem", "after").alias("problem"), "made.messages")
