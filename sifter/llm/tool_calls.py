"""Link tool calls in conversations to their results and write them as canonical JSON.

Calls and results meet in a join on conversation and call id. Arguments may refer to the result
of another call; such a call comes after the one it needs. Arguments are checked against the
schema of the tool. Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.llm.tables import stored

CALLS = "array<struct<id:string,name:string,arguments:string>>"
# An argument of this form stands for the result of the call whose id it names.
REFERENCE = r'"\$result:([^"]+)"'
WHOLE_REFERENCE = r"^\$result:."


def json_type(value: Column) -> Column:
    """JSON Schema type of a variant."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "number")
        .otherwise("null")
    )


def _nth(df: DataFrame, *order: str) -> DataFrame:
    """Numbers the rows that share a conversation and call id."""
    return df.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order)))


def _levels(calls: DataFrame) -> DataFrame:
    """``key`` and ``level`` of every call that refers to others.

    A call without references has level 0, any other one more than the highest it refers to.
    References are resolved level by level; calls in a circle, or with an unknown reference, never
    get a level.
    """
    place = ["conv_id", "turn", "position"]
    no_key = F.lit(None).cast("bigint")
    referring = calls.select(*place, F.explode(F.array_distinct("references")).alias("call_id"), "key", no_key.alias("called"))
    called = calls.select(*place, "call_id", no_key.alias("key"), F.col("key").alias("called"))
    # A reference stands just before its own call, so it never means that one while there is an earlier one.
    line = Window.partitionBy("conv_id", "call_id").orderBy("turn", "position", F.col("called").isNotNull(), "key", "called")
    earlier = F.last("called", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("called", ignorenulls=True).over(line.rowsBetween(1, Window.unboundedFollowing))
    needs = referring.union(called).withColumn("needed", F.coalesce(earlier, later)).where("key is not null")
    needs = stored(needs.select("key", "needed"), "references")
    waiting = needs.select("key").distinct()
    done = stored(needs.select(F.col("needed").alias("key")).distinct().join(waiting, "key", "left_anti").select("key", F.lit(0).alias("level")), "levels")
    level = 0
    while True:
        level += 1
        open_needs = needs.join(done.select(F.col("key").alias("needed"), F.lit(True).alias("met")), "needed", "left")
        ready = open_needs.groupBy("key").agg(F.every(F.coalesce("met", F.lit(False))).alias("ready")).where("ready")
        new = stored(ready.join(done, "key", "left_anti").select("key", F.lit(level).alias("level")), "levels")
        if new.isEmpty():
            return done.where("level > 0")
        done = done.union(new)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call of all conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (JSON list of
    ``id``, ``name`` and ``arguments``) and ``tool_call_id`` (of a ``tool`` message, the call it
    answers). ``tools`` has one row per parameter: ``tool``, ``parameter``, ``type`` (of JSON
    Schema) and ``required``; a tool without parameters has one row with a NULL parameter.

    Returned are ``conv_id``, ``level``, ``turn`` and ``position``, by which the calls of a
    conversation sort into an order that respects references, ``call_id``, ``tool``, ``problems``
    (sorted names, empty for a valid call) and ``record``: JSON with sorted keys and no spaces.
    If an id is used again, the n-th call belongs to the n-th result, and a reference means the
    nearest earlier call, else the next later one. References fit every type. NULL or malformed
    ``tool_calls`` hold no calls; results without a call are left out.
    """
    listed = messages.select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("position", "call"))
    calls = listed.select(
        "conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("tool"),
        F.col("call.arguments").alias("arguments"),
    )
    calls = _nth(calls, "turn", "position", "tool", "arguments").withColumns({
        "key": F.xxhash64("conv_id", "call_id", "nth"),
        "references": F.regexp_extract_all("arguments", F.lit(REFERENCE)),
    })
    calls = stored(calls, "calls")
    results = _nth(
        messages.where("role = 'tool'").select(
            "conv_id", F.col("tool_call_id").alias("call_id"), F.col("turn").alias("result_turn"), F.col("text").alias("result")
        ),
        "result_turn", "result",
    )
    parsed = calls.select("key", F.try_parse_json("arguments").alias("v")).where(F.schema_of_variant("v").startswith("OBJECT"))
    entries = calls.sparkSession.tvf.variant_explode(F.col("v").outer()).toDF("pos", "parameter", "value")
    refers = F.coalesce(F.try_variant_get("value", "$", "string").rlike(WHOLE_REFERENCE), F.lit(False))
    given = parsed.lateralJoin(entries).select(
        "key", "parameter", json_type(F.col("value")).alias("given"), refers.alias("refers")
    )
    wanted = calls.select("key", "tool").join(tools, "tool")
    fits = F.col("refers") | (F.col("given") == F.col("type")) | ((F.col("given") == "integer") & (F.col("type") == "number"))
    checked = wanted.join(given, ["key", "parameter"], "full").groupBy("key").agg(
        F.max(F.col("tool").isNotNull()).alias("known"),
        F.max(F.col("required") & F.col("given").isNull() & F.col("parameter").isNotNull()).alias("missing"),
        F.max(F.col("tool").isNull()).alias("unexpected"),
        F.max(F.col("given").isNotNull() & F.col("tool").isNotNull() & ~fits).alias("wrong_type"),
    )
    whole = (
        calls.join(results.drop("result_turn"), ["conv_id", "call_id", "nth"], "left")
        .join(checked, "key", "left")
        .join(_levels(calls), "key", "left")
    )
    parsed = F.try_parse_json("arguments")
    problem = lambda name, found: F.when(F.coalesce(found, F.lit(False)), name)
    known = F.coalesce("known", F.lit(False))
    problems = F.array_compact(F.array(
        problem("malformed_arguments", ~F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))),
        problem("missing_argument", F.col("missing")),
        problem("no_result", F.col("result").isNull()),
        problem("unexpected_argument", F.col("unexpected") & known),
        problem("unknown_tool", ~known),
        problem("unresolved_reference", (F.size("references") > 0) & F.col("level").isNull()),
        problem("wrong_type", F.col("wrong_type")),
    ))
    record = F.to_json(F.struct(
        parsed.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), "result"
    ))
    return whole.select(
        "conv_id", F.when(F.size("references") > 0, F.col("level")).otherwise(0).alias("level"), "turn", "position",
        "call_id", "tool", problems.alias("problems"), record.alias("record"),
    )
