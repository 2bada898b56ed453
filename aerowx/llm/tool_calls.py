"""Link tool calls in chats to their results, check and order them, write canonical JSON.

Everything here is DataFrame expressions: JSON is parsed into VARIANT values, whose
text form has sorted keys and no spare white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.session import materialize

CALLS = "array<struct<id: string, name: string, after: string, arguments: variant>>"
SCHEMA = ("struct<properties: map<string, struct<type: string, enum: array<variant>>>, "
          "required: array<string>, additionalProperties: boolean>")

# Type that a JSON schema names -> how the value's own type begins in Spark.
TYPES = {"string": ["STRING"], "boolean": ["BOOLEAN"], "integer": ["BIGINT"],
         "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"], "array": ["ARRAY"], "object": ["OBJECT"], "null": ["VOID"]}


def tool_calls(messages: DataFrame) -> DataFrame:
    """One row per call: conv_id, turn, place, call_id, name, after and arguments (canonical JSON).

    ``tool_calls`` of a message is a JSON array of ``{"id", "name", "arguments",
    "after"}``; arguments may be an object or the text of one.  A text that is
    no such array gives one row where ``readable`` is false.  Calls may share
    their id: ``nth`` numbers them within the conversation, ``nth_of_turn``
    within the turn, and ``n_calls`` and ``n_of_turn`` tell how many there are.
    """
    value = F.try_parse_json("tool_calls")
    unreadable = F.array(F.lit(None).cast(CALLS.removeprefix("array<").removesuffix(">")))
    parsed = messages.where("tool_calls is not null").where(~F.schema_of_variant(value).eqNullSafe("VOID")).select(
        "conv_id", "turn", F.posexplode(F.coalesce(F.try_variant_get(value, "$", CALLS), unreadable))
        .alias("place", "call"))
    given = F.col("call.arguments")
    text = F.try_variant_get(given, "$", "string")
    arguments = F.when(F.schema_of_variant(given) == "STRING", F.try_parse_json(text)).otherwise(given)
    rows = parsed.select(
        "conv_id", "turn", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.after").alias("after"), F.to_json(arguments).alias("arguments"),
        F.col("call").isNotNull().alias("readable"))
    same = Window.partitionBy("conv_id", "call_id", *_apart("turn", "place"))
    of_turn = Window.partitionBy("conv_id", "call_id", *_apart("turn", "place"), "turn")
    return rows.withColumn("nth", F.row_number().over(same.orderBy("turn", "place"))).select(
        "*", F.count("*").over(same).alias("n_calls"), F.count("*").over(of_turn).alias("n_of_turn"),
        F.row_number().over(of_turn.orderBy("nth")).alias("nth_of_turn"))


def _apart(*columns: str) -> list[Column]:
    """Keys that keep rows without a call id from forming one large group."""
    return [F.when(F.col("call_id").isNull(), F.col(c)) for c in columns]


def _with_latest_call(asking: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``found`` (turn and nth) to rows with conv_id, call_id, turn and place.

    It is the latest call of that id before the row, else the first one after
    it, else NULL.
    """
    known = calls.where("call_id is not null").select(
        "conv_id", "call_id", "turn", "place", F.struct("turn", "nth").alias("call"))
    same = Window.partitionBy("conv_id", "call_id", *_apart("turn")).orderBy(
        "turn", "place", F.col("call").isNotNull(), "call.nth")
    before = F.last("call", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("call", ignorenulls=True).over(
        same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return asking.unionByName(known, allowMissingColumns=True).withColumn("found", F.coalesce(before, first)) \
        .where("call is null").drop("call")


def tool_results(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per result: conv_id, call_id, result_turn, result and the call it answers.

    A result answers the latest call of its id.  ``turn`` is that call's, and
    ``nth_of_turn`` numbers the ``n_results`` results for calls of this id and turn.
    """
    results = messages.where("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.lit(2**31 - 1).alias("place"),
        F.col("text").alias("result"))
    found = _with_latest_call(results, calls).select(
        "conv_id", "call_id", F.col("turn").alias("result_turn"), "result", F.col("found.turn").alias("turn"))
    same = Window.partitionBy("conv_id", "call_id", *_apart("result_turn"), "turn")
    return found.select("*", F.count("*").over(same).alias("n_results"), F.row_number().over(
        same.orderBy(F.col("result_turn") < F.col("turn"), "result_turn", "result")).alias("nth_of_turn"))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What a call's arguments break of a JSON schema, in the order of the arguments.

    Covers properties with type and enum, required and additionalProperties.
    """
    value = F.try_parse_json(arguments)
    given = F.coalesce(F.try_variant_get(value, "$", "map<string, variant>"),
                       F.create_map().cast("map<string, variant>"))
    known = F.coalesce(schema["properties"], F.create_map().cast(
        "map<string, struct<type: string, enum: array<variant>>>"))
    required = F.coalesce(schema["required"], F.array().cast("array<string>"))

    def fits(kind: Column, type_: Column) -> Column:
        found = F.lit(True)
        for name, starts in TYPES.items():
            same = F.lit(False)
            for start in starts:
                same = same | kind.startswith(start)
            found = F.when(type_ == name, same).otherwise(found)
        return found

    def fault(entry: Column) -> Column:
        name, rule = entry["key"], known[entry["key"]]
        allowed = F.transform(rule["enum"], lambda v: F.to_json(v))
        return (F.when(rule.isNull(), F.when(F.coalesce(schema["additionalProperties"], F.lit(True)), None)
                       .otherwise(F.concat(F.lit("unknown: "), name)))
                .when(~fits(F.schema_of_variant(entry["value"]), rule["type"]), F.concat(F.lit("type: "), name))
                .when(~F.coalesce(F.array_contains(allowed, F.to_json(entry["value"])), F.lit(True)),
                      F.concat(F.lit("value: "), name)))

    missing = F.transform(F.filter(required, lambda r: ~F.array_contains(F.map_keys(given), r)),
                          lambda r: F.concat(F.lit("missing: "), r))
    faults = F.filter(F.transform(F.map_entries(given), fault), lambda x: x.isNotNull())
    whole = F.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"), F.array(F.lit("not an object")))
    return F.concat(whole.otherwise(F.array().cast("array<string>")), F.array_sort(missing), faults)


def call_levels(calls: DataFrame) -> DataFrame:
    """Number of calls that must come before each one, along its chain of ``after``.

    conv_id, call_id, nth and level; NULL for calls that wait for each other in a
    circle.  Where calls share an id, ``after`` means the latest before the call.
    Each round doubles the distance that a call looks back, so a chain of n calls
    takes log2(n) rounds.
    """
    named = calls.where("call_id is not null").withColumn("node", F.struct("call_id", "nth"))
    waits = _with_latest_call(named.where("after is not null").select(
        "conv_id", F.col("after").alias("call_id"), "turn", "place", "node"), calls)
    up = F.when(F.col("found").isNotNull(), F.struct("call_id", F.col("found.nth").alias("nth")))
    chain = materialize(waits.select("conv_id", "node", up.alias("up")).unionByName(
        named.where("after is null").select("conv_id", "node"), allowMissingColumns=True)
        .withColumn("level", F.when(F.col("up").isNotNull(), 1).otherwise(0).cast("long")), "chains")
    waiting, reach, total = chain.where("up is not null").count(), 1, chain.count()
    while waiting and reach <= total:
        further = chain.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                               F.col("level").alias("more"))
        chain = materialize(chain.join(further, ["conv_id", "up"], "left").select(
            "conv_id", "node", F.col("next").alias("up"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "chains")
        waiting, reach = chain.where("up is not null").count(), 2 * reach
    return chain.select("conv_id", "node.*", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result, and every result without a call.

    ``messages`` has conv_id, turn, role, text, tool_calls and tool_call_id;
    ``tools`` has name and parameters (a JSON schema).  In the order of level,
    turn and place, each call comes after the one it names in ``after``, and a
    result directly follows its call.  Where calls share an id, a result belongs
    to the latest before it.  status is linked, unanswered, orphan (a result
    without a call, or one too many), unnamed (a call without id, which nothing
    can be linked to) or unreadable (a message whose calls aren't valid JSON).  errors lists broken schema rules, an unknown tool, repeated
    ids, and a circle of calls.  record is the canonical JSON of the pair: equal
    calls give equal text.
    """
    calls = materialize(tool_calls(messages), "calls")
    results = tool_results(messages, calls)
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters")).select(
        "name", F.try_variant_get(F.try_parse_json("parameters"), "$", SCHEMA).alias("schema"), F.lit(True).alias("known"))
    checked = (calls.join(schemas, "name", "left").join(call_levels(calls), ["conv_id", "call_id", "nth"], "left")
               .withColumn("called", F.lit(True)))
    both = checked.join(results, ["conv_id", "call_id", "turn", "nth_of_turn"], "full")
    named = F.col("call_id").isNotNull()
    errors = F.filter(F.concat(
        F.array(F.when(F.col("known").isNull(), "unknown tool"), F.when(F.col("n_calls") > 1, "repeated id"),
                F.when(F.col("n_results") > F.col("n_of_turn"), "repeated result"),
                F.when(named & F.col("level").isNull(), "circular order"),
                F.when(F.col("result_turn") < F.col("turn"), "result before call")),
        F.when(F.col("known"), argument_errors(F.col("arguments"), F.col("schema")))
        .otherwise(F.array().cast("array<string>"))), lambda e: e.isNotNull())
    arguments = F.try_parse_json("arguments")
    return both.select(
        "conv_id", "call_id", "name", "level", F.when(F.col("called"), F.col("turn")).alias("turn"), "place",
        "result_turn",
        F.when(F.col("called").isNull(), "orphan").when(~F.col("readable"), "unreadable").when(~named, "unnamed")
        .when(F.col("n_results").isNull(), "unanswered").otherwise("linked").alias("status"),
        F.when(F.col("readable"), errors).when(F.col("called").isNull() & F.col("turn").isNotNull(), F.array(
            F.lit("repeated result"))).otherwise(F.array().cast("array<string>")).alias("errors"),
        F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", "result")).alias("record"))
