"""Linking tool calls to their results and writing both as canonical JSON.

Calls and results meet in a join on conversation, call id and how often the id
was used before, as logs may use an id again. A call may use
the result of an earlier one (``after_id``); calls are put into an order in
which every result stands behind its call and before the calls that use it.
Arguments are checked against the tool's parameters. Each call and result
becomes one line of JSON with sorted keys and no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupsift.session import discard, reliable

KEY = ["conv_id", "call_id", "nth"]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Equal rows folded, with ``repeats``, and the others of an id numbered as ``nth`` from 1 in the given order.

    Rows without a conversation or call id stay as they are and have no number.
    """
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    columns = ["conv_id", "call_id", *order]
    folded = rows.where(has_key).groupBy(*columns).agg(F.count(F.lit(1)).alias("repeats"))
    numbered = folded.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order)))
    return numbered.unionByName(
        rows.where(~has_key).select(*columns, F.lit(1).cast("bigint").alias("repeats"), F.lit(None).cast("int").alias("nth"))
    )


def _with_next(calls: DataFrame) -> DataFrame:
    """``calls`` with ``_next``, the id and number of the call whose result each one uses.

    Of several calls with that id it is the last from an earlier turn, or else the first.
    """
    made = calls.select("conv_id", F.col("call_id").alias("_id"), "turn", F.lit(1).alias("_kind"), "nth", F.lit(None).cast("struct<call_id:string,nth:int>").alias("_user"))
    used = calls.where(F.col("after_id").isNotNull()).select(
        "conv_id", F.col("after_id").alias("_id"), "turn", F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("nth"),
        F.struct(F.col("call_id").cast("string").alias("call_id"), "nth").alias("_user"),
    )
    same_id = Window.partitionBy("conv_id", "_id")
    before = same_id.orderBy("turn", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        made.unionByName(used)
        .withColumn("_nth", F.coalesce(F.max("nth").over(before), F.min("nth").over(same_id)))
        .where("_kind = 0 AND _nth IS NOT NULL")
        .select(F.col("conv_id").alias("_conv"), "_user", F.struct(F.col("_id").alias("call_id"), F.col("_nth").alias("nth")).alias("_next"))
    )
    me = F.struct(F.col("call_id").cast("string").alias("call_id"), "nth")
    return calls.join(found, (F.col("conv_id") == F.col("_conv")) & (me == F.col("_user")), "left").drop("_conv", "_user")


def dependency_order(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, nth, ready_turn, depth, cyclic)`` for each distinct call.

    ``depth`` is how many calls must finish first and ``ready_turn`` the latest
    turn among them and the call itself. Each round every call looks twice as
    far along its chain, so a chain of n calls takes about log2(n) rounds. An
    ``after_id`` that names no call counts as none; calls in or behind a cycle
    are marked and keep what was counted until then.
    """
    step = reliable(
        _with_next(calls).select(
            *KEY, "_next", F.col("turn").alias("ready_turn"),
            F.when(F.col("_next").isNull(), 0).otherwise(1).cast("bigint").alias("depth"),
        )
    )
    reach, total = 1, step.count()
    while reach <= total and not step.where(F.col("_next").isNotNull()).isEmpty():
        ahead = step.select(
            F.col("conv_id").alias("_conv"), F.struct("call_id", "nth").alias("_id"), F.col("_next").alias("_after"),
            F.col("ready_turn").alias("_turn"), F.col("depth").alias("_depth"),
        )
        longer = reliable(
            step.join(ahead, (F.col("conv_id") == F.col("_conv")) & (F.col("_next") == F.col("_id")), "left").select(
                *KEY, F.col("_after").alias("_next"), F.greatest("ready_turn", "_turn").alias("ready_turn"),
                (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            )
        )
        discard(step)
        step, reach = longer, reach * 2
    return step.select(*KEY, "ready_turn", "depth", F.col("_next").isNotNull().alias("cyclic"))


def _kind_of(value: Column) -> Column:
    """The type of a JSON value. All numbers without a fraction are BIGINT, others DOUBLE, however they are written."""
    kind = F.schema_of_variant(value)
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    return F.when(number.isNull(), kind).when(number == F.floor(number), "BIGINT").otherwise("DOUBLE")


def _argument_problem() -> Column:
    """Null when the parsed arguments fit the tool's parameters, else what is wrong first."""
    given = F.map_keys("_types")
    known = F.map_keys("parameters")

    def differs(name: Column) -> Column:
        kind, asked = F.element_at("_types", name), F.element_at("parameters", name)
        return F.coalesce((kind != asked) & ~((asked == "DOUBLE") & (kind == "BIGINT")), F.lit(False))

    wrong = F.filter(given, differs)
    return (
        F.when(F.col("_tool").isNull(), "unknown tool")
        .when(F.col("_types").isNull(), "arguments are not a JSON object")
        .when(F.size(F.array_except(F.coalesce("required", F.array().cast("array<string>")), given)) > 0, "missing argument")
        .when(F.size(F.array_except(given, known)) > 0, "unknown argument")
        .when(F.size(wrong) > 0, "wrong argument type")
    )


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and per result, in an order that respects what depends on what.

    ``calls``: conv_id, turn, call_id, after_id, tool, arguments (JSON text).
    ``results``: conv_id, call_id, content and, if known, turn. ``tools``: tool,
    parameters (map of name to JSON type as ``schema_of_variant`` names it),
    required (array). Other columns are ignored. Of a tool's several definitions
    the first by its JSON text counts.

    Returns conv_id, call_id, nth, ready_turn, depth, kind (0 call, 1 result),
    json, problem, repeats; sort by these first six. ``problem`` is null for a valid,
    answered call. Only fully equal rows are folded, with ``repeats`` telling how
    many. Different calls with one id are numbered by turn (then tool and
    arguments), different results by turn (then content), and the nth result
    answers the nth call. Results without a call are kept with the problem "no
    such call", unanswered calls with "no result". Rows whose conversation or
    call id is null cannot be linked and are kept, each on its own, under the
    same two problems. Arguments that are not valid JSON are written as text,
    nulls as null.
    """
    one_call = reliable(_numbered(calls, ["turn", "tool", "arguments", "after_id"]))
    if "turn" not in results.columns:
        results = results.withColumn("turn", F.lit(None).cast("bigint"))
    one_result = _numbered(results, ["turn", "content"]).withColumnRenamed("repeats", "result_repeats")
    order = dependency_order(one_call.where(F.col("nth").isNotNull()))
    definition = F.struct("parameters", "required")
    schemas = tools.groupBy(F.col("tool").alias("_tool")).agg(F.min_by(definition, F.to_json(definition)).alias("_d")).select("_tool", "_d.*")
    parsed = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    checked = (
        one_call.join(schemas, F.col("tool") == F.col("_tool"), "left")
        .withColumn("_arguments", F.coalesce(parsed, F.col("arguments").cast("variant")))
        .withColumn("_fields", F.when(is_object, F.col("_arguments").cast("map<string,variant>")))
        .withColumn("_types", F.transform_values("_fields", lambda _, v: _kind_of(v)))
        .withColumn("_invalid", _argument_problem())
        .select(*KEY, "turn", "tool", "_arguments", "repeats", "_invalid")
    )
    same = lambda a, b: (
        (F.col(f"{a}.conv_id") == F.col(f"{b}.conv_id")) & (F.col(f"{a}.call_id") == F.col(f"{b}.call_id")) & (F.col(f"{a}.nth") == F.col(f"{b}.nth"))
    )
    ordered = checked.alias("c").join(order.alias("o"), same("c", "o"), "left").select(
        "c.*", F.coalesce("o.ready_turn", "c.turn").alias("ready_turn"), F.coalesce("o.depth", F.lit(0)).alias("depth"),
        F.coalesce("o.cyclic", F.lit(False)).alias("cyclic"),
    )
    linked = ordered.alias("c").join(one_result.alias("r").hint("shuffle_hash"), same("c", "r"), "full")
    has_call, has_result = F.col("c.repeats").isNotNull(), F.col("r.result_repeats").isNotNull()
    call_id = F.coalesce("c.call_id", "r.call_id")
    problem = (
        F.when(~has_call, "no such call")
        .when(F.col("_invalid").isNotNull(), F.col("_invalid"))
        .when(F.col("cyclic"), "circular dependency")
        .when(~has_result, "no result")
    )
    keep_nulls = {"ignoreNullFields": "false"}
    call_json = F.to_json(
        F.struct(F.col("_arguments").alias("arguments"), call_id.alias("id"), F.col("tool").alias("name"), F.lit("assistant").alias("role")), keep_nulls
    )
    result_json = F.to_json(F.struct(F.col("content"), call_id.alias("id"), F.lit("tool").alias("role")), keep_nulls)
    events = F.array(
        F.struct(F.lit(0).alias("kind"), F.when(has_call, call_json).alias("json"), F.col("repeats")),
        F.struct(F.lit(1).alias("kind"), F.when(has_result, result_json).alias("json"), F.col("result_repeats").alias("repeats")),
    )
    return linked.select(
        F.coalesce("c.conv_id", "r.conv_id").alias("conv_id"), call_id.alias("call_id"), F.coalesce("c.nth", "r.nth").alias("nth"),
        F.coalesce("ready_turn", "r.turn").alias("ready_turn"), "depth",
        problem.alias("problem"), F.inline(events),
    ).where(F.col("json").isNotNull()).select(
        "conv_id", "call_id", "nth", "ready_turn", "depth", "kind", "json", "problem", "repeats"
    )
