"""Link tool calls in chat records to their results.

An assistant turn asks for tools with ``{"tool_calls": [{"id", "name",
"arguments"}]}``, and a later tool turn answers one call with
``{"tool_call_id", "content"}``.  An argument can stand for the result of
another call in the same conversation by the text ``$<call id>``, so calls have
an order in which they can run.  Ids may be used again in later turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.storage import stored

#: Turns of a conversation that one task searches together.
BLOCK_TURNS = 1024

#: Texts in JSON that consist of ``$`` and an id; keys are left out.
REFERENCE = r'(?<!\\)"\$([^"\\]+)"(?!:)'


def json_type(value: Column) -> Column:
    """The JSON schema name of a variant's type; whole numbers are ``integer``."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "integer")
            .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").otherwise("null"))


def argument_errors(arguments: Column, parameters: Column, references: Column) -> Column:
    """What is wrong with a call's arguments, sorted; ``parameters`` is null for an unknown tool.

    ``references`` has the texts that stand for another call's result; these fit any type.
    """
    given = F.coalesce(F.map_keys(arguments), F.expr("cast(array() as array<string>)"))

    def check(p: Column) -> Column:
        value = F.try_element_at(arguments, p["name"])
        kind = json_type(value)
        fits = (kind == p["type"]) | ((kind == "integer") & (p["type"] == "number")) | F.coalesce(
            (kind == "string") & F.array_contains(references, F.to_json(value)), F.lit(False))
        missing = F.when(p["required"], F.concat(F.lit("missing "), p["name"]))
        return F.when(~F.array_contains(given, p["name"]), missing).when(
            ~fits, F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]))

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(given, names), lambda name: F.concat(F.lit("unknown "), name))
    errors = F.array_sort(F.concat(F.array_compact(F.transform(parameters, check)), unknown))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(
        arguments.isNull(), F.array(F.lit("arguments are no object"))).otherwise(errors)


def latest_calls(lookups: DataFrame, calls: DataFrame) -> DataFrame:
    """The lookups with ``found``, the number of the latest call before them that has their id, if there is one.

    Both have ``conv_id``, ``call_id``, ``turn`` and ``position``, which give
    their order; ``calls`` have their number as ``call``.  Conversations are
    cut into blocks of turns.  Each block learns the last call of those
    before, so one that uses an id again and again is spread over many tasks.
    """
    keys = ["conv_id", "call_id", "block"]
    events = lookups.withColumn("call", F.lit(None).cast("long")).unionByName(
        calls.select("conv_id", "call_id", "turn", "position", "call"), allowMissingColumns=True)
    events = events.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    last = F.max(F.when(F.col("call").isNotNull(), F.struct("turn", "position", "call")))["call"]
    before = Window.partitionBy("conv_id", "call_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*keys).agg(last.alias("last")).withColumn("carried", F.last("last", True).over(before))
    # A lookup comes before calls at its own place.
    within = Window.partitionBy(*keys).orderBy("turn", "position", F.col("call").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("found", F.last("call", True).over(within)).where(F.col("call").isNull())
    carried = blocks.where(F.col("carried").isNotNull()).drop("last")
    same = [F.col(f"e.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return found.alias("e").join(carried.alias("b"), same, "left").select(
        *(F.col(f"e.{c}") for c in lookups.columns), F.coalesce("found", "carried").alias("found"))


def call_steps(needs: DataFrame) -> DataFrame:
    """``call`` and ``step`` of the calls that ``need`` others: one more than the last of these.

    Each round settles the calls whose needs are all settled, so there are as
    many rounds as the longest chain has calls.  Calls in a circle, and those
    that wait for one, are never settled.
    """
    users = needs.select(F.col("call").alias("need")).distinct().withColumn("waits", F.lit(True))
    waiting = stored(needs.join(users, "need", "left").select(
        "call", "need", F.when(F.col("waits").isNull(), 0).alias("step")), "tool-steps")
    settled = needs.select("call", F.lit(0).alias("step")).limit(0)
    while not waiting.isEmpty():
        done = stored(waiting.groupBy("call").agg(
            (F.max("step") + 1).alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
            .where("open = 0").select("call", "step"), "tool-steps")
        if done.isEmpty():
            break
        settled = settled.union(done)
        new = done.select(F.col("call").alias("need"), F.col("step").alias("new"))
        waiting = stored(waiting.join(done, "call", "left_anti").join(new, "need", "left")
                         .select("call", "need", F.coalesce("step", "new").alias("step")), "tool-steps")
    return settled


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its result, errors, order and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tools``
    has ``name`` and ``parameters`` (an array of ``name``, ``type`` and
    ``required``).  The result has ``conv_id``, ``turn``, ``position``,
    ``call_id``, ``name``, ``step`` (calls run in the order of step, turn and
    position; null: they wait for each other in a circle), ``n_results``,
    ``errors`` and ``json``, whose keys are sorted.

    A result belongs to the latest call with its id in an earlier turn.  Of
    several results for one call, ``json`` has the first.  A text ``$<id>``
    stands for the latest other call with that id, up to the same turn; where
    there is none, it is a plain text.  Every call keeps its row, repeated ones
    as well; those without id, turn or conversation have no result.  Null
    texts, texts that aren't JSON of these forms and results without a call
    are ignored.
    """
    parsed = messages.select("conv_id", "turn", "role", F.try_parse_json("text").alias("body"))
    asked = (parsed.where(F.col("role") == "assistant")
             .select("conv_id", "turn", F.posexplode(F.expr(
                 "try_variant_get(body, '$.tool_calls', 'array<variant>')")).alias("position", "call")))
    field = lambda name, kind: F.try_variant_get(F.col("call"), f"$.{name}", kind)
    # Numbers are written as they were given; keys of a variant are sorted.
    calls = stored(asked.select("conv_id", "turn", "position", field("id", "string").alias("call_id"),
                                field("name", "string").alias("name"), F.to_json(field("arguments", "variant")).alias("arguments_json"),
                                F.monotonically_increasing_id().alias("call")), "tool-calls")
    placed = calls.where("conv_id is not null and turn is not null")
    named = placed.where("call_id is not null")

    answers = parsed.where("role = 'tool' and conv_id is not null and turn is not null").select(
        "conv_id", F.try_variant_get("body", "$.tool_call_id", "string").alias("call_id"), "turn", F.lit(-1).alias("position"),
        F.to_json(F.try_variant_get("body", "$.content", "variant")).alias("result")).where("call_id is not null")
    answers = latest_calls(answers, named).where("found is not null").groupBy(F.col("found").alias("call")).agg(
        F.min(F.struct("turn", "result"))["result"].alias("result"), F.count("*").alias("n_results"))

    mentioned = placed.select("conv_id", "turn", "position", F.col("call").alias("user"), F.col("call_id").alias("own"), F.explode(
        F.array_distinct(F.regexp_extract_all("arguments_json", F.lit(REFERENCE), F.lit(1)))).alias("call_id"))
    # An id that the call has itself can only mean an earlier call.
    mentioned = mentioned.withColumn("position", F.when(F.col("own") == F.col("call_id"), F.col("position"))
                                     .otherwise(F.lit(2 ** 31 - 1))).drop("own")
    needs = stored(latest_calls(mentioned, named).where("found is not null")
                   .select(F.col("user").alias("call"), F.col("found").alias("need"), "call_id"), "tool-needs")
    references = needs.groupBy("call").agg(
        F.collect_set(F.concat(F.lit('"$'), "call_id", F.lit('"'))).alias("references"))
    steps = call_steps(needs.select("call", "need").distinct())

    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    linked = (calls.join(answers, "call", "left").join(references.join(steps, "call", "left"), "call", "left")
              .join(known, "name", "left"))
    arguments = F.expr("try_cast(try_parse_json(arguments_json) as map<string,variant>)")
    linked = linked.withColumn("arguments", arguments).withColumn(
        "step", F.when(F.col("references").isNull(), 0).otherwise(F.col("step"))).withColumn(
        "references", F.coalesce("references", F.expr("cast(array() as array<string>)")))
    part = lambda name, value: F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")))
    quoted = lambda c: F.regexp_extract(F.to_json(F.struct(F.col(c).alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    json = F.concat(F.lit("{"), F.concat_ws(
        ",", part("arguments", F.col("arguments_json")), part("id", F.when(F.col("call_id").isNotNull(), quoted("call_id"))),
        part("name", F.when(F.col("name").isNotNull(), quoted("name"))), part("result", F.col("result"))), F.lit("}"))
    return linked.select("conv_id", "turn", "position", "call_id", "name", "step",
                         F.coalesce("n_results", F.lit(0)).alias("n_results"),
                         argument_errors(F.col("arguments"), F.col("parameters"), F.col("references")).alias("errors"),
                         json.alias("json"))
