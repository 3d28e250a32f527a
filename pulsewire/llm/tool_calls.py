"""Chat messages with tool calls: linked to their results, checked and serialized.

An assistant message may hold calls, ``{"tool_calls": [{"id", "name", "arguments"}]}``,
and a message of the role ``tool`` the result of one, ``{"tool_call_id", "content"}``.
A call may use an earlier result by naming it as ``${id}`` in its arguments.
All steps are joins and Spark expressions; no conversation is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.linking import lookup
from pulsewire.sources.store import materialize

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:string>"
SCHEMA = "struct<properties:map<string,struct<type:string>>,required:array<string>>"
USED_RESULT = r"\$\{([^}]+)\}"


def called_at(rows: DataFrame, calls: DataFrame, name: str, turn: Column) -> DataFrame:
    """Add ``call_turn``: when the call was made that the id in the column ``name`` stands for.

    A conversation may use an id again. Then the last call up to ``turn`` counts, or
    the first one if all are later; without a call ``call_turn`` is null. Rows
    without conv_id are left out.
    """
    # These rows have a turn too: Spark fails to unite checkpoints later if the column may be null here.
    made = calls.where("conv_id is not null and id is not null").select("conv_id", F.col("id").alias(name), "turn").distinct()
    both = rows.where("conv_id is not null").withColumn("_at", turn).withColumn("_made", F.lit(None).cast("bigint"))
    both = both.unionByName(made.withColumns({"_at": F.col("turn"), "_made": F.col("turn")}), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", name)
    last = F.max("_made").over(same.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("call_turn", F.coalesce(last, F.min("_made").over(same))).where("_made is null").drop("_at", "_made")


def in_order(calls: DataFrame) -> DataFrame:
    """Place each call after the calls whose results it uses: adds ``at`` (a turn) and ``step``.

    ``calls`` has conv_id, id, turn and arguments. In each round the calls are placed
    whose used calls all are; so the rounds equal the longest chain. Calls that wait
    for each other in a circle, or use an id that is not there, keep their own turn.
    """
    key = ["conv_id", "id", "turn"]
    uses = calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(USED_RESULT), F.lit(1)))).alias("used"))
    # A call that uses its own id means an earlier call.
    before = F.col("turn") - F.coalesce((F.col("used") == F.col("id")).cast("bigint"), F.lit(0))
    waiting = materialize(called_at(uses, calls, "used", before).where("call_turn is not null").select(*key, "used", "call_turn"))
    free = lookup(calls.select(*key).distinct(), waiting.select(*key).distinct(), key, "left_anti")
    placed = materialize(free.select(*key, F.col("turn").alias("at"), F.lit(0).alias("step")))
    while not waiting.isEmpty():
        known = placed.select("conv_id", F.col("id").alias("used"), F.col("turn").alias("call_turn"), "at", "step")
        state = lookup(waiting, known, ["conv_id", "used", "call_turn"], "left").groupBy(*key).agg(
            F.count_if(F.col("at").isNull()).alias("missing"), F.max(F.greatest("at", "turn")).alias("at"), F.max("step").alias("step")
        )
        ready = materialize(state.where("missing = 0").select(*key, "at", (F.col("step") + 1).alias("step")))
        if ready.isEmpty():
            break
        placed = materialize(placed.union(ready))
        waiting = materialize(lookup(waiting, ready.select(*key), key, "left_anti"))
    return lookup(calls, placed, key, "left").withColumns({"at": F.coalesce("at", "turn"), "step": F.coalesce("step", F.lit(0))})


def fits(kind: Column, value: Column) -> Column:
    """Whether a variant value has the JSON schema type ``kind``; an unnamed type fits all."""
    found = F.schema_of_variant(value)
    number = found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return (
        F.when(kind == "string", found == "STRING")
        .when(kind == "integer", found == "BIGINT")
        .when(kind == "number", number)
        .when(kind == "boolean", found == "BOOLEAN")
        .when(kind == "array", found.startswith("ARRAY"))
        .when(kind == "object", found.startswith("OBJECT"))
        .when(kind == "null", found == "VOID")
        .otherwise(True)
    )


def check_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add ``valid``: the tool is known, and the arguments are an object that keeps its schema.

    ``tools`` has name and parameters, a JSON schema with ``properties`` and ``required``;
    of several rows with one name the smallest counts. Required arguments must be there,
    others may not be unknown, and values must have the type that is stated.
    """
    schemas = tools.where("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    schemas = schemas.select("name", F.from_json("parameters", SCHEMA).alias("schema"))
    given = F.from_json("arguments", "map<string,variant>")
    checked = lookup(calls.withColumn("given", given), schemas, ["name"], "left")
    properties = F.coalesce("schema.properties", F.expr("cast(map() as map<string,struct<type:string>>)"))
    complete = F.forall(F.coalesce("schema.required", F.expr("cast(array() as array<string>)")), lambda k: F.array_contains(F.map_keys("given"), k))
    typed = F.forall(
        F.map_entries("given"),
        lambda e: F.array_contains(F.map_keys(properties), e.key) & fits(F.try_element_at(properties, e.key)["type"], e.value),
    )
    return checked.withColumn("valid", F.coalesce(F.col("schema").isNotNull() & complete & typed, F.lit(False))).drop("given", "schema")


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Canonical JSON lines of conversations, with each tool call next to its result.

    ``messages`` has conv_id, turn, role and text (other columns are ignored). Returns
    one row for each plain message and each call: conv_id, turn, step, part, kind
    (message, call or orphan), linked, valid and line. Sorted by turn, step and part
    (ties: line), calls follow those whose results they use. Lines have sorted keys and no spare
    white space. A result belongs to the last call of its id up to its turn, or to the
    first one if all are later; calls that share an id and a turn take their results in
    order. Each result is written once: those without a call, and those left over when a
    call has several, are ``orphan`` rows. Null texts are written as null, text that is
    not in the form of a call or a result stays a plain message, and rows without
    conv_id are conversations of their own that link with nothing.
    """
    rows = messages.select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    parsed = rows.withColumn("calls", F.when(F.col("role") == "assistant", F.from_json("text", CALLS)["tool_calls"])).withColumn(
        "result", F.when(F.col("role") == "tool", F.from_json("text", RESULT))
    )
    is_call, is_result = F.coalesce(F.size("calls") > 0, F.lit(False)), F.col("result.tool_call_id").isNotNull()
    made = parsed.where(is_call).select("conv_id", "turn", F.posexplode("calls").alias("part", "call")).select("conv_id", "turn", "part", "call.*")
    # Calls that link with nothing need no common numbers, so they are dealt by their arguments.
    alone = F.when(F.col("conv_id").isNull() | F.col("id").isNull(), F.xxhash64("arguments"))
    calls = materialize(made.withColumn("number", F.row_number().over(Window.partitionBy("conv_id", "id", "turn", alone).orderBy("part", "name", "arguments"))))
    results = parsed.where(is_result).select("conv_id", F.col("result.tool_call_id").alias("id"), "turn", F.struct("result.content").alias("result"))
    # Results from before their call come last, so they never take the place of a later one.
    order = Window.partitionBy("conv_id", "id", "call_turn").orderBy(F.col("turn") < F.col("call_turn"), "turn", "result")
    dealt = called_at(results, calls, "id", F.col("turn")).withColumn("number", F.row_number().over(order))
    dealt = dealt.withColumnsRenamed({"turn": "result_turn", "call_turn": "turn"})
    key = ["conv_id", "id", "turn", "number"]
    linked = lookup(check_arguments(in_order(calls), tools), dealt.select(*key, "result"), key, "left")

    def line(**fields: Column) -> Column:
        return F.to_json(F.struct(*(fields[name].alias(name) for name in sorted(fields))), {"ignoreNullFields": "false"})

    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.array("arguments")))
    call_rows = linked.select(
        "conv_id", F.col("at").alias("turn"), "step", "part", F.lit("call").alias("kind"), F.col("result").isNotNull().alias("linked"), "valid",
        line(role=F.lit("tool_call"), id=F.col("id"), name=F.col("name"), arguments=arguments, result=F.col("result.content")).alias("line"),
    )
    plain = parsed.where(~is_call & ~is_result).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(-1).alias("part"), F.lit("message").alias("kind"), F.lit(None).cast("boolean").alias("linked"),
        F.lit(None).cast("boolean").alias("valid"), line(role=F.col("role"), content=F.col("text")).alias("line"),
    )
    rest = lookup(dealt, calls.select(*key), key, "left_anti").select("conv_id", "id", F.col("result_turn").alias("turn"), "result")
    orphans = rest.unionByName(results.where("conv_id is null")).select(
        "conv_id", "turn", F.lit(0).alias("step"), F.lit(-1).alias("part"), F.lit("orphan").alias("kind"), F.lit(False).alias("linked"),
        F.lit(None).cast("boolean").alias("valid"), line(role=F.lit("tool"), id=F.col("id"), content=F.col("result.content")).alias("line"),
    )
    return call_rows.union(plain).union(orphans)
