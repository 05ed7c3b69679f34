"""Link tool calls in chats to their results and write them as canonical JSON.

Calls and results meet by identifier. A call may build on another call's result; the
order puts every call after the one it builds on. Arguments are checked against the
tool's schema. JSON comes out without white space and with sorted keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.session import Scratch

# What is wrong with the arguments of a call, given its tool's fields. Types are named as
# in JSON Schema; the inner names are those that variants report.
FAULTS = """
case when called is null then array('no call')
     when fields is null then array('unknown tool')
     when given is null then array('malformed arguments')
     else array_sort(concat(
       transform(filter(fields, f -> f.required and not exists(given, g -> g.key = f.name)),
                 f -> 'missing ' || f.name),
       transform(filter(given, g -> not exists(fields, f -> f.name = g.key)),
                 g -> 'unexpected ' || g.key),
       transform(filter(given, g -> exists(fields, f -> f.name = g.key and not case f.type
                   when 'string' then g.kind = 'STRING'
                   when 'boolean' then g.kind = 'BOOLEAN'
                   when 'integer' then g.kind = 'BIGINT'
                   when 'number' then g.kind in ('BIGINT', 'DOUBLE') or g.kind like 'DECIMAL%'
                   when 'array' then g.kind like 'ARRAY%'
                   when 'object' then g.kind like 'OBJECT%'
                   else false end)),
                 g -> 'mistyped ' || g.key))) end"""

GIVEN = """transform(map_entries(try_cast(parsed as map<string, variant>)),
                     e -> named_struct('key', e.key, 'kind', schema_of_variant(e.value)))"""

# Keys in alphabetical order; a parsed value writes its own keys sorted.
MESSAGE = """if(size(contents) > 1,
  to_json(named_struct('arguments', parsed, 'id', call_id, 'more_results', slice(contents, 2, size(contents)),
                       'name', tool, 'result', contents[0]), map('ignoreNullFields', 'false')),
  to_json(named_struct('arguments', parsed, 'id', call_id, 'name', tool, 'result', get(contents, 0)),
          map('ignoreNullFields', 'false')))"""


def call_depths(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """How many calls come before each one in its chain: conv_id, call_id and depth.

    Chains are halved in every turn, so one of a thousand calls takes ten turns. Calls
    that build on an unknown call count as first. Calls in a circle have depth NULL.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up")).distinct()
    each = calls.groupBy("conv_id", "call_id").agg(F.min("builds_on").alias("up"))
    now = scratch.store(each.join(known, ["conv_id", "up"], "left_semi")
                        .withColumn("depth", F.lit(1).cast("bigint"))
                        .unionByName(each.join(known, ["conv_id", "up"], "left_anti")
                                     .select("conv_id", F.lit(None).cast(each.schema["up"].dataType)
                                             .alias("up"), "call_id", F.lit(0).cast("bigint").alias("depth"))),
                        "chain-0")
    open_calls, turn = now.where("up is not null").count(), 0
    # A chain is no longer than the number of calls; what is open after that is a circle.
    reach, most = 1, open_calls
    while open_calls and reach <= most:
        above = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                           F.col("depth").alias("more"))
        turn, reach = turn + 1, reach * 2
        now = scratch.store(now.join(above, ["conv_id", "up"], "left").select(
            "conv_id", F.col("next").alias("up"), "call_id",
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), f"chain-{turn}")
        open_calls = now.where("up is not null").count()
    return now.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, in order: its depth, results, faults and canonical JSON.

    calls: conv_id, call_id, turn, tool, arguments (JSON text), builds_on (a call_id or
    NULL). results: conv_id, call_id, content and, if there is one, turn. schemas: tool and fields (an array of
    name, type, required), one row per tool. Other columns are left out.

    Results whose call is missing get a row for each identifier, with the fault `no call`;
    these come first in their conversation, by turn. A call without a result, or with a
    NULL identifier, has result NULL. Of several results to one call the first in text
    order is `result` in the JSON, the others follow as `more_results`, and `results` tells how many
    there were. Repeated calls keep a row each. `faults` is empty for valid arguments;
    malformed ones, and objects that repeat a key, are null in the JSON. Empty tables
    give an empty result.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")
    depths = call_depths(calls, scratch).withColumn("known", F.lit(True))
    came = F.min("turn") if "turn" in results.columns else F.lit(None).cast(calls.schema["turn"].dataType)
    answers = results.groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_list("content")).alias("contents"),
                                                       F.count("*").alias("results"), came.alias("came"))
    linked = (calls.select("conv_id", "call_id", "turn", "tool", "arguments", F.lit(True).alias("called"))
              .join(answers, ["conv_id", "call_id"], "full")
              .withColumn("turn", F.when(F.col("called"), F.col("turn")).otherwise(F.col("came")))
              .join(depths, ["conv_id", "call_id"], "left")
              .join(schemas.select("tool", "fields"), "tool", "left"))
    return (linked.withColumn("parsed", F.expr("try_parse_json(arguments)"))
            .withColumn("given", F.expr(GIVEN))
            .select("conv_id", "call_id", "turn", "tool",
                    F.when(F.col("known"), F.col("depth")).otherwise(F.lit(0)).alias("depth"),
                    F.coalesce("results", F.lit(0)).alias("results"),
                    F.expr(FAULTS).alias("faults"), F.expr(MESSAGE).alias("message"))
            .orderBy("conv_id", ~F.array_contains("faults", "no call"), F.asc_nulls_last("depth"), "turn", "call_id"))
