"""Chat formatting from every participant's point of view, in DataFrame functions only.

For each participant of a conversation the dialogue is rendered once with that
speaker as the assistant and everybody else as a named user. Only what the
assistant says (with the mark that ends the turn) is to be learned; those parts
are listed as character ranges.

A conversation is rendered in parts of ``TURNS_PER_PART`` turns, counted in their
order and not taken from the turn numbers, which may be missing or repeat. So one
of any length never meets in one row or task; most have a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

TURNS_PER_PART = 64
#: Characters of a text that decide, after speaker and turn, to which range of the sorted turns it goes.
LEADING = 200
#: Speakers who set the scene and take no perspective of their own.
NARRATORS = ["system"]
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _speaker(col: str) -> Column:
    return F.coalesce(F.nullif(F.trim(F.regexp_replace(col, r"[\r\n]+", " ")), F.lit("")), F.lit("unknown"))


def _in_parts(rows: DataFrame) -> DataFrame:
    """Add ``part``: the place of each row in its conversation, by turn, speaker and text, divided by ``TURNS_PER_PART``.

    Rows are numbered within sorted ranges, and each range starts from the count of those before it.
    """
    ranged = materialize(rows.repartitionByRange("conv_id", "turn", "speaker", F.substring("text", 1, LEADING))
                         .withColumn("range", F.spark_partition_id()), "conversation-ranges")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # only what begins in an earlier range has rows before it, so this table has at most one row for each range
    before = (ranged.groupBy("conv_id", "range").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
              .where("before is not null").select(F.col("conv_id").alias("_conv"), F.col("range").alias("_range"), "before"))
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy("turn", "speaker", "text")) - 1
    return (ranged.withColumn("place", place)
            .join(F.broadcast(before), F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range")), "left")
            .withColumn("part", F.floor((F.col("place") + F.coalesce("before", F.lit(0))) / TURNS_PER_PART).cast("long"))
            .select("conv_id", "part", "turn", "speaker", "text"))


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, perspective, part, turns, rendered, learned`` with ``learned`` as an array of ``start, end``.

    Rows repeated in all four columns count once; other rows with one turn number all stay, ordered by speaker and
    text. A null text is empty, a null or blank speaker is ``unknown``, a null turn number comes first, and rows with
    a null conversation id form one conversation. A conversation of narrators alone has no perspective and no row.
    """
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), _speaker(speaker).alias("speaker"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    parts = materialize(_in_parts(rows).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("said")),
                        "conversation-parts")
    who = materialize(parts.select("conv_id", F.explode(F.array_distinct(F.col("said.speaker"))).alias("perspective")).distinct()
                      .where(~F.col("perspective").isin(NARRATORS)).withColumnRenamed("conv_id", "_conv"), "participants")
    seen = parts.join(who, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def header(s: Column) -> Column:
        role = (F.when(s["speaker"] == F.col("perspective"), F.lit("assistant")).when(s["speaker"].isin(NARRATORS), s["speaker"])
                .otherwise(F.concat(F.lit("user name="), s["speaker"])))
        return F.concat(F.lit(OPEN), role, F.lit("\n"))

    def turn_of(s: Column) -> Column:
        return F.struct(header(s).alias("head"), F.concat(s["text"], F.lit(CLOSE)).alias("body"), (s["speaker"] == F.col("perspective")).alias("own"))

    seen = seen.withColumn("shown", F.transform("said", turn_of))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("found"))

    def step(acc: Column, s: Column) -> Column:
        start = acc["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(s["own"], F.concat(acc["found"], span)).otherwise(acc["found"]).alias("found"))

    return seen.select("conv_id", "perspective", "part", F.size("said").alias("turns"),
                       F.array_join(F.transform("shown", lambda s: F.concat(s["head"], s["body"], F.lit("\n"))), "").alias("rendered"),
                       F.aggregate("shown", begin, step, lambda acc: acc["found"]).alias("learned"))
