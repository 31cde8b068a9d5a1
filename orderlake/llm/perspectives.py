"""Chat formatting from every participant's side.

A conversation is rendered once per participant: that speaker's turns become
the assistant's, with a loss mask over them, and everybody else appears as a
named user. System turns belong to nobody and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.raw import table_path

#: Turns rendered together; a longer conversation is rendered in parts, so none has to fit a single row.
PART_TURNS = 256
#: Turns before a part that it opens with, so that its first replies follow what they answer.
LEAD_TURNS = 8


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, lead_turns: int = LEAD_TURNS) -> DataFrame:
    """One row per conversation part and participant: conv_id, part, speaker, n_turns, text, mask.

    Reads conv_id, turn, role and text. Each turn is rendered as
    ``<|assistant|>``, ``<|user name=...|>`` or ``<|system|>``, a line break,
    its text and ``<|end|>`` with a line break. ``mask`` lists the spans
    (start, end) of the rendered text, in code points, that the speaker said,
    end marks included: the part to train on. Parts hold the turns numbered
    from part * ``part_turns`` on, and ``n_turns`` counts these. Every part is
    rendered for all participants of the conversation. A later part opens with
    the conversation's earlier system turns and the last ``lead_turns`` turns
    before it, which are outside the mask.

    A turn repeated exactly counts once; different turns of one number follow
    by role and text. NULL text is empty, a NULL role speaks as ``unknown``. A
    row without turn number makes a part of its own (part NULL) that opens with
    no other turns. One without conv_id is a conversation of its own. Where a
    text or role has ``<|`` or ``|>`` itself, a blank is put between the two
    characters, so that nothing said can pass for a mark.
    """
    role = _plain(F.coalesce("role", F.lit("unknown")))
    row_hash = F.xxhash64("turn", "role", "text")
    told = turns.select(
        F.struct("conv_id", F.when(F.col("conv_id").isNull(), row_hash).alias("lost")).alias("talk"),
        F.struct(F.floor(F.col("turn") / part_turns).alias("part"), F.when(F.col("turn").isNull(), row_hash).alias("alone")).alias("place"),
        F.struct("turn", role.alias("role"), _plain(F.coalesce("text", F.lit(""))).alias("text")).alias("told"),
    )
    parts = told.groupBy("talk", "place").agg(F.sort_array(F.collect_set("told")).alias("turns"))
    speakers = told.select("talk", F.col("told.role").alias("speaker")).where("speaker != 'system'").distinct()
    sides = parts.join(_openings(parts, lead_turns), ["talk", "place"], "left").join(speakers, "talk")

    own = lambda t: t["role"] == F.col("speaker")
    head = lambda t: F.when(own(t), "<|assistant|>\n").when(t["role"] == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user name="), t["role"], F.lit("|>\n")))
    # An opening ends before its part's first turn.
    trained = lambda t: own(t) & (F.col("turns")[0]["turn"].isNull() | (t["turn"] >= F.col("turns")[0]["turn"]))
    rendered = F.concat(F.coalesce("opening", F.slice("turns", 1, 0)), "turns")
    said = F.transform(rendered, lambda t: F.struct(trained(t).alias("own"), head(t).alias("head"), F.concat(t["text"], F.lit("<|end|>\n")).alias("body")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(state, t):
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return sides.withColumn("said", said).select(
        "talk.conv_id",
        "place.part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("said", empty, extend, lambda state: state["mask"]).alias("mask"),
    )


def _openings(parts: DataFrame, lead_turns: int) -> DataFrame:
    """Per numbered part (talk, place): ``opening``, the turns from earlier parts that it opens with, in order.

    Only the last turns and the system turns of each part are brought together.
    """
    before = Window.partitionBy("talk").orderBy("place.part")
    last = lambda turns: F.reverse(F.slice(F.reverse(turns), 1, lead_turns))
    ends = parts.where("place.part IS NOT NULL").select(
        "talk", "place", last(F.col("turns")).alias("last"), F.filter("turns", lambda t: t["role"] == "system").alias("system")
    )
    # The last turns before a part lie within as many parts before it.
    near = last(F.flatten(F.collect_list("last").over(before.rowsBetween(-max(lead_turns, 1), -1))))
    system = F.flatten(F.collect_list("system").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    return ends.select("talk", "place", F.sort_array(F.array_union(system, near)).alias("opening"))


def perspectives_query(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from every participant's side."""
    return rotate_perspectives(spark.read.parquet(table_path(root, "conversations")))
