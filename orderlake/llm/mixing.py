"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words.

The mix is as large as all documents together. Its blocks are first given to
sources: each block goes to the source with the highest quotient target /
(2 * blocks so far + 1). Each source's quota is then given to its shards in
the same way, by their sizes. A shard lines its documents up in a seeded order
and takes its quota of blocks from the front, starting anew when it reaches
the end. Shards hold few documents, whatever their source holds, so a source
with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.quality import SPACE, WORD
from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Words of a block; a source misses its target by half a block at most, but for rounding at its shards.
BLOCK_WORDS = 64
#: Least documents of a shard; beyond its square, shards and their documents grow alike with the source.
SHARD_DOCUMENTS = 256


def apportion(parties: DataFrame, group: Sequence[str], key: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: each group's ``seats`` handed out by highest quotients votes / (2k - 1).

    ``seats`` is the same in all rows of a group. Quotas differ from the exact
    share by a bounded number of seats, so only the quotients around it are
    listed and ranked: about eight per party. Ties go to the smaller key.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) / F.sum(votes).over(whole)
    spread = F.ceil(1.5 * F.count(F.lit(1)).over(whole) * F.col("__share")) + 2
    ranked = (
        parties.withColumn("__share", F.when(F.sum(votes).over(whole) > 0, share).otherwise(F.lit(0.0)))
        .withColumn("__spread", spread)
        .withColumn("__sure", F.greatest(F.floor(F.col("__share") * F.col(seats)) - F.col("__spread"), F.lit(0)))
        .withColumn("__open", F.col(seats) - F.sum("__sure").over(whole))
        .withColumn("__seat", F.explode(F.expr("sequence(__sure + 1, __sure + 2 * __spread + 1)")))
        .withColumn("__rank", F.row_number().over(whole.orderBy(F.desc(F.col(votes) / (2 * F.col("__seat") - 1)), key, "__seat")))
    )
    won = F.count_if((F.col("__rank") <= F.col("__open")) & (F.col(votes) > 0))
    columns = [c for c in parties.columns if c not in (*group, key)]
    return ranked.groupBy(*group, key).agg(*[F.first(c).alias(c) for c in columns], (F.first("__sure") + won).alias("quota"))


def _targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Per source: its number in code point order, and its target, capped at ``max_repeats`` times its size.

    Targets are weight * level up to the cap. Sources are capped in order of
    cap per weight, and the level is the greatest that the uncapped ones agree
    on, which is where resharing the excess ends.
    """
    everything = Window.partitionBy(F.lit(0))
    numbered = sizes.withColumn("source_no", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, rest = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levelled = numbered.withColumns({"weight": weight, "cap": max_repeats * F.col("source_size")}).withColumn("level", level)
    agreed = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least(F.col("cap").cast("double"), agreed * F.col("weight"))).drop("weight", "cap", "level")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    Reads doc_id, text and source. ``size`` counts words (0 for NULL), sources
    in code point order, NULL last, weigh ``weights`` in turn. ``taken`` counts
    the words of the document that the mix takes, repeats included, at most
    ``max_repeats`` times its size; the last document that a shard takes may
    be cut. The same rows give the same result in any order.
    """
    work = Workspace(docs.sparkSession, "mixing")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = work.keep(
        docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD + "+")).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")),
        "sizes",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    shards = F.ceil(F.col("documents") / F.greatest(F.lit(float(SHARD_DOCUMENTS)), F.sqrt("documents")))
    targets = _targets(sizes, weights, max_repeats).withColumns({"blocks": blocks, "all": F.lit(0)})
    sources = work.keep(apportion(targets, ["all"], "source_no", "target", "blocks").withColumn("shards", shards).drop("all", "blocks", "documents"), "sources")

    placed = work.keep(
        sized.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("shard", F.pmod("place", "shards"))
        .select("doc_id", "size", "source_size", "target", "source_no", "shard", "place"),
        "placed",
    )
    shard_sizes = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("shard_size")).join(sources.select("source_no", F.col("quota").alias("source_quota")), "source_no")
    quotas = apportion(shard_sizes, ["source_no"], "shard", "shard_size", "source_quota").select("source_no", "shard", "shard_size", "quota")

    line = Window.partitionBy("source_no", "shard").orderBy(F.xxhash64("place"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.least(F.col("quota") * block_words, max_repeats * F.col("shard_size"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(F.lit(0))
    rest = F.col("words") - F.col("rounds") * F.col("shard_size") - F.coalesce(F.sum("size").over(line), F.lit(0))
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    mixed = placed.join(quotas, ["source_no", "shard"]).withColumn("words", words).withColumn("rounds", rounds)
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_words(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed documents: each row of ``docs`` once per whole time that ``mix`` takes it, then the words it takes besides.

    Columns stay as they are; ``n_chars``, if there, follows a cut text. A
    document without words, or without doc_id, appears once.
    """
    amounts = mix.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("size").alias("__size"), F.max("taken").alias("__taken"))
    joined = docs.join(amounts, "doc_id", "left").withColumns({"__size": F.coalesce("__size", F.lit(0)), "__taken": F.coalesce("__taken", F.lit(0))})
    whole, more = F.floor(F.col("__taken") / F.col("__size")), F.col("__taken") % F.col("__size")
    parts = F.when(F.col("__size") == 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.concat(F.array_repeat(F.lit(0).cast("long"), whole.cast("int")), F.when(more > 0, F.array(more)).otherwise(F.array().cast("array<bigint>")))
    )
    # Cut where a word ends, so the words taken keep the white space between them.
    front = F.array_join(F.slice(F.split("text", f"(?<={WORD})(?={SPACE})"), 1, F.col("__words").cast("int")), "")
    cut = F.when(F.col("__words") > 0, front).otherwise(F.col("text"))
    mixed = joined.withColumn("__words", F.explode(parts)).withColumn("text", cut)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.when(F.col("__words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return mixed.select(docs.columns)


def mixing_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole documents table mixed to source weights of 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(table_path(root, "documents")))
