"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its result is written as
Parquet under the session's shared folder and read back as the next stage's
documents, so a failed run loses one stage at most. All stages but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.exact_dedup import exact_duplicates
from orderlake.llm.mixing import mix_sources, take_words
from orderlake.llm.near_dedup import near_duplicates
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality import judge
from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own per row, as rows may repeat a doc_id or have none.

    A row is known by its file and its place there, so texts are not stored
    again. Rows that come from elsewhere are stored first.
    """
    place = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:  # not read from files
        placed = Workspace(docs.sparkSession, name).keep(docs, "documents").select("*", *place)
    files = sorted(r["__file"] for r in placed.select("__file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "__number long, __file string")
    row = (F.shiftleft("__number", 40) + F.col("__place")).alias("__row")
    return placed.join(F.broadcast(numbers), "__file").select(*docs.columns, row)


def _one_per_group(numbered: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """``numbered`` with one row of each group (__row, group): the last by ``order``, NULL being the first. Rows in no group stay."""
    last = F.max(F.struct(order.alias("order"), "__row"))["__row"]
    kept = groups.join(numbered.select("__row", "doc_id"), "__row").groupBy("group").agg(last.alias("__row"))
    dropped = groups.join(kept, "__row", "left_anti").select("__row")
    return numbered.join(dropped, "__row", "left_anti").drop("__row")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that every quality rule lets pass."""
    return judge(docs).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, that with the largest doc_id."""
    numbered = _numbered(docs, "exact-dedup")
    copies = exact_duplicates(numbered, doc_id="__row").where("group_size > 1")
    return _one_per_group(numbered, copies.select(F.col("doc_id").alias("__row"), F.col("keep_id").alias("group")), F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group linked by five-word shingles at a similarity of 0.8 or more, that with the smallest doc_id."""
    numbered = _numbered(docs, "near-dedup")
    linked = near_duplicates(numbered, doc_id="__row", width=5, percent=80)
    # The complement reverses the order of ids and leaves NULL first.
    return _one_per_group(numbered, linked.select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group")), F.bitwise_not("doc_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that sources reach their target weights."""
    # Different texts may share a doc_id or have none, so the mix knows them by id and text.
    keyed = docs.withColumns({"__id": F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})
    return take_words(keyed, mix_sources(keyed)).withColumn("doc_id", F.col("__id")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
