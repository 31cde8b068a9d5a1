"""Exact duplicates by Grace hashing: partition by content hash, then compare whole contents in bounded tables.

1. Every task folds its own rows: a text seen before in the task only points
   to the earlier copy, so a text with very many copies sends one content per
   task onward and no task receives them all.
2. The remaining contents are dealt by hash into buckets sized to fit a table
   in memory. A bucket's table (a dict, which is open-addressing and compares
   complete keys) finds equal contents. Once a table is full it takes no new
   contents: rows that match none of its entries are written out and dealt
   again by another hash, until nothing is left. All copies of a text are
   treated alike, as a content either entered the table at its first sight or
   never does.

Both steps write Parquet under the shared folder, so retried tasks cannot mix
two versions of the numbering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Bytes of content that one bucket's table holds in memory.
TABLE_BYTES = 128 << 20

_FOLDED = pa.schema([("doc_id", pa.int64()), ("row_id", pa.int64()), ("first_id", pa.int64()), ("text_sha256", pa.string()), ("n_bytes", pa.int64()), ("content", pa.binary())])
_FOLDED_DDL = "doc_id long, row_id long, first_id long, text_sha256 string, n_bytes long, content binary"
_RESOLVED = pa.schema([("first_id", pa.int64()), ("leader_id", pa.int64()), ("n_bytes", pa.int64()), ("content", pa.binary())])
_RESOLVED_DDL = "first_id long, leader_id long, n_bytes long, content binary"


def _fold(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 40
    table: dict[bytes, tuple[int, str]] = {}
    held = 0
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
            content = (text or b"").lower()  # bytes.lower changes A-Z only
            found = table.get(content)
            if found is None:
                if held > table_bytes:  # copies further apart meet in their bucket
                    table.clear()
                    held = 0
                digest = hashlib.sha256(content).hexdigest()
                table[content] = next_id, digest
                held += len(content) + 100
                rows.append((doc_id, next_id, next_id, digest, len(content), content))
            else:
                rows.append((doc_id, next_id, *found, 0, None))
            next_id += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FOLDED, strict=True)], schema=_FOLDED)


def _resolve(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    table: dict[bytes, int] = {}
    held = 0
    for batch in batches:
        rows = []
        for first_id, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            leader = table.get(content)
            if leader is None and held <= table_bytes:
                leader = table[content] = first_id
                held += len(content) + 100
            rows.append((first_id, leader, 0, None) if leader is not None else (first_id, None, len(content), content))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RESOLVED, strict=True)], schema=_RESOLVED)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. Of equal texts the row with the largest doc_id stays (a NULL id is
    the smallest; of rows that repeat an id exactly one stays). Other columns
    are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "exact-duplicates")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    folded = work.keep(source.mapInArrow(lambda b: _fold(b, table_bytes), _FOLDED_DDL), "folded")

    left, leaders, level = folded.where("content IS NOT NULL").select("first_id", "content", "n_bytes"), None, 0
    size = left.agg(F.sum("n_bytes")).first()[0]
    while size is not None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-2 * size // table_bytes))
        dealt = left.select("first_id", "content").repartition(buckets, F.xxhash64(F.lit(level), "content"))
        stored = work.keep(dealt.mapInArrow(lambda b: _resolve(b, table_bytes), _RESOLVED_DDL), f"level-{level}")
        found = stored.where("leader_id IS NOT NULL").select("first_id", "leader_id")
        leaders = found if leaders is None else leaders.union(found)
        left = stored.where("leader_id IS NULL").select("first_id", "content", "n_bytes")
        size, level = left.agg(F.sum("n_bytes")).first()[0], level + 1
    if leaders is None:
        leaders = spark.createDataFrame([], "first_id long, leader_id long")

    last = F.max(F.struct("doc_id", "row_id"))
    per_task = folded.groupBy("first_id").agg(F.count(F.lit(1)).alias("n"), last.alias("last"))
    members = per_task.join(leaders, "first_id")
    groups = members.groupBy("leader_id").agg(F.sum("n").alias("group_size"), F.max("last").alias("keep"))
    choice = work.keep(leaders.join(groups, "leader_id").select("first_id", "group_size", "keep"), "groups")
    return folded.select("doc_id", "row_id", "first_id", "text_sha256").join(choice, "first_id").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the whole documents table."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")))
