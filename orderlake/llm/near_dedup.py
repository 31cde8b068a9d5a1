"""Near duplicates by an inverted join over MinHash signature coordinates, confirmed on full shingle sets.

1. Every text becomes its set of word shingles and a signature of
   ``COORDINATES`` minimum hashes. Texts with equal sets are folded into one.
2. Each set is posted under each of its coordinate-value pairs, and the
   postings are counted. Two sets above the similarity agree in at least
   ``matches`` coordinates, so a set with fewer shared coordinates is done.
3. Prefix and skip merging: two sets that share at least m of their shared
   coordinates also share one of the (count - m + 1) rarest, so only those
   are merged and the long lists of common values are skipped.
4. Every posting list is led by one of its sets. Where a leader has many sets,
   each is first compared with the leader alone. Those that are linked to it
   need no comparison among themselves, so the work on a large family of
   copies grows with its size. The others are posted again, under the shingles
   that set them apart from the leader: texts that only share a template never
   meet, and no link is lost (:func:`_near_leader`). Sets that meet are compared
   exactly, in blocks, by matrix products of their shingles. A block pair
   returns one link per set at most, a spanning forest of its links, never the
   pairs themselves.
5. Connected components of these links are the groups of near duplicates.

A pair exactly at the similarity misses step 2 with a chance below 1e-5; above
it the chance falls off steeply. Links never rest on signatures.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.shingles import mix, shingle_sets
from orderlake.llm.workspace import Workspace
from orderlake.operators.components import component_labels
from orderlake.sources.raw import table_path

#: Minimum hashes of a signature.
COORDINATES = 64
#: Sets in a block of the exact comparison; a task holds two blocks at a time.
BLOCK = 192
#: Bits of the filter that spares texts without candidates from being moved.
FILTER_BITS = 1 << 24

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def required_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Most coordinates m such that a pair at the similarity agrees in fewer than m with a chance below 1e-5."""
    p, below = percent / 100, 0.0
    for m in range(coordinates + 1):
        below += math.comb(coordinates, m) * p**m * (1 - p) ** (coordinates - m)
        if below > 1e-5:
            return max(1, m)
    return coordinates


def _sign(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            piece = batch.slice(part, 500)
            values, starts = shingle_sets(piece.column(1), width)
            sizes = np.diff(starts)
            some = sizes > 0
            signature = np.empty((int(some.sum()), COORDINATES), dtype=np.uint64)
            if some.any():
                at = starts[:-1][some]
                for k, factor in enumerate(_FACTORS):
                    # mixing with the coordinate's number keeps its values apart from other coordinates'
                    signature[:, k] = mix(np.minimum.reduceat(values * factor, at) + np.uint64(k))
            keys = [
                hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(starts[:-1], starts[1:], strict=True)
            ]
            ends = np.concatenate([[0], np.cumsum(some) * COORDINATES]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(signature.view(np.int64).ravel()))],
                names=["doc_id", "n_shingles", "set_key", "coordinates"],
            )


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 500):
            piece = batch.slice(part, 500)
            values, starts = shingle_sets(piece.column(1), width)
            sets = [values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sets, pa.binary())], names=["set_id", "shingles"])


def _linked(sets: list[np.ndarray], percent: int, step: int = 1 << 15) -> np.ndarray:
    """Which sets reach the similarity: exact intersection sizes from products of 0/1 matrices, a slice of shingles at a time."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        has = np.zeros((len(sets), min(step, int(column[-1]) + 1 - start)), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _forest(table: pa.Table, percent: int) -> pa.Table:
    """Per set of a block pair that is linked with others: the smallest set it reaches within the pair."""
    ids = table.column("set_id").to_numpy()
    order = np.argsort(ids)
    ids = ids[order]
    shingles = table.column("shingles").to_pylist()
    near = _linked([np.frombuffer(shingles[i], dtype=np.uint64) for i in order], percent)
    label = np.arange(len(ids))
    while True:
        smallest = np.where(near, label[None, :], len(ids)).min(axis=1)
        smallest = smallest[smallest]
        if (smallest == label).all():
            break
        label = smallest
    linked = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[label[linked]], pa.int64())})


def _near_leader(leader: int, table: pa.Table, percent: int) -> pa.Table:
    """Which of the table's sets reach the similarity with the leader's, which is among them, and where to post the others.

    A set of n shingles shares at least the part t = ``percent`` / 100 of them
    with any set that it is linked to, and 2t / (1 + t) if the other is no
    smaller. So if all sets order their shingles alike, two linked sets have one
    in common among the first n - ceil(t n) + 1 of the larger and the first
    n - ceil(2t n / (1 + t)) + 1 of the smaller. Here the shingles that the
    leader lacks come first: ``own`` are those within the larger number,
    ``brief`` is the smaller number, and ``template`` tells whether the larger
    one reaches the leader's shingles, too.
    """
    ids = table.column("set_id").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
    led_by = sets[int(np.flatnonzero(ids == leader)[0])]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles = np.concatenate(sets)
    lacking = ~np.isin(shingles, led_by)
    apart = np.add.reduceat(lacking.astype(np.int64), starts)
    common = sizes - apart
    near = 100 * common >= percent * (sizes + len(led_by) - common)
    first = sizes + (-percent * sizes) // 100 + 1
    brief = sizes + (-2 * percent * sizes) // (100 + percent) + 1
    place = np.cumsum(lacking) - np.repeat(np.cumsum(apart) - apart, sizes)
    own = shingles[lacking & (place <= np.repeat(first, sizes))].view(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.minimum(apart, first))]).astype(np.int32)
    result = pa.table(
        {
            "leader": np.full(len(ids), leader),
            "set_id": ids,
            "near": near,
            "own": pa.ListArray.from_arrays(pa.array(ends), pa.array(own)),
            "template": apart < first,
            "brief": brief,
        }
    )
    return result.filter(pa.array(ids != leader))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    Words are runs of non-white-space, A-Z lower-cased; a text's set holds its
    distinct shingles of ``width`` words, or its whole sequence if it has fewer
    words. Texts are linked when 100 * intersection >= ``percent`` * union, and
    ``component_id`` is the smallest doc_id that links reach. Texts without
    words (NULL included) are linked with nothing. ``kept`` marks the document
    that names its component. A row without doc_id is never linked, has no
    component_id and is kept; rows that repeat a doc_id must repeat its text,
    and share its result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = work.keep(
        source.mapInArrow(lambda b: _sign(b, width), "doc_id long, n_shingles long, set_key binary, coordinates array<long>"), "signatures"
    )
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    folded = work.keep(named.groupBy("set_key").agg(F.min("doc_id").alias("set_id")), "sets")
    links = _links(work, source, named.join(folded.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi"), width, percent)
    labels = component_labels(links, "a", "b").withColumnsRenamed({"node": "set_id", "component_id": "root"})
    components = work.keep(
        folded.join(labels, "set_id", "left").select("set_key", F.coalesce("root", "set_id").alias("component_id")), "components"
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_key").join(components, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _links(work: Workspace, source: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same sets as all pairs at the similarity do."""
    matches = required_matches(percent)
    postings = signed.select(F.col("doc_id").alias("set_id"), F.explode("coordinates").alias("coordinate"))
    shared = _shared_coordinates(work, postings, matches, "shared")
    shared = _shared_coordinates(work, shared.select("set_id", F.explode("coordinates.coordinate").alias("coordinate")), matches, "shared-again")

    rarest = F.slice("coordinates", 1, F.size("coordinates") - matches + 1)
    merged = shared.select("set_id", F.explode(rarest).alias("c")).select("set_id", "c.coordinate")
    leader = F.min(F.struct(F.xxhash64("set_id").alias("h"), "set_id"))["set_id"]
    leaders = work.keep(merged.groupBy("coordinate").agg(leader.alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "leaders")
    led = work.keep(merged.join(leaders, "coordinate").select("leader", "set_id").distinct(), "led")

    wanted = led.select(F.col("set_id").alias("doc_id")).distinct()
    sets = work.keep(
        _likely(source, wanted).mapInArrow(lambda b: _sets(b, width), "set_id long, shingles binary"),
        "shingles",
    )
    blocks = led.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).checkpoint()
    stars = work.keep(_stars(led, blocks, sets, percent), "stars")
    small = led.join(blocks.where("blocks = 1"), "leader").select(F.col("leader").alias("list"), "set_id", F.lit(0).alias("i"), F.lit(0).alias("j"))
    meeting = small.union(_block_pairs(_lists(work, stars)))
    compared = meeting.join(sets, "set_id").groupBy("list", "i", "j").applyInArrow(lambda t: _forest(t, percent), "a long, b long")
    return work.keep(compared.union(stars.where("near").select("set_id", "leader")).distinct(), "links")


def _stars(led: DataFrame, blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per leader of several blocks and set it leads: the columns of :func:`_near_leader`. The leader's set is sent to each of its blocks."""
    large = blocks.where("blocks > 1")
    block = F.pmod(F.xxhash64("set_id", "leader"), F.col("blocks")).cast("int")
    members = led.where("set_id != leader").join(large, "leader").select("leader", "set_id", block.alias("block"))
    leaders = large.select("leader", F.col("leader").alias("set_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return members.union(leaders).join(sets, "set_id").groupBy("leader", "block").applyInArrow(
        lambda key, table: _near_leader(key[0].as_py(), table, percent), "leader long, set_id long, near boolean, own array<long>, template boolean, brief long"
    )


def _lists(work: Workspace, stars: DataFrame) -> DataFrame:
    """list, set_id, meets: sets that may be linked although no leader links them, posted under their own shingles.

    In each list, those that ``meets`` marks must be compared with all others.
    These are the sets outside the list's largest family, as leaders already
    link the sets of a family; or, if they are fewer, the sets with the list's
    shingle among their ``brief`` first ones, as one of two linked sets has it
    there. Of lists with the same sets one is enough.
    """
    families = component_labels(stars.where("near"), "set_id", "leader").withColumnsRenamed({"node": "set_id", "component_id": "family"})
    family = F.coalesce("family", "set_id")
    led = stars.select("leader", "set_id").join(families, "set_id", "left").select("leader", "set_id", family.alias("family"))
    led = work.keep(led, "families")
    mixed = led.groupBy("leader").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a != b").select("leader")
    template = F.when(F.col("template"), F.array(F.xxhash64("leader"))).otherwise(F.array().cast("array<long>"))
    placed = stars.join(led.join(mixed, "leader", "left_semi"), ["leader", "set_id"])
    placed = placed.select("leader", "set_id", "family", "brief", F.posexplode(F.concat("own", template)).alias("place", "list"))
    # Where a leader's lists would take more comparisons than one list of all its sets, that one list serves.
    posts = placed.groupBy("leader", "list").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") < F.col("brief")).alias("early"))
    apart = posts.groupBy("leader").agg(F.sum(F.when(F.col("n") > 1, F.col("early") * F.col("n").cast("double")).otherwise(0.0)).alias("apart"))
    whole = led.groupBy("leader").agg(F.count(F.lit(1)).alias("n")).join(apart, "leader").where("apart >= double(n) * n").select("leader")
    whole = work.keep(whole, "whole")
    together = led.join(whole, "leader", "left_semi").select(F.xxhash64("leader").alias("list"), "set_id", "family", F.lit(0).alias("place"), F.lit(1).alias("brief"))
    placed = placed.join(whole, "leader", "left_anti").select(together.columns).union(together)
    posted = placed.groupBy("list", "set_id", "family").agg(F.bool_or(F.col("place") < F.col("brief")).alias("early"))
    posted = work.keep(posted, "posted")

    marks = [F.bit_xor(F.xxhash64("set_id", "early", F.lit(k))).alias(f"mark{k}") for k in (0, 1)]
    parts = posted.groupBy("list", "family").agg(F.count(F.lit(1)).alias("n"), F.count_if("early").alias("early"), *marks)
    lists = parts.groupBy("list").agg(
        F.sum("n").alias("n"),
        F.sum("early").alias("early_ones"),
        F.max(F.struct("n", "family")).alias("largest"),
        *[F.bit_xor(f"mark{k}").alias(f"mark{k}") for k in (0, 1)],
    )
    outside = F.col("n") - F.col("largest.n")
    open_lists = lists.where((outside > 0) & (F.col("early_ones") > 0)).withColumn("by_place", F.col("early_ones") < outside)
    chosen = open_lists.groupBy("n", "mark0", "mark1").agg(F.min(F.struct("list", "largest.family", "by_place")).alias("l"))
    chosen = chosen.select("l.list", F.col("l.family").alias("largest"), "l.by_place")
    meets = F.when(F.col("by_place"), F.col("early")).otherwise(F.col("family") != F.col("largest"))
    return work.keep(posted.join(chosen, "list").select("list", "set_id", meets.alias("meets")), "lists")


def _block_pairs(lists: DataFrame) -> DataFrame:
    """list, set_id, i, j: sets dealt to block pairs so that each one that ``meets`` marks is with every other set of its list once.

    Blocks of marked sets come first; two blocks of other sets make no pair.
    """
    in_blocks = lambda which: F.ceil(F.count_if(which) / BLOCK).cast("int")
    sizes = lists.groupBy("list").agg(in_blocks(F.col("meets")).alias("marked"), in_blocks(~F.col("meets")).alias("rest"))
    place = lambda n: F.pmod(F.xxhash64("set_id", "list"), F.greatest(F.col(n), F.lit(1))).cast("int")
    own = F.when(F.col("meets"), place("marked")).otherwise(F.col("marked") + place("rest"))
    last = F.when(F.col("meets"), F.col("marked") + F.col("rest")).otherwise(F.col("marked")) - 1
    dealt = lists.join(sizes, "list").select("list", "set_id", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return dealt.select("list", "set_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _likely(source: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``source`` whose doc_id is in ``wanted``, and a few others, found without moving texts.

    The join that uses the rows leaves the others out.
    Ids are marked in a bitmap of ``FILTER_BITS`` bits, which is broadcast: a
    table of at most ``FILTER_BITS`` / 64 rows, however many ids there are.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, mask = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(__bit % 64 AS int))")
    bitmap = wanted.select(bit.alias("__bit"), word.alias("__word")).groupBy("__word").agg(F.bit_or(mask).alias("__mask"))
    marked = source.select("*", bit.alias("__bit"), word.alias("__word")).join(F.broadcast(bitmap), "__word")
    return marked.where(F.col("__mask").bitwiseAND(mask) != 0).select(source.columns)


def _shared_coordinates(work: Workspace, postings: DataFrame, matches: int, name: str) -> DataFrame:
    """Per set with at least ``matches`` coordinates that another set has too: these, the rarest first."""
    counts = work.keep(postings.groupBy("coordinate").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), f"{name}-counts")
    found = postings.join(counts, "coordinate").groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("uses", "coordinate"))).alias("coordinates"))
    return work.keep(found.where(F.size("coordinates") >= matches), name)


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates of the whole documents table, on shingles of three words at 85 percent."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), width=3, percent=85)
