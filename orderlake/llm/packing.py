"""Packing token sequences: best fit, then a swap-based local search over the underfull ones.

Texts longer than a sequence are cut into full pieces, which fill a sequence
each. All other pieces are dealt into groups of bounded size. A group is
packed by best fit, longest piece first. The search then works on its
underfull sequences: it moves pieces between them or exchanges one for one or
two for one, taking only steps that raise the sum of squared fills, until
sequences fall empty. Pieces of sequences that still have
room go on to a next level with fewer groups, so room left over in one group
is filled from others.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tokens import token_bytes
from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Tokens of a sequence.
CAPACITY = 4096
#: Pieces that one task packs at a time.
GROUP_PIECES = 4096
#: Underfull sequences the local search works on at a time.
SEARCHED = 48
#: Rounds in a row without an emptied sequence after which the search ends.
IDLE_ROUNDS = 3
#: Id put after a text's last token.
END_ID = 1

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece of each text: doc_id, piece, start, length, ids_crc32. A text's tokens end with ``END_ID``; NULL is empty."""
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [
                    (doc, k, k * capacity, len(cut) // 4, zlib.crc32(cut))
                    for doc, ids in zip(part.column(0).to_pylist(), token_bytes(tokenizer, part.column(1).to_pylist()), strict=True)
                    for k, cut in enumerate((ids + end)[i : i + 4 * capacity] for i in range(0, len(ids) + 4, 4 * capacity))
                ]
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(pieces, _PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the pieces in each bin: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        left = room - size
        if not with_room[left]:
            rooms |= 1 << left
        with_room[left].append(b)
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """``bins`` after the local search, which ends when no step is left or no bin can fall empty any more."""
    fill = lambda b: sum(lengths[i] for i in b)
    while capacity * len(bins) - sum(map(fill, bins)) >= capacity:
        bins = sorted(bins, key=fill)
        if not any(_step(donor, [b for b in bins if b is not donor], lengths, capacity) for donor in bins):
            break
        bins = [b for b in bins if b]
    return bins


def search(bins: list[list[int]], lengths: list[int], capacity: int, window: int = SEARCHED) -> list[list[int]]:
    """``bins`` improved window after window, dealt anew each round, until rounds in a row empty none or no bin can fall empty."""
    deal = random.Random(len(lengths))
    fill = lambda b: sum(lengths[i] for i in b)
    full, bins = [b for b in bins if fill(b) == capacity], sorted((b for b in bins if fill(b) < capacity), key=fill)
    idle = turn = 0
    while idle < IDLE_ROUNDS and capacity * len(bins) - sum(map(fill, bins)) >= capacity:
        before = len(bins)
        bins = [b for at in range(0, before, window) for b in improve(bins[at : at + window], lengths, capacity) if b]
        idle, turn = 0 if len(bins) < before else idle + 1, turn + 1
        # Every other round brings the emptiest together, where room is most likely to add up to a sequence.
        if turn % 2:
            deal.shuffle(bins)
        else:
            bins.sort(key=fill)
    return bins + full


def _step(donor: list[int], others: list[list[int]], lengths: list[int], capacity: int) -> bool:
    """Make the step out of ``donor`` that moves the most tokens and raises the sum of squared fills; False if there is none."""
    best: tuple[int, list[int], list[int], list[int]] | None = None
    total = sum(lengths[i] for i in donor)
    giving = [([i], lengths[i]) for i in donor]
    giving += [([i, j], lengths[i] + lengths[j]) for a, i in enumerate(donor[:12]) for j in donor[a + 1 : 12]]
    for other in others:
        fill = sum(lengths[i] for i in other)
        room = capacity - fill
        if not room:
            continue
        # What the other bin gives back: nothing (a move), one piece, or two pieces for one.
        back = [(0, [])] + [(lengths[i], [i]) for i in other]
        pairs = back + [(lengths[i] + lengths[j], [i, j]) for a, i in enumerate(other[:12]) for j in other[a + 1 : 12]]
        back.sort(key=lambda x: x[0])
        pairs.sort(key=lambda x: x[0])
        for out, size in giving:
            choices = pairs if len(out) == 1 else back
            # the smallest return that makes room for what comes in
            at = bisect_right(choices, size - room - 1, key=lambda x: x[0])
            if at == len(choices):
                continue
            gain = size - choices[at][0]
            if gain > 0 and fill + gain > total and (best is None or gain > best[0]):
                best = gain, other, out, choices[at][1]
    if best is None:
        return False
    _, other, out, returned = best
    for i in out:
        donor.remove(i)
        other.append(i)
    for i in returned:
        other.remove(i)
        donor.append(i)
    return True


def _pack_group(key: tuple, table: pa.Table, capacity: int, last: bool) -> pa.Table:
    """The group's pieces with bin and offset; ``settled`` is false for bins whose room a next level may fill."""
    lengths = table.column("length").to_pylist()
    bins = search(best_fit(lengths, capacity), lengths, capacity)
    order, number, offset, settled = [], [], [], []
    for n, members in enumerate(bins):
        at, full = 0, last or capacity - sum(lengths[i] for i in members) <= capacity // 256
        for i in members:
            order.append(i)
            number.append((key[0].as_py() << 24) + n)
            offset.append(at)
            settled.append(full)
            at += lengths[i]
    packed = table.select(["doc_id", "piece", "start", "length", "ids_crc32", "row"]).take(pa.array(order, pa.int64()))
    for name, values, kind in (("sequence_id", number, pa.int64()), ("offset", offset, pa.int64()), ("settled", settled, pa.bool_())):
        packed = packed.append_column(name, pa.array(values, kind))
    return packed


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (as ``token_pieces`` returns them) with sequence_id and offset: gapless from 0 within each sequence.

    Every row is placed, rows that repeat a doc_id or have none included. An
    empty table gives no sequences.
    """
    work = Workspace(pieces.sparkSession, "packing")
    # Groups are dealt by row, as copies without doc_id are alike in all else.
    stored = work.keep(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    whole = stored.where(F.col("length") >= capacity)
    # Full pieces take negative numbers, groups of each level their own range of positive ones.
    parts = [whole.drop("row").select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    left, first, last_rows, level = stored.where(F.col("length") < capacity), 0, None, 0
    rows = left.count()
    while rows:
        groups = -(-rows // group_pieces)
        # A level that settles little is the last one: its pieces hardly share sequences.
        last = groups == 1 or last_rows is not None and rows > 0.8 * last_rows
        group = F.pmod(F.xxhash64("row", F.lit(level)), F.lit(groups)) + F.lit(first)
        packed = work.keep(
            left.withColumn("group", group).groupBy("group").applyInArrow(
                lambda key, table: _pack_group(key, table, capacity, last), f"{_PIECES}, row long, sequence_id long, offset long, settled boolean"
            ),
            f"level-{level}",
        )
        parts.append(packed.where("settled").drop("settled", "row"))
        left = packed.where("NOT settled").drop("settled", "sequence_id", "offset")
        first, last_rows, level = first + groups, rows, level + 1
        rows = left.count()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def packing_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole documents table packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` packed with the tokenizer file ``tokenizer``, by default word_bpe_49k.json in $TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path))
