"""Language identification by prediction with partial matching over bytes.

For each language a context tree of up to three preceding bytes counts which
byte follows. A byte that a context has not seen escapes to the next shorter
one, at a price set by how many different bytes the context has seen; the
bytes it has seen are left out there, so each context's probabilities sum to
one. Counts are frozen after training, so every (context, byte) has one fixed
code length per language. These are tabulated once, and a text's exact code
length under each language is a sum of table entries. The shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.shingles import text_bytes
from orderlake.sources.raw import table_path

#: Labelled texts per language that the trees are trained on, about.
TRAINING_TEXTS = 600
#: Texts start after this context.
LEAD = "   "


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``bits[context row * symbols + symbol]`` has one per language."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes unseen in training share symbol 0
    row: np.ndarray  # three symbols -> context row
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text (which must begin with ``LEAD``) under each language."""
        raw, starts = text_bytes(texts)
        n, s = int(self.symbol.max()) + 1, self.symbol[raw]
        if len(s) < 4:
            return np.zeros((len(texts), len(self.languages)))
        context = (s[:-3] * n + s[1:-2]) * n + s[2:-1]
        cost = self.bits[self.row[context] * n + s[3:]].astype(np.float64)
        cost = np.concatenate([cost, np.zeros((3, cost.shape[1]))])  # the lead's own bytes cost nothing
        for k in range(3):
            cost[starts[1:-1] - 1 - k] = 0
        return np.add.reduceat(cost, starts[:-1], axis=0)


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of four bytes in a row, per language."""
    for batch in batches:
        languages = batch.column(1).to_pylist()
        for language in sorted(set(languages)):
            raw, starts = text_bytes(batch.column(0).filter(pa.array([x == language for x in languages])))
            b = raw.astype(np.int64)
            codes = ((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]) if len(b) > 3 else b[:0]
            inside = np.ones(len(codes), dtype=bool)
            for k in range(1, 4):
                inside[starts[1:-1] - k] = False  # windows that reach into the next text
            values, counts = np.unique(codes[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(values), pa.string()), pa.array(values), pa.array(counts)], names=["lang", "gram", "n"])


def _follow(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of the next symbol after contexts with ``counts`` (rows), given those of the next shorter context."""
    seen = counts > 0
    total, kinds = counts.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
    rest = np.where(seen, 0, shorter)
    left = rest.sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
    own = np.where(seen, counts / np.maximum(total, 1) * (1 - escape), escape * rest / np.where(left > 0, left, 1))
    return np.where(total > 0, own, shorter)


def _last_hash(share: float) -> int:
    """The greatest of the signed 64-bit hashes that make up the lowest ``share`` of all."""
    return -(1 << 63) + max(1, int(share * 2**64)) - 1


def train(labelled: DataFrame, training_texts: int = TRAINING_TEXTS, seed: int = 5) -> LanguageModel:
    """Context trees from the columns doc_id, text and lang; rows without text or lang are left out.

    About ``training_texts`` whole texts per language are chosen by a seeded
    hash of doc_id and text. Only byte counts reach the Spark driver; their
    number is bounded by the texts chosen. Without any labelled text the model
    knows no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        none = np.zeros(0)
        return LanguageModel([], none, none, none)
    chosen = F.lit(False)
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    for language, n in sizes.items():
        chosen = chosen | ((F.col("lang") == language) & (place <= _last_hash(min(1.0, training_texts / n))))
    texts = labelled.where(chosen).select(F.concat(F.lit(LEAD), "text").alias("text"), "lang")
    grams = texts.mapInArrow(_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()

    languages = sorted(grams["lang"].unique())
    code, count = grams["gram"].to_numpy(), grams["n"].to_numpy().astype(np.float64)
    of = np.searchsorted(languages, grams["lang"].to_numpy().astype(str))
    seen = np.unique(np.concatenate([code >> shift & 255 for shift in (24, 16, 8, 0)]))
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    a, b, c, d = (symbol[code >> shift & 255] for shift in (24, 16, 8, 0))
    longest = (a * n + b) * n + c
    contexts, at = np.unique(longest, return_inverse=True)
    row = np.arange(n**3) % n**2  # a context never seen counts as its two last symbols
    row[contexts] = n**2 + np.arange(len(contexts))
    bits = np.empty(((n**2 + len(contexts)) * n, len(languages)), dtype=np.float32)
    for k in range(len(languages)):
        mine = of == k

        def counted(context: np.ndarray, rows: int, mine: np.ndarray = mine) -> np.ndarray:
            return np.bincount(context[mine] * n + d[mine], weights=count[mine], minlength=rows * n).reshape(rows, n)

        none = _follow(counted(np.zeros_like(d), 1), np.full((1, n), 1 / n))
        one = _follow(counted(c, n), np.broadcast_to(none, (n, n)))
        two = _follow(counted(b * n + c, n * n), np.tile(one, (n, 1)))
        three = _follow(counted(at, len(contexts)), two[contexts % n**2])
        bits[:, k] = -np.log2(np.concatenate([two, three])).ravel()
    return LanguageModel(languages, symbol, row, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    The whole text counts. ``score`` is the share of the likeliest language
    when all are equally likely beforehand. Texts that are NULL or have no
    letter give ``und`` and 0, and so do all texts if the model knows no language.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                lengths = model.code_lengths(part.column(1))
                best = lengths.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(lengths.min(axis=1)[:, None] - lengths, -1000)).sum(axis=1)
                known = part.column(2).to_pylist()
                names = [model.languages[i] if k else "und" for i, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))], names=["doc_id", "lang_pred", "score"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(LEAD), text).alias("text"), text.rlike(r"\p{L}").alias("known")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def language_query(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the three quarters of them that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
