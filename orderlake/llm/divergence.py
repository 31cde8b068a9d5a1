"""How much the sources of a language differ in the words they use, and by which words.

Every document becomes an exact sparse vector of term counts over its language's
vocabulary, the terms that enough documents of the language have. One
CountVectorizer serves many languages: a term begins with a character that stands
for its language. The vectors' sums per source give smoothed probabilities in whole
billionths, and two sources differ by the sum of the absolute differences over all
terms of the vocabulary. Sums stay sparse: a term that a source lacks has that
source's least probability.

Vocabularies are counted and stored by Spark. A CountVectorizer holds its own on the
driver and every executor, so a vocabulary of more than ``MODEL_TERMS`` terms is
split by hash among several, which go over the documents one after the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.shingles import text_bytes
from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Documents of a language that must have a term for it to count.
LEAST_DOCUMENTS = 30
#: Terms that one CountVectorizer holds, about, and languages that have a character of their own in it.
MODEL_TERMS, MODEL_LANGUAGES = 1_000_000, 100
#: Documents' vectors that a task sums at a time.
VECTORS = 1000
#: Terms and sources whose probabilities are compared at a time.
TERM_BLOCK, SOURCE_BLOCK = 1024, 128
#: Added to every count, and what probabilities are counted in.
SMOOTHING, UNIT = 5, 1_000_000_000

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True  # letters, once lower-cased, and all beyond ASCII


def term_lists(texts: pa.Array, marks: np.ndarray) -> pa.ListArray:
    """Each text's terms in order: runs of letters and characters beyond ASCII, A-Z lower-cased, after the text's mark.

    Texts must begin with a blank. A mark is one ASCII character; it takes the
    place of the character before each term, so the bytes are only moved up.
    """
    raw, starts = text_bytes(texts)
    inside = _IN_TERM[raw]
    before = np.zeros(len(raw), dtype=bool)
    before[:-1] = inside[1:]
    before &= ~inside
    first = np.searchsorted(np.flatnonzero(before), starts)  # number of the text's first term
    kept = inside | before
    out = raw[kept]
    at = np.flatnonzero(before[kept])
    out[at] = np.repeat(marks, np.diff(first))
    ends = np.append(at, len(out)).astype(np.int32)
    terms = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(out)])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), terms)


def _pieces(batches: Iterable[pa.RecordBatch], languages: list[str]) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """The batches (lang, source, text) in pieces, each with its terms; a term's mark is its language's place in ``languages``."""
    places = {language: i for i, language in enumerate(languages)}
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            yield part, term_lists(part.column(2), np.array([places[language] for language in part.column(0).to_pylist()], dtype=np.uint8))


def _list_terms(batches: Iterable[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    for part, terms in _pieces(batches, languages):
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), terms], names=["lang", "source", "terms"])


def _count_documents(batches: Iterable[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    """Terms and how many texts have them, summed per piece."""
    for _, terms in _pieces(batches, languages):
        found = terms.flatten().dictionary_encode()
        n = max(len(found.dictionary), 1)
        owner = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy()))
        documents = np.bincount(np.unique(owner * n + found.indices.to_numpy()) % n, minlength=len(found.dictionary))[: len(found.dictionary)]
        yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(documents)], names=["term", "documents"])


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the sparse vectors (lang, source, vector) per lang and source, over ``VECTORS`` at a time.

    Sorting the entries of a whole batch would take many times the batch's own memory.
    """
    for part in (batch.slice(start, VECTORS) for batch in batches for start in range(0, len(batch), VECTORS)):
        keys = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True))
        groups = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        indices, values = part.column(2).field("indices"), part.column(2).field("values")
        group = np.repeat([groups[key] for key in keys], indices.value_lengths().to_numpy())
        entries, at = np.unique((group.astype(np.int64) << 32) | indices.flatten().to_numpy(), return_inverse=True)
        sums = np.bincount(at, weights=values.flatten().to_numpy(), minlength=len(entries)).astype(np.int64)
        names, of = list(groups), pa.array(entries >> 32)
        told = [pa.array([name[k] for name in names], pa.string()).take(of) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([*told, pa.array(entries & 0xFFFFFFFF), pa.array(sums)], names=["lang", "source", "place", "count"])


def source_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, model_terms: int = MODEL_TERMS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored tables: groups (lang, source), vocabulary (lang, term, term_id), and counts (lang, source, term_id, count) above 0."""
    spark = docs.sparkSession
    work = Workspace(spark, "source-divergence")
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = work.keep(named.select("lang", "source").distinct(), "groups")
    languages = sorted(r["lang"] for r in groups.select("lang").distinct().collect())
    vocabulary = spark.createDataFrame([], "lang string, term string, term_id long")
    counts = spark.createDataFrame([], "lang string, source string, term_id long, count long")
    models = 0
    for start in range(0, len(languages), MODEL_LANGUAGES):
        some = languages[start : start + MODEL_LANGUAGES]
        texts = named.where(F.col("lang").isin(some)).select("lang", "source", F.concat(F.lit(" "), "text"))
        terms = texts.mapInArrow(lambda b, some=some: _list_terms(b, some), "lang string, source string, terms array<string>")
        used = texts.mapInArrow(lambda b, some=some: _count_documents(b, some), "term string, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
        kept = work.keep(used.where(F.col("documents") >= least_documents).select("term"), f"terms-{start}")
        parts = -(-kept.count() // model_terms)
        for part in range(parts):
            own = kept.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part)
            words, sums = _count_vectors(work, terms, own, some, models)
            vocabulary, counts, models = vocabulary.union(words), counts.union(sums), models + 1
    return groups, vocabulary, counts


def _count_vectors(work: Workspace, terms: DataFrame, kept: DataFrame, languages: list[str], number: int) -> tuple[DataFrame, DataFrame]:
    """The vocabulary of the ``kept`` terms, and the sums per source of the documents' vectors over it."""
    spark = terms.sparkSession
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=1, vocabSize=2**31 - 1).fit(kept.select(F.array("term").alias("terms")))
    term_id = lambda place: (F.col(place) + F.lit(number << 32)).alias("term_id")
    vectors = model.transform(terms).select("lang", "source", "vector")
    summed = vectors.mapInArrow(_sum_vectors, "lang string, source string, place long, count long")
    sums = summed.groupBy("lang", "source", "place").agg(F.sum("count").alias("count"))
    words = model.vocabulary
    named = pa.table({"lang": [languages[ord(w[0])] for w in words], "term": [w[1:] for w in words], "place": np.arange(len(words))})
    vocabulary = spark.createDataFrame(named).select("lang", "term", term_id("place"))
    return work.keep(vocabulary, f"words-{number}"), work.keep(sums.select("lang", "source", term_id("place"), "count"), f"counts-{number}")


def _probability(count: Column) -> Column:
    """Smoothed share of ``count`` among the group's ``total`` over ``terms`` terms, in billionths and at least 1; exact."""
    whole = lambda c: c.cast("decimal(38,0)")
    return 1 + F.call_function("div", whole(count + SMOOTHING) * UNIT, whole(F.col("total")) + whole(F.col("terms")) * SMOOTHING)


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Per ordered pair of the table's sources: the sum of differences over a block of terms.

    Rows without term_id give each source's least probability; ``terms`` is the size of the block.
    """
    known = table.filter(pa.compute.is_null(table.column("term_id")))
    source, tile = known.column("source").to_pylist(), np.array(known.column("tile").to_pylist())
    least, terms = known.column("p").to_numpy(), known.column("terms")[0].as_py()
    entries = table.filter(pa.compute.is_valid(table.column("term_id")))
    ids, column = np.unique(entries.column("term_id").to_numpy(), return_inverse=True)
    place = {name: i for i, name in enumerate(source)}
    p = np.repeat(least[:, None], len(ids), axis=1)
    p[[place[name] for name in entries.column("source").to_pylist()], column] = entries.column("p").to_numpy()
    value = np.stack([np.abs(p - own).sum(axis=1) for own in p]) + (terms - len(ids)) * np.abs(least[:, None] - least[None, :])
    tiles = key[1].as_py()
    # Pairs within a tile belong to the table of that tile alone.
    wanted = ~np.eye(len(source), dtype=bool) if tiles["i"] == tiles["j"] else tile[:, None] != tile[None, :]
    a, b = np.nonzero(wanted)
    names = pa.array(source, pa.string())
    lang = pa.array([table.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def pair_differences(groups: DataFrame, vocabulary: DataFrame, entries: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources (source, item) of a language.

    ``groups`` has total and terms per lang and source, ``entries`` the
    probability p per lang, source and term_id. Terms are dealt into blocks and
    sources into tiles, so a task compares at most two tiles on one block.
    """
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCE_BLOCK).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    pairs = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"))))
    block = F.floor(F.col("term_id") / TERM_BLOCK)
    blocks = vocabulary.groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("in_block"))
    placed = groups.join(tiles, "lang").withColumn("tile", tile)
    least = placed.join(blocks, "lang", "left").select(
        "lang", "source", "tile", "tiles", F.coalesce("block", F.lit(0)).alias("block"), F.lit(None).cast("long").alias("term_id"),
        F.when(F.col("terms") > 0, _probability(F.lit(0))).otherwise(F.lit(0)).alias("p"), F.coalesce("in_block", F.lit(0)).alias("terms"),
    )
    own = entries.join(tiles, "lang").withColumn("tile", tile).select("lang", "source", "tile", "tiles", block.alias("block"), "term_id", "p", F.lit(0).cast("long").alias("terms"))
    dealt = least.union(own).select("lang", "source", "tile", "block", "term_id", "p", "terms", pairs.alias("pair"))
    compared = dealt.groupBy("lang", "pair", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = 50, least_documents: int = LEAST_DOCUMENTS, model_terms: int = MODEL_TERMS) -> DataFrame:
    """Per lang and source of ``docs``: lang, source, part, item, value, rank.

    Part ``pair`` has all other sources of the language by falling difference,
    part ``term`` the ``top_terms`` terms that the source uses more than its
    language does. Values are billionths; equal ones are ranked by item. NULL
    in lang, source or text counts as empty. A language without a term in
    ``least_documents`` documents gives differences of 0 and no terms.
    """
    groups, vocabulary, counts = source_counts(docs, least_documents, model_terms)
    terms = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sized = groups.join(terms, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "total"])
    entries = counts.join(sized, ["lang", "source"]).select("lang", "source", "term_id", _probability(F.col("count")).alias("p"))
    pairs = pair_differences(sized, vocabulary, entries).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    usual = counts.groupBy("lang", "term_id").agg(F.sum("count").alias("count"))
    size = counts.groupBy("lang").agg(F.sum("count").alias("total")).join(terms, "lang")
    usual = usual.join(size, "lang").select("lang", "term_id", _probability(F.col("count")).alias("q")).join(vocabulary, ["lang", "term_id"])
    above = entries.join(usual, ["lang", "term_id"]).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(above.select("*", rank).where(F.col("rank") <= top_terms))


def divergence_query(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of all documents, per language."""
    return audit_sources(spark.read.parquet(table_path(root, "documents")))
