"""Differences between sources against an exact count of all terms."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import divergence
from orderlake.llm.divergence import audit_sources, divergence_query

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected_audit(rows, least: int = 30, top: int = 50) -> set[tuple]:
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[value or "" for value in row] for row in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(SMALL))
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    kept = {lang: {t for t, n in documents[lang].items() if n >= least} for lang, _ in groups}

    def shares(lang, counts):
        total = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept[lang]}

    own = {key: shares(key[0], counts) for key, counts in groups.items()}
    usual = {lang: shares(lang, sum((c for key, c in groups.items() if key[0] == lang), Counter())) for lang in kept}
    out = set()
    for (lang, source), p in own.items():
        pairs = [(-sum(abs(p[t] - q[t]) for t in p), other.encode()) for (of, other), q in own.items() if of == lang and other != source]
        terms = [(usual[lang][t] - p[t], t.encode()) for t in p if groups[lang, source][t] and p[t] > usual[lang][t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_all_documents_match_exact_counts(spark, request, which):
    root = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "source", "text").collect()
    got = [tuple(r) for r in divergence_query(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_audit(docs)


def test_odd_rows_several_models_and_many_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", 3)  # so that a few sources take several tiles
    monkeypatch.setattr(divergence, "TERM_BLOCK", 4)
    words = ["Ab", "aB", "É", "é", "x1y", "don't", "日本", "\x7f", "a_b"]
    rows = [("pt br", f"s{i % 11}", " ".join(words[k % 9] for k in range(i, i + i % 6))) for i in range(80)]
    rows += [(None, None, None), ("", "t", "ab"), ("de", "s:1", "nur hier"), ("de", None, ""), ("fr", "s", "w " * 100_000), ("pt br", "s1", " \n ")] * 2
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, terms int, value string")
    expected = expected_audit(rows, least=3, top=4)
    for model_terms in (1000, 2):
        got = [tuple(r) for r in audit_sources(docs, top_terms=4, least_documents=3, model_terms=model_terms).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    assert audit_sources(docs.limit(0)).collect() == []


def test_summing_a_large_batch_of_vectors_takes_little_memory():
    rows, terms = 10_000, 100
    places = pa.ListArray.from_arrays(np.arange(0, rows * terms + 1, terms, dtype=np.int32), pa.array(np.arange(rows * terms, dtype=np.int32) % 5000))
    ones = pa.ListArray.from_arrays(places.offsets, pa.array(np.ones(rows * terms)))
    vectors = pa.StructArray.from_arrays([places, ones], names=["indices", "values"])
    batch = pa.RecordBatch.from_arrays([pa.array(["de"] * rows), pa.array(["a", "b"] * (rows // 2)), vectors], names=["lang", "source", "vector"])
    found = Counter()
    tracemalloc.start()
    try:
        for part in divergence._sum_vectors([batch]):
            sources, at, counts = (part.column(i) for i in (1, 2, 3))
            for source in ("a", "b"):
                own = np.array(sources.to_pylist()) == source
                found[source] += int(counts.to_numpy()[own].sum())
            assert len(set(zip(sources.to_pylist(), at.to_pylist()))) == len(part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == {"a": rows * terms // 2, "b": rows * terms // 2}
    assert peak < batch.nbytes
