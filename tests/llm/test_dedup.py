"""Exact and near deduplication against brute force, on the shared tables and on small rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from orderlake.llm import near_dedup
from orderlake.llm.exact_dedup import exact_duplicates, exact_duplicates_query
from orderlake.llm.near_dedup import near_duplicates, near_duplicates_query

DOCS = "doc_id long, text string, kept string, n_shingles int"  # clashing extra columns


def brute_force_components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        whole = {tuple(words)} if words else set()
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or whole
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        common = defaultdict(int)
        for shingle in sets[i]:
            for j in holders[shingle]:
                common[j] += 1
            holders[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: find(i) for i in sets}


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_whole_tables_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    equal = defaultdict(list)
    for i, text in texts.items():
        equal[(text or "").encode().lower()].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in equal.items() for i in ids}
    assert {r.doc_id: tuple(r)[1:] for r in exact_duplicates_query(spark, root).collect()} == expected
    near = {r.doc_id: r.component_id for r in near_duplicates_query(spark, root).collect()}
    assert near == brute_force_components(texts, 3, 85)


def test_exact_copies_with_odd_rows_and_tiny_tables(spark):
    rows = [(1, "Ab c"), (2, "aB C"), (3, "ab  c"), (4, None), (5, ""), (6, "É"), (7, "é"), (None, "AB  c"), (2, "aB C"), (8, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], DOCS)
    expected = {(1, 2, 3), (2, 2, 3), (3, 3, 2), (None, 3, 2), (4, 5, 2), (5, 5, 2), (6, 6, 1), (7, 7, 1)}
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == 6
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == expected | {(8, 8, 1)}
    # A table this small takes one text, so texts that share a bucket go through several levels.
    got = exact_duplicates(docs.where("doc_id IS NULL OR doc_id < 8"), table_bytes=1).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == expected
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_near_copies_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(5, long), (3, long.upper() + " more"), (9, long.replace("w150 ", "")), (1, None), (2, " \n"), (4, "two words"), (6, "Two\twords"), (7, "two words more"), (None, long)]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], DOCS)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {
        5: (3, False), 3: (3, True), 9: (3, False), 1: (1, True), 2: (2, True), 4: (4, True), 6: (4, False), 7: (7, True), None: (None, True)
    }
    assert near_duplicates(docs.limit(0)).collect() == []


def test_large_family_of_edited_copies_needs_several_blocks(spark):
    words = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(450):  # each copy changes one to four words
        copy = list(words)
        for k in range(i % 4 + 1):
            copy[(i * 37 + k * 41) % 150] = f"x{i}-{k}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, width=3, percent=85).collect()}
    assert got == brute_force_components(texts, 3, 85)


def test_chains_of_links_survive_when_few_sets_are_near_their_leader(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)  # so that small groups take several blocks
    # Each text moves on by four words, so only neighbours are linked; every tenth link is missing.
    texts = {i: " ".join(f"w{k}" for k in range(4 * i + 40 * (i // 10), 4 * i + 40 * (i // 10) + 150)) for i in range(60)}
    texts |= {100 + i: texts[7].replace(f"w{60 + i} ", f"x{i} ") for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, width=3, percent=85).collect()}
    expected = brute_force_components(texts, 3, 85)
    assert got == expected and 1 < len(set(expected.values())) < 10


def test_texts_that_share_a_template_are_not_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    compared = []
    lists = near_dedup._lists
    monkeypatch.setattr(near_dedup, "_lists", lambda work, stars: compared.append((stars, lists(work, stars))) or compared[-1][1])
    # Made-up forms: 130 words in common and 22 of their own; each tenth form has a near copy.
    form = " ".join(f"w{k}" for k in range(130))
    texts = {i: form + "".join(f" x{i}-{k}" for k in range(22)) for i in range(200)}
    texts |= {1000 + i: texts[i] + " end" for i in range(0, 200, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, width=3, percent=85).collect()}
    assert got == brute_force_components(texts, 3, 85) == {i: i % 1000 for i in texts}
    stars, met = compared[0]
    assert stars.select("set_id").distinct().count() > 150  # the template brings them under common leaders
    # A near copy of a leader meets its other texts, but these do not meet each other.
    assert met.where("meets").groupBy("list").count().where("count > 2").count() == 0
