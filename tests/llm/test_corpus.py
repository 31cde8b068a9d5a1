"""Packing, mixing, archives, perspectives and the pipeline."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from orderlake.llm import archives, mixing, packing
from orderlake.llm.perspectives import rotate_perspectives
from orderlake.llm.tokens import token_bytes

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_packing_places_every_token_once(spark, odd_root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_root}/documents.parquet").collect()}
    expected = {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for k, at in enumerate(range(0, len(ids), 4096)):
            expected[i, k] = (at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes()))
    rows = packing.packing_query(spark, odd_root).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) <= 1.01 * -(-sum(r.length for r in rows) // 4096) + 1


def test_search_empties_a_sequence_that_best_fit_leaves():
    lengths = [6, 5, 5, 4, 4, 3, 3]  # 30 tokens; best fit starts 6+4, 5+5, 4+3+3 or leaves a rest
    start = [[0], [1, 3], [2, 4], [5, 6]]
    bins = packing.improve(start, lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert len([b for b in bins if b]) == 3
    assert packing.best_fit([], 10) == []


def test_search_goes_through_all_underfull_sequences(spark):
    made_up = random.Random(1)
    lengths = [made_up.randint(900, 1900) for _ in range(400)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing._PIECES)
    placed = packing.pack(pieces).collect()
    assert sorted(r.length for r in placed) == sorted(lengths)
    assert len({r.sequence_id for r in placed}) <= 147  # best fit alone leaves 152


def test_copies_without_id_are_dealt_to_several_groups(spark):
    pieces = spark.createDataFrame([(None, 0, 0, 3000, 7)] * 40, packing._PIECES)
    placed = packing.pack(pieces, group_pieces=10).collect()
    assert len(placed) == 40 and len({r.sequence_id >> 24 for r in placed}) > 1


def test_token_bytes_equal_the_tokenizer_on_odd_texts():
    from tokenizers import Tokenizer

    texts = ["", None, " a  b\n", "<|endoftext|> x", "<|ENDOFTEXT|>", "É é don't DON'T x.y., ,. 1,2. İstanbul. ΑΣ. 'S. a'm.", "ab\x1cc d\x85e f g"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert token_bytes(TOKENIZER, texts) == [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_mix_meets_targets_and_repeats_itself(spark, request, which):
    root = request.getfixturevalue(which)
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = mixing.mixing_query(spark, root).collect()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    for name in target:
        assert target[name] <= 3 * size[name] + 1e-6
        assert abs(taken[name] - target[name]) <= 2 * mixing.BLOCK_WORDS
    assert sorted(map(tuple, mixing.mixing_query(spark, root).collect())) == sorted(map(tuple, rows))


def test_apportionment_is_by_highest_quotients(spark):
    votes = {"a": 53_000.0, "b": 24_000.0, "c": 23_000.0, "d": 10.0, "e": 0.0}
    parties = spark.createDataFrame([("g", k, v, 17) for k, v in votes.items()], "g string, party string, votes double, seats long")
    quotients = sorted(((-v / (2 * k - 1), p) for p, v in votes.items() if v for k in range(1, 18)))[:17]
    expected = {p: sum(q == p for _, q in quotients) for p in votes}
    assert {r.party: r.quota for r in mixing.apportion(parties, ["g"], "party", "votes", "seats").collect()} == expected


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(1, " one two  three\nfour ", "s"), (2, None, None), (None, "kept", "s")], "doc_id long, text string, source string")
    mix = spark.createDataFrame([(1, 4, 6), (2, 0, 0)], "doc_id long, size long, taken long")
    got = sorted((r.doc_id or 0, r.text) for r in mixing.take_words(docs, mix).collect() if r.text)
    assert got == [(0, "kept"), (1, " one two"), (1, " one two  three\nfour ")]
    assert mixing.mix_sources(docs.limit(0)).collect() == []


def test_archives_round_trip(spark, tmp_path):
    html = "<p>" + "same page " * 20 + "</p>"
    rows = [(3, "http://x/\r\nInjected: 1", html), (1, None, html), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", html)]
    rows += [(100 + i, f"http://x/{i}", f"<html>page {i} " + "text " * i) for i in range(60)]
    listed = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    got = archives.read_archives(listed, with_payload=True).collect()
    kinds = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in got}
    assert len(got) == len(rows)
    assert kinds[3] == ("revisit", 1, len(html)) and kinds[1] == ("response", None, len(html)) and kinds[4] == ("response", None, 5) and kinds[5] == ("response", None, 0)
    payloads = {i: (page or "").encode() for i, _, page in rows}
    assert all(r.payload == payloads[r.page_id] for r in got if r.record_type == "response")


def test_damaged_archives_are_refused():
    records = [archives.build_record(i, "u", 400, archives.hashlib.sha256(b"%04d" % i * 100).hexdigest(), b"%04d" % i * 100, None) for i in range(40)]
    out = io.BytesIO()
    archives.write_archive(out, iter(records))
    data = out.getvalue()
    assert [r["page_id"] for r in archives.read_archive(io.BytesIO(data))] == list(range(40))
    # Deliberately corrupted copies: cut short, and with a changed byte.
    for bad in (data[:-5], data[:-40] + bytes([data[-40] ^ 255]) + data[-39:]):
        with pytest.raises(archives.DamagedArchive):
            list(archives.read_archive(io.BytesIO(bad)))
    with pytest.raises(archives.DamagedArchive):
        archives.parse_record(records[0].replace(b"0000", b"0001", 1))


def test_every_speaker_gets_their_side(spark):
    # An invented conversation.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hé"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (1, 300, None, "late"), (None, 0, "ann", "lost"), (None, 0, "cy", "lost")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    sides = {(r.conv_id, r.part, r.speaker): r for r in rows}
    assert set(sides) == {(1, part, name) for part in (0, 1) for name in ("ann", "bob", "unknown")} | {(None, 0, "ann"), (None, 0, "cy")}
    ann = sides[1, 0, "ann"]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHé<|end|>\n<|user name=bob|>\nYo<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hé<|end|>\n", "<|end|>\n"]


def test_later_parts_have_every_speaker_and_open_with_what_came_before(spark):
    # An invented conversation in parts of four turns; cy speaks in the first part only.
    roles = ["system", "cy", "ann", "bob", "ann", "bob", "ann", "bob", "ann"]
    turns = [(1, i, role, f"t{i}") for i, role in enumerate(roles)] + [(1, None, "ann", "unnumbered")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=4, lead_turns=2).collect()
    sides = {(r.part, r.speaker): r for r in rows}
    assert len(rows) == len(sides) == 12 and set(sides) == {(part, name) for part in (None, 0, 1, 2) for name in ("ann", "bob", "cy")}
    last = sides[2, "ann"]
    assert last.text == "<|system|>\nt0<|end|>\n<|assistant|>\nt6<|end|>\n<|user name=bob|>\nt7<|end|>\n<|assistant|>\nt8<|end|>\n"
    assert [last.text[m.start : m.end] for m in last.mask] == ["t8<|end|>\n"] and last.n_turns == 1
    assert sides[1, "cy"].mask == [] and "<|assistant|>\nt1" not in sides[2, "cy"].text
    for name in ("ann", "bob", "cy"):
        said = [sides[part, name].text[m.start : m.end] for part in (0, 1, 2) for m in sides[part, name].mask]
        assert said == [f"t{i}<|end|>\n" for i, role in enumerate(roles) if role == name]


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd_root)
    assert packed.count() > 500 and packed.where("length > 4096").count() == 0
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, empty, odd_root)
        assert out.count() == 0, name
        if name != "packing":
            assert out.columns == docs.columns


def test_dedup_stages_keep_one_row_of_repeated_rows_and_of_rows_without_id(spark):
    words = [f"w{i}" for i in range(60)]
    long, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (None, "no id"), (2, "TWICE"), (3, "once"), (3, "other text"), (None, long), (7, near), (7, near), (9, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ordered = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert ordered(exact) == sorted([(2, "TWICE"), (None, "no id"), (3, "once"), (3, "other text"), (7, near), (9, long)], key=str)
    assert ordered(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted([(1, "twice"), (None, "no id"), (3, "once"), (3, "other text"), (7, near)], key=str)


def test_mix_stage_takes_each_text_by_its_own_amount(spark):
    # Sources weigh 1 and 2 in turn; a has most words, so b is repeated as often as allowed.
    rows = [(None, "a " * 2000, "a"), (5, "b " * 100, "b"), (5, "c " * 10, "b"), (None, "d " * 50, "b")]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    taken = {word: sum(r.text.split().count(word) for r in mixed) for word in "abcd"}
    assert (taken["b"], taken["c"], taken["d"]) == (300, 30, 150) and {r.doc_id for r in mixed if "b" in r.text} == {5}
