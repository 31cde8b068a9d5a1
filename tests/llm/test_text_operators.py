"""Quality rules, licences, personal data and language identification."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from orderlake.llm import language, licences, personal_data, quality
from orderlake.llm.licence_texts import LICENCE_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_quality_counts_and_verdicts(spark, request, which):
    root = request.getfixturevalue(which)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = quality.quality_query(spark, root).collect()
    assert len(rows) == len(texts)
    right = []
    for r in rows:
        n_words, *_, repeated = expected = counts(texts[r.doc_id])
        assert tuple(r)[1:6] == expected
        assert r.base_failed == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (r.base_failed and r.kept)
        if labels.get(r.doc_id) is not None and not r.base_failed:
            right.append(r.kept == bool(labels[r.doc_id]))
    assert sum(right) >= 0.98 * len(right)


def test_quality_of_odd_texts_and_the_order_of_rules(spark):
    texts = [None, "", "\n \n", "a b c d e a b c d e a b c d e", "x" * 100_000, "l 1\nl 1\n\n l 1\n", "é ö\x1cü"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    rows = quality.judge(docs).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in rows] == [counts(t) for t in texts]
    assert quality.judge(docs).where("kept").count() == sum(r.kept for r in rows)
    assert quality.judge(docs.limit(0)).collect() == []
    dear = quality.Rule("never", "length(regexp_replace(text, '(a|b|c)+', '')) < 0")
    cheap = quality.Rule("always", "true")
    assert quality.order_rules(docs, [dear, cheap])[0] == cheap


def test_licences_match_whatever_their_case_spelling_or_copyright_line(spark):
    mit = LICENCE_TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", "\n\n  ")),
        (2, LICENCE_TEXTS["BSD-3-Clause"].replace('"', "''")),
        (3, mit + " And more."),
        (4, "Some prose.\nreleased under the MIT Licence\nMore prose."),
        (5, None),
    ]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", []), 2: ("BSD-3-Clause", []), 3: (None, []), 4: (None, ["MIT"]), 5: (None, [])}


def test_longer_licences_and_copies_with_titles_are_known(spark):
    apache, gpl = LICENCE_TEXTS["Apache-2.0"], LICENCE_TEXTS["GPL-2.0-only"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    for number in "123":
        bsd = bsd.replace(f"{number}. ", "* ")
    held = "Copyright (c) 2020 A. Person\nAll rights reserved.\n\n"
    rows = [
        ("MIT", "The MIT License (MIT)\n\n" + held + LICENCE_TEXTS["MIT"]),
        ("ISC", "# ISC License\n" + LICENCE_TEXTS["ISC"]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\n" + held + bsd),
        ("BSD-2-Clause", 'BSD 2-Clause "Simplified" License\n' + LICENCE_TEXTS["BSD-2-Clause"]),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        *((name, LICENCE_TEXTS[name]) for name in ("GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0")),
        (None, "MIT License"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert [r.licence for r in licences.scan_licences(docs).orderBy("doc_id").collect()] == [name for name, _ in rows]


def test_personal_data_spans(spark):
    # All addresses and numbers here are made up for the test.
    text = "é a.b@mail.example.com, 10.0.0.256 and 10.0.0.1; +1 (555) 010-0199. Card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    found, failed = personal_data.strict_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in found] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-0199"), ("card", "4111 1111 1111 1111")
    ]
    assert "10.0.0.256" in [text[a:b] for a, _, b in failed]
    rows = [(i, text) for i in range(30)] + [(90, "mail me: bob (at) example (dot) com"), (91, None), (92, "order 12345678901234")]
    got = {r.doc_id: [(s.kind, s.strict) for s in r.spans] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[90] == [("email", False)] and got[91] == [] and got[92] == []
    assert [s for s in got[0] if s[1]] == [("email", True), ("ip", True), ("phone", True), ("card", True)]


def test_strict_spans_follow_the_plain_definitions_and_read_long_runs_once():
    plain = {0: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), 1: re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")}
    made_up = random.Random(3)
    for _ in range(5000):
        text = "".join(made_up.choice("aB12..@-_ +") for _ in range(30))
        expected = sorted((m.start(), kind, m.end()) for kind, pattern in plain.items() for m in pattern.finditer(text))
        found, failed = personal_data.strict_spans(text)
        assert [s for s in sorted(found + failed) if s[1] < 2] == expected
    # Reading these from each of their characters anew would take many minutes.
    for run in ("1" * 1_000_000, "a" * 1_000_000 + "@", "a" * 1_000_000 + " (at) b"):
        assert not [s for s in personal_data.candidate_spans(run) if s["strict"]]


def test_personal_data_query_digests(spark, small_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    for r in personal_data.personal_data_query(spark, small_root).collect():
        spans = personal_data.strict_spans(texts[r.doc_id])[0]
        told = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans)


def test_language_of_held_out_documents(spark, small_root):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    rows = [r for r in language.language_query(spark, small_root).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.98 * len(rows) > 100


def test_language_model_is_a_distribution_and_odd_texts_are_undetermined(spark):
    rows = [(i, "the cat and the hat " * 5, "en") for i in range(9)] + [(20 + i, "der Hund und die Katze " * 5, "de") for i in range(9)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    symbols = int(model.symbol.max()) + 1
    total = (2.0 ** -model.bits.astype(float)).reshape(-1, symbols, 2).sum(axis=1)
    assert abs(total - 1).max() < 1e-4
    odd = spark.createDataFrame([(1, None), (2, "123 !?"), (3, "und der Hund"), (4, "t"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert got[3] == "de" and got[1] == got[2] == got[5] == "und" and got[4] in ("de", "en")


def test_share_of_training_texts_never_rounds_to_nothing():
    for share in (1.0, 0.25, 1e-7, 1e-12):
        chosen = language._last_hash(share) + 2**63 + 1
        assert abs(chosen / 2**64 - share) < 1e-6 * share
