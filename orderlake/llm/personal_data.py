"""Personal data by weak supervision: labelers vote on candidate spans, and a classifier trained on their votes decides.

Spans that match a strict definition (an e-mail address, an IPv4 address, a
card number that passes its check digit, an international phone number) are
always found. Looser candidates (addresses written out, numbers without
country code, matches that failed a check, and long runs of letters and digits
that may be a password or access key) are judged: a pattern labeler, a
gazetteer labeler and a context labeler vote for, against or not at all.
Expectation-maximisation estimates how reliable each labeler is from the vote
patterns of all texts, without any labelled data, and a logistic model trained
on the resulting probabilities decides per kind, votes and shape of a span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

KINDS = ("email", "ip", "card", "phone", "secret")
#: Kinds with a strict definition.
STRICT_KINDS = KINDS[:4]
# The strict definitions are [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ for addresses and four numbers joined by
# dots for IPv4. They are written so that a long run of letters or digits is read once, not again from each of its
# characters: an address pattern takes whole runs, and those without an @ are left out.
_STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]++ ?[(\[{]at[)\]}] ?[\w-]+(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]+)+", re.IGNORECASE),
    "ip": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "secret": re.compile(r"(?<![\w+/=.@-])[A-Za-z0-9_+/=-]{16,}+(?![\w@])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\(0?[0-9]{2,4}\)|0?[0-9]{2,4})(?:[ ./-][0-9]{2,4}){2,4}(?![\w-])"),
}
# Words before a span that speak for its kind, or against any kind.
_CUES = {
    "email": ("mail", "correo", "contact", "write to"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "handy", "llama"),
    "secret": ("token", "secret", "passw", "pwd", "api_key", "apikey", "api-key", "access key", "credential", "authorization", "bearer"),
}
_OTHER_NUMBERS = ("order", "invoice", "isbn", "version", "serial", "ref", "no.", "id ")
# Other things that look like keys.
_OTHER_CODES = ("commit", "checksum", "sha1", "sha256", "md5", "digest", "etag", "uuid")
# First characters that public services give their access keys.
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
_TOP_LEVEL = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info")

_SPAN = "struct<kind: int, start: int, end: int, strict: boolean, votes: array<int>, shape: int>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def strict_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) of the strict matches, and of the matches that failed their kind's check."""
    found, failed = [], []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _STRICT["email"].finditer(text) if "@" in m[0]]
    for kind in (1, 2, 3):
        name = KINDS[kind]
        for m in _STRICT[name].finditer(text):
            (found if _valid(name, m[0]) else failed).append((m.start(), kind, m.end()))
    return sorted(found), failed


def _votes(text: str, start: int, kind: int, end: int) -> tuple[list[int], int]:
    """Votes of the pattern, gazetteer and context labelers, and the span's shape (its number of digits, in steps of four)."""
    name, span = KINDS[kind], text[start:end]
    digits = re.sub("[^0-9]", "", span)
    if name == "email":
        ending = re.split(r"[^A-Za-z]+", span.rstrip(")]}"))[-1].lower()
        pattern, known = (1 if len(ending) >= 2 else -1), (1 if ending in _TOP_LEVEL else 0)
    elif name == "ip":
        pattern, known = (1 if ":" in span or _valid(name, span) else -1), 0
    elif name == "card":
        pattern, known = (1 if _valid(name, span) else -1), (1 if digits[0] in "3456" else -1)
    elif name == "secret":
        varied = re.fullmatch("[0-9a-f]{32,}|[0-9A-F]{32,}", span) or all(re.search(some, span) for some in ("[a-z]", "[A-Z]", "[0-9]"))
        pattern, known = (1 if varied else -1), (1 if span.startswith(_KEY_PREFIXES) else 0)
    else:
        pattern, known = (1 if 9 <= len(digits) <= 15 else -1), (1 if span[0] in "+(0" else 0)
    before = text[max(0, start - 40) : start].lower()
    against = _OTHER_CODES if name == "secret" else _OTHER_NUMBERS
    context = 1 if any(cue in before for cue in _CUES[name]) else -1 if any(cue in before for cue in against) else 0
    return [pattern, known, context], min(len(digits) // 4, 5)


def candidate_spans(text: str) -> list[dict]:
    """All candidates of a text with their votes. Loose ones that overlap a strict one are left out."""
    found, failed = strict_spans(text)
    loose = [(s, k, e) for s, k, e in failed if 7 <= sum(c.isdigit() for c in text[s:e]) <= 19]
    for kind, pattern in _LOOSE.items():
        if kind != "email" or re.search(r"[(\[{]at[)\]}]", text, re.IGNORECASE):
            loose += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if kind != "secret" or re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    spans = [(*span, True) for span in found]
    taken, at, last = sorted((s, e) for s, _, e in found), 0, 0
    for start, kind, end in sorted(set(loose), key=lambda span: (span[0], -span[2], span[1])):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            spans.append((start, kind, end, False))
            last = end
    out = []
    for start, kind, end, strict in spans:
        votes, shape = _votes(text, start, kind, end)
        out.append({"kind": kind, "start": start, "end": end, "strict": strict, "votes": votes, "shape": shape})
    return out


def estimate(votes: np.ndarray, counts: np.ndarray, sure: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation over the labelers' reliabilities.

    A candidate is as likely as not beforehand, and a labeler starts as one that
    was right in 8 of 10 votes of either kind, so that a few spans don't turn it around.
    Patterns that are ``sure``, those of strict matches, stay certain.
    """
    true = np.where(sure, 1, 1 / (1 + np.exp(-2.0 * votes.sum(axis=1))))
    for _ in range(rounds):
        score = np.zeros(len(votes))
        for labeler in votes.T:
            for vote, right, wrong in ((-1, 2, 8), (0, 5, 5), (1, 8, 2)):
                cast = labeler == vote
                yes = (counts[cast] @ true[cast] + right) / (counts @ true + 15)
                no = (counts[cast] @ (1 - true[cast]) + wrong) / (counts @ (1 - true) + 15)
                score[cast] += np.log(yes / no)
        true = np.where(sure, 1, 1 / (1 + np.exp(-score)))
    return true


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic model fitted to probabilities, each pattern weighing as much as the log of its count."""
    weight = np.log1p(counts)
    w = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-features @ w))
        w -= 0.5 * (features.T @ (weight * (p - target)) / weight.sum() + 1e-3 * w)
    return w


def _features(kinds: np.ndarray, votes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[kinds], votes, votes == 0, np.eye(6)[shapes]])


def accepted_patterns(spans: DataFrame) -> set[tuple]:
    """(kind, votes..., shape) that the trained classifier takes for personal data.

    Reads one row per pattern with its count; there are at most 5 kinds * 27
    votes * 6 shapes of them, strict or not, however many texts there are.
    """
    rows = spans.groupBy("kind", "votes", "shape", "strict").count().collect()
    if not rows:
        return set()
    kinds, shapes = (np.array([r[c] for r in rows]) for c in ("kind", "shape"))
    votes, counts = np.array([r["votes"] for r in rows]), np.array([r["count"] for r in rows], dtype=float)
    features = _features(kinds, votes, shapes)
    weights = train_classifier(features, estimate(votes, counts, np.array([r["strict"] for r in rows])), counts)
    taken = features @ weights > 0
    return {(r["kind"], *r["votes"], r["shape"]) for r, yes in zip(rows, taken, strict=True) if yes}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans``: kind, start, end (code points, end exclusive) and strict.

    Whole texts are read; NULL is empty. Spans come by start, then kind.
    """

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": i, "spans": candidate_spans(text or "")} for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.list_(pa.int32())), ("shape", pa.int32())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(kind))]))

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stored = Workspace(docs.sparkSession, "personal-data").keep(source.mapInArrow(candidates, f"doc_id long, spans array<{_SPAN}>"), "candidates")
    accepted = accepted_patterns(stored.select(F.inline("spans")))
    pattern = lambda s: F.concat_ws(",", s["kind"].cast("string"), F.array_join(s["votes"].cast("array<string>"), ","), s["shape"].cast("string"))
    names = F.array(*[F.lit(k) for k in KINDS])
    kept = F.filter("spans", lambda s: s["strict"] | pattern(s).isin([",".join(map(str, p)) for p in sorted(accepted)]))
    ordered = F.sort_array(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("rank"), s["end"].alias("end"), s["strict"].alias("strict"))))
    return stored.select(
        "doc_id",
        F.transform(ordered, lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))).alias("spans"),
    )


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole documents table: strict matches counted and digested, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(root, "documents")))
    strict = F.filter("spans", lambda s: s["strict"])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in STRICT_KINDS]
    return found.select("doc_id", *counts, F.sha2(told(strict).cast("binary"), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
