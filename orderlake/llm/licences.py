"""Licence scans by canonical digests.

A text is brought to a canonical form, so that copies of one licence agree
whatever their case, punctuation, line breaks, title, copyright lines or spelling.
The digest of the entire canonical text is then joined to those of known
licences. Lines are texts of their own: a line that names a licence is found
in the same way, among the known notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.licence_texts import END_OF_TERMS, LICENCE_NOTICES, LICENCE_TEXTS
from orderlake.sources.raw import table_path

#: Spellings that count as equal; those between blanks are whole words.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "authoris": "authoriz",
    "favour": "favor",
    "copyright holder s": "copyright holders",
    " and or ": " or ",
    "https": "http",
    # Former addresses of the Free Software Foundation, which older copies of its licences give.
    "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
    "675 mass ave cambridge ma 02139": "51 franklin street fifth floor boston ma 02110 1301",
}

# Lines, in lower case and from their first letter, digit or sign on, and list numbers that copies of one licence have or lack.
_COPYRIGHT = r"(?:copyright(?= *(?:\(c\)|©|[0-9\[{<]))|©|\(c\)).*"
_CLAUSES = r"(?:(?:[0-4]|zero|two|three|four)[ -]clause|new|revised|modified|simplified)"
_TITLE = rf"(?:the )?(?:{_CLAUSES} )?(?:mit|expat|isc|0?bsd)(?:[ -]{_CLAUSES})?(?: \W?{_CLAUSES}\W?)? licen[cs]e(?: \((?:mit|expat|isc|0?bsd)[a-z0-9 -]*\))?"
_OPTIONAL = rf"(?m)^[^\p{{L}}\p{{N}}\n©]*(?:{_COPYRIGHT}|(?:{_TITLE}|all rights reserved)[^\p{{L}}\p{{N}}\n]*)$|^[ \t]*[0-9][.)](?=[ \t])"


def canonical(text: Column) -> Column:
    """``text`` in lower case without titles, copyright lines, list numbers, punctuation and repeated white space, in one spelling."""
    # The lines of a copyright statement start with the word or the sign; other lines that speak of copyright stay.
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _OPTIONAL, "")
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.trim(out)


def digest(text: Column) -> Column:
    """Hex SHA-256 of the canonical form."""
    return F.sha2(canonical(text).cast("binary"), 256)


def known_digests(spark: SparkSession, known: dict[str, str], name: str) -> DataFrame:
    """Digest and licence of a catalogue of texts (text to identifier), a table of its size."""
    return spark.createDataFrame(list(known.items()), "known string, licence string").select(digest(F.col("known")).alias("digest"), F.col("licence").alias(name)).dropDuplicates(["digest"])


def scan_licences(docs: DataFrame, texts: dict[str, str] = LICENCE_TEXTS, notices: dict[str, str] = LICENCE_NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, digest, licence, notices.

    ``licence`` is the known licence (identifier to text in ``texts``) that the
    entire text equals in canonical form, or NULL; what follows the end of its
    terms may be missing. ``notices`` lists, sorted, the licences named by lines
    that equal a known notice. NULL text is empty and matches nothing. Rows that
    repeat a doc_id share their notices; a row without doc_id has none.
    """
    spark = docs.sparkSession
    terms = {text[: text.index(END_OF_TERMS) + len(END_OF_TERMS)]: name for name, text in texts.items() if END_OF_TERMS in text}
    licences = known_digests(spark, {text: name for name, text in texts.items()} | terms, "licence")
    named = known_digests(spark, notices, "notice")
    # Every notice has this stem in canonical form, so other lines need no digest.
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[cs]"))
    found = (
        docs.where(F.lower("text").rlike("licen[cs]"))
        .select("doc_id", F.explode(lines).alias("line"))
        .select("doc_id", digest(F.col("line")).alias("digest"))
        .join(F.broadcast(named), "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("notice")).alias("notices"))
    )
    whole = docs.select("doc_id", digest(F.col("text")).alias("digest")).join(F.broadcast(licences), "digest", "left")
    return whole.join(found, "doc_id", "left").select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def licences_query(spark: SparkSession, root: str) -> DataFrame:
    """Licences and notices of the whole documents table."""
    return scan_licences(spark.read.parquet(table_path(root, "documents")))
