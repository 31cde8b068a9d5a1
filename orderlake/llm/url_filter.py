"""URL filter: rules for hosts and paths, and gradient-boosted trees for the URLs that no rule decides.

The trees see how a URL is written, not what its page says: its length, depth,
share of digits, entropy, hyphens and parameters, and how often labelled URLs
with the same ending of the host, or the same first folder, are blocked. They
learn from labelled URLs, by default those that the rules decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Labelled URLs that a classifier is trained on, about; a seeded hash chooses them.
TRAINING_URLS = 20_000
#: Host endings with statistics of their own, in labels ("com", "example.com", "www.example.com").
SUFFIX_LABELS = 3

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for ``host``, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits the columns host and path, NULL if none does.

    Of equally long ones the longer host wins. Every URL is tried against the
    rules in turn, which suits lists of up to some hundred.
    """
    name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host), rule.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        name, verdict = name.when(fits, F.lit(rule.name)), verdict.when(fits, F.lit(rule.verdict))
    return name, verdict


def lexical_features() -> dict[str, Column]:
    """Features of how a URL is written, from the columns url, host and path."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    count = lambda char: length - F.length(F.replace(url, char))
    share = lambda char: count(char) / F.greatest(length, F.lit(1))
    entropy = lambda sum, char: sum + F.when(char == "", 0.0).otherwise(-share(char) * F.log2(share(char)))
    parts = lambda text, separator: F.size(F.filter(F.split(text, separator), lambda part: part != ""))
    features = {
        "url_length": length,
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": parts(F.col("path"), "/"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), entropy),
        "hyphens": count(F.lit("-")),
        "parameters": parts(F.regexp_extract(url, r"\?([^#]*)", 1), "&"),
        "host_labels": parts(F.col("host"), r"\."),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _endings() -> dict[str, Column]:
    """The parts of a URL that have statistics: endings of its host, and its first folder."""
    endings = {f"suffix_{n}": F.substring_index("host", ".", -n) for n in range(1, SUFFIX_LABELS + 1)}
    return endings | {"folder": F.concat(F.lit("/"), F.regexp_extract("path", "^/([^/]*)/", 1))}


class UrlClassifier:
    """Trees trained on labelled URLs, with the statistics that they read."""

    def __init__(self, statistics: DataFrame, mean: float, model):
        self.statistics, self.mean, self.model = statistics, mean, model

    def features(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with a vector of features.

        The statistics have at most one row per training URL and ending, so
        they are broadcast.
        """
        lexical = {f"__{name}": value for name, value in lexical_features().items()}
        out, names = urls.withColumns(lexical), list(lexical)
        for part, ending in _endings().items():
            known = self.statistics.where(F.col("part") == part).select(F.col("ending").alias("__ending"), F.col("blocked").alias(f"__{part}"))
            out = out.withColumn("__of", ending).join(F.broadcast(known), F.col("__of") == F.col("__ending"), "left").fillna(self.mean, [f"__{part}"]).drop("__of", "__ending")
            names.append(f"__{part}")
        return VectorAssembler(inputCols=names, outputCol="__features").transform(out).drop(*names)

    def predict(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``__predicted``: allow or block. Where the labels were all alike, all URLs get their verdict; without labels, allow."""
        if self.model is None:
            return urls.withColumn("__predicted", F.lit(BLOCK if self.mean > 0.5 else ALLOW))
        scored = self.model.transform(self.features(urls))
        return scored.withColumn("__predicted", F.when(F.col("__prediction") == 1, BLOCK).otherwise(ALLOW)).drop("__features", "__raw", "__probability", "__prediction")


def train(labelled: DataFrame, training_urls: int = TRAINING_URLS, seed: int = 11) -> UrlClassifier:
    """A classifier from the columns url, host, path and label (allow or block); rows without label are left out.

    About ``training_urls`` rows are chosen by a seeded hash of the URL. One
    half of them gives the statistics of endings, the other half trains the
    trees, so that no tree sees a URL's own label among its features.
    """
    work = Workspace(labelled.sparkSession, "url-classifier")
    labelled = labelled.where(F.col("label").isin(ALLOW, BLOCK)).select("url", "host", "path", (F.col("label") == BLOCK).cast("double").alias("label"))
    rows = labelled.count()
    chosen = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1 << 40)) < int(min(1.0, training_urls / max(rows, 1)) * (1 << 40))
    half = F.pmod(F.xxhash64(F.lit(seed + 1), "url"), F.lit(2)) == 0
    sample = work.keep(labelled.where(chosen).withColumn("counted", half).repartition(4), "sample")
    told = sample.agg(F.avg("label").alias("mean"), F.count_distinct(F.when(~F.col("counted"), F.col("label"))).alias("kinds")).first()
    mean = told["mean"] or 0.0

    parts = F.explode(F.array(*[F.struct(F.lit(name).alias("part"), ending.alias("ending")) for name, ending in _endings().items()]))
    # An ending seen few times counts as if two more URLs of the usual kind had it.
    blocked = (F.sum("label") + 2 * mean) / (F.count(F.lit(1)) + 2)
    counted = sample.where("counted").select("label", parts.alias("p")).groupBy("p.part", "p.ending").agg(blocked.alias("blocked"))
    classifier = UrlClassifier(work.keep(counted.coalesce(1), "endings"), mean, None)
    if told["kinds"] == 2:
        trees = GBTClassifier(featuresCol="__features", labelCol="label", predictionCol="__prediction", maxIter=20, maxDepth=4, seed=seed)
        trees.setRawPredictionCol("__raw").setProbabilityCol("__probability")
        classifier.model = trees.fit(work.keep(classifier.features(sample.where("NOT counted")).select("__features", "label"), "features"))
    return classifier


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of its column ``url``.

    The longest fitting rule decides; URLs without one are left to trees
    trained on ``labelled`` (url, label), by default on the URLs that rules
    decide. Columns of ``pages`` named like a result are replaced; a NULL URL
    has an empty host and path and is judged like any other.
    """
    place = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    rule, verdict = deciding_rule(rules)
    ruled = pages.drop("rule", "verdict").withColumns(place).withColumns({"rule": rule, "__ruled": verdict})
    known = ruled.select("url", "host", "path", F.col("__ruled").alias("label")) if labelled is None else labelled.select("url", "label").withColumns(place)
    return train(known).predict(ruled).withColumn("verdict", F.coalesce("__ruled", "__predicted")).drop("__ruled", "__predicted")


def url_filter_query(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")).select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
