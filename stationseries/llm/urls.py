"""URL filter: hand-written rules, and gradient-boosted trees for all other URLs.

A rule names a host and the start of a path; it holds for the host and its
subdomains, and of several that fit, the longest decides. URLs that a rule
judges are the labelled examples from which the trees learn to judge the rest.
They see only how a URL is written: its length, depth, share of digits,
entropy, number of parameters, and how often labelled URLs with the same host
suffix are blocked.

Counts for the suffixes cover all labelled URLs. The trees are fitted to at
most about ``SAMPLE`` of them, chosen by hash; every different URL counts once.

A null URL, or one without ``://``, has an empty host and path, fits no rule and
is judged as an empty URL. Without any labelled URL, everything else is allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents, save

SAMPLE = 20_000   # labelled URLs that the trees are fitted to
TREES, DEPTH = 20, 4
PRIOR = 20        # labelled URLs that a suffix's share starts from

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

FEATURES = ["length", "host_length", "depth", "host_depth", "digit_ratio", "entropy", "parameters", "suffix_blocked",
            "suffix_labelled"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    return (F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit("")))


def deciding_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else null."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def entropy(text: Column) -> Column:
    """Bits for each character, from how often the text holds each."""
    size = F.length(text)

    def bits(char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total + bits(c))


def lexical(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with the features that come from the URL alone, and its host's ``suffix``."""
    text = F.coalesce(url, F.lit(""))
    host, path = host_and_path(F.col(url))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")).cast("double"),
        "host_depth": F.size(F.split(host, r"\.")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
        "entropy": entropy(text),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")).cast("double"),
        "suffix": F.substring_index(host, ".", -1),
    })


def with_suffix_counts(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    """Add how many labelled URLs have the same suffix and what share of them is
    blocked, pulled towards the overall ``share`` where they are few."""
    blocked, labelled = (F.coalesce(c, F.lit(0)) for c in ("_blocked", "_labelled"))
    return urls.join(suffixes, "suffix", "left").withColumns({
        "suffix_blocked": (blocked + PRIOR * share) / (labelled + PRIOR),
        "suffix_labelled": F.log1p(labelled.cast("double")),
    }).drop("_blocked", "_labelled", "suffix")


def learn(labelled: DataFrame, url: str = "url", sample: int = SAMPLE):
    """From different URLs with a 0 or 1 in ``blocked``, a function that adds
    ``score``, the probability that a URL is to be blocked, to others."""
    rows = save(lexical(labelled, url), "labelled")
    count, blocked = rows.agg(F.count("*"), F.sum("blocked")).first()
    if not count:
        return lambda urls: urls.withColumn("score", F.lit(0.0))
    if blocked in (0, count):
        return lambda urls: urls.withColumn("score", F.lit(float(blocked > 0)))
    suffixes = save(rows.groupBy("suffix").agg(F.sum("blocked").alias("_blocked"), F.count("*").alias("_labelled")),
                    "suffixes")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    chosen = rows.filter(F.pmod(F.xxhash64(url), F.lit(1 << 32)) < F.lit(int(min(1.0, sample / count) * (1 << 32))))
    chosen = assembler.transform(with_suffix_counts(chosen, suffixes, blocked / count))
    chosen = chosen.select("_features", F.col("blocked").cast("double").alias("blocked")).coalesce(4)
    trees = GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_prediction", maxIter=TREES,
                          maxDepth=DEPTH, seed=1)
    trees = trees.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(chosen)

    def judge(urls: DataFrame) -> DataFrame:
        ready = with_suffix_counts(lexical(urls, url), suffixes, blocked / count)
        judged = trees.transform(assembler.transform(ready))
        return judged.select(*urls.columns, vector_to_array("_probability")[1].alias("score"))

    return judge


def filter_urls(urls: DataFrame, rules: list[Rule] = RULES, url: str = "url", sample: int = SAMPLE) -> DataFrame:
    """The struct ``row`` of each of ``urls`` with its ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict`` (allow or block) and ``score``."""
    host, path = host_and_path(F.col("url"))
    name, ruled = deciding_rule(rules, F.col("host"), F.col("path"))
    packed = (urls.select(F.struct("*").alias("row"), F.col(url).alias("url"))
              .withColumns({"host": host, "path": path}).withColumns({"rule": name, "ruled": ruled}))
    labelled = packed.filter("rule IS NOT NULL").groupBy("url").agg(
        F.first(F.when(F.col("ruled") == "block", 1).otherwise(0)).alias("blocked"))
    judged = learn(labelled, sample=sample)(packed)
    verdict = F.coalesce("ruled", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return judged.select("row", "host", "path", "rule", verdict.alias("verdict"), "score")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    found = filter_urls(read_documents(spark, data_dir, "pages").select("page_id", "url"))
    return found.select("row.page_id", "host", "path", "rule", "verdict", "score")
