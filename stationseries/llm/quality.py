"""Quality filter by weak supervision.

Simple rules look at measures of a text and vote "good", "bad" or abstain.
No single rule decides: expectation-maximisation estimates, from the votes of
the whole corpus, how often each rule votes which way on good and on bad
texts, and a text stays when its posterior probability of being good reaches
one half. Everything runs as DataFrame expressions; the only values that reach
the driver are the model's parameters (three probabilities a rule and class).

Null, empty and blank texts have zero words and fail the base rule (under 50
words). Repeated rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import read_documents, save

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")

# The characters that part words.
BLANK = " \t\n\x0b\f\r"

# Each rule: the share it looks at, the value up to which the text counts as
# good, and the value from which it counts as bad; between them it abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.10),
    "repeated_words": ("n_repeat_words / n_words", 0.10, 0.30),
    "repeated_lines": ("n_dup_lines / n_words", 0.005, 0.03),
    "marks": ("n_marks / word_chars", 0.06, 0.10),
    "capitals": ("n_capitals / word_chars", 0.15, 0.40),
    "long_words": ("word_chars / n_words", 9.0, 14.0),
    "short_words": ("n_words / word_chars", 0.34, 0.50),
}
# What is assumed of a rule before any vote is seen, as the share of "bad"
# votes on bad and on good texts, and the number of votes that this counts for.
# The votes of a large corpus outweigh it.
ASSUMED, WEIGHT = {"bad": 0.40, "good": 0.005}, 100


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct column ``row``, and the measures of each text.

    Repeated words are those in three-word windows found at least twice in
    the text. A window is known by the upper bits of a 64-bit hash and its
    place by the lower ones, so one sort of plain numbers finds the repeats.
    """
    df = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    df = df.withColumn("words", F.split(F.btrim("text", F.lit(BLANK)), r"[\x20\x09-\x0D]+"))
    df = df.withColumn("n_words", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("long"))
    df = df.withColumn("bits", F.ceil(F.log2(F.col("n_words") + 2)).cast("int"))
    df = df.withColumn("hashes", F.expr("transform(words, x -> xxhash64(x))"))
    df = df.withColumn("keys", F.expr("""
        CASE WHEN n_words >= 3 THEN sort_array(transform(slice(hashes, 1, int(n_words) - 2), (x, i) ->
            shiftleft(xxhash64(x, hashes[i + 1], hashes[i + 2]), bits) | i)) END"""))
    df = df.withColumn("repeats", F.expr("""
        sort_array(transform(
            filter(keys, (k, j) -> (j > 0 AND shiftright(k, bits) = shiftright(keys[j - 1], bits))
                OR (j < n_words - 3 AND shiftright(k, bits) = shiftright(keys[j + 1], bits))),
            k -> k & (shiftleft(1L, bits) - 1)))"""))
    solid = functools.reduce(lambda column, c: F.replace(column, F.lit(c), F.lit("")), BLANK, F.col("text"))
    lines = F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')")
    return df.withColumn("lines", lines).select(
        "row", "n_words",
        F.char_length(solid).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""coalesce(aggregate(repeats, named_struct('n', 0L, 'end', 0L),
            (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3), a -> a.n), 0L)
            """).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s]")).cast("long").alias("n_marks"))


def rule_votes() -> Iterator[Column]:
    """One column a rule: 0 votes bad, 1 abstains, 2 votes good. Texts without
    words get no votes."""
    for name, (share, good, bad) in RULES.items():
        value = F.expr(f"CASE WHEN n_words > 0 THEN {share} END")
        yield F.when(value >= bad, 0).when(value <= good, 2).otherwise(1).alias(name)


@dataclass(frozen=True)
class VoteModel:
    """``prior`` is the share of good texts; ``rates[rule]`` says how often the
    rule, where it votes, votes "bad" on bad and on good texts."""

    prior: float
    rates: dict[str, tuple[float, float]]

    def posterior(self) -> Column:
        """The probability that a text with the given vote columns is good; a
        rule that abstains adds nothing."""
        odds = F.log(F.lit(self.prior / (1 - self.prior)))
        for rule, (bad, good) in self.rates.items():
            odds = odds + F.when(F.col(rule) == 0, math.log(good / bad)).when(
                F.col(rule) == 2, math.log((1 - good) / (1 - bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def learn(measured: DataFrame, steps: int = 15, votes: Sequence[Column | str] | None = None) -> VoteModel:
    """Fit the vote model to all texts by expectation-maximisation, from their
    measures or from ``votes``, a column for each rule.

    Equal vote patterns are counted first (at most three to the number of
    rules), so a step costs the same for any corpus. The first step takes a
    text as bad where any rule says so.
    """
    patterns = save(measured.select(*(votes or rule_votes())).groupBy(*RULES).count().coalesce(1), "votes")
    good = F.when(F.array_contains(F.array(*RULES), 0), 0.1).otherwise(0.9)
    sums = [F.sum(F.when(F.col(rule) == vote, F.col(kind)).otherwise(0.0)).alias(f"{rule}_{vote}_{kind}")
            for rule in RULES for vote in (0, 2) for kind in ASSUMED]
    for _ in range(steps):
        found = (patterns.withColumn("p", good)
                 .withColumns({"good": F.col("count") * F.col("p"), "bad": F.col("count") * (1 - F.col("p"))})
                 .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"), *sums).first().asDict())
        found = {name: value or 0.0 for name, value in found.items()}
        rates = {rule: tuple((found[f"{rule}_0_{kind}"] + share * WEIGHT)
                             / (found[f"{rule}_0_{kind}"] + found[f"{rule}_2_{kind}"] + WEIGHT)
                             for kind, share in ASSUMED.items()) for rule in RULES}
        model = VoteModel((found["good"] + 1) / (found["good"] + found["bad"] + 2), rates)
        good = model.posterior()
    return model


def judge(measured: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Adds the votes, ``quality`` (posterior), ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.select("*", *rule_votes()).withColumn("quality", model.posterior())
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures, votes and verdict for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    measured = save(measure(docs).select("row.doc_id", *MEASURES), "measures")
    return judge(measured, learn(measured)).select(
        "doc_id", *MEASURES, "base_failed", "kept", "quality", *RULES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns unchanged.

    The measures pass through ``inline``, which the optimiser does not move
    filters across; it would otherwise repeat each measure in every rule.
    """
    measured = measure(docs).select("row", F.inline(F.array(F.struct(*MEASURES))))
    model = learn(measured)
    return judge(measured, model).filter("kept").select("row.*")
