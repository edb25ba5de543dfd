"""Quality filtering by rules that vote, weighed by how reliable they prove to be.

A text first has to pass a base check on length and repetition.  Beyond that no
single rule rejects a text.  Each rule votes good (1), bad (-1) or abstains (0).
Expectation-maximisation over all texts' votes estimates, without any labels,
how often each rule votes each way on good and on bad texts.  A text's posterior
probability of being good decides.

Everything is made of built-in column functions.  Texts are read in place, with
no shuffle.  The estimation works on counts of vote patterns, at most
3 ** rules rows whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import GAPS, pack, words
from tierline.session import Scratch

MIN_WORDS = 50
KEEP_FROM = 0.5
MAX_STEPS = 100
# The commonest function words of English, German, French and Spanish.
FUNCTION_WORDS = ("a and for in is of that the to with das den der die ist mit und von zu de des en est et la le les "
                  "que un una une con del el los por se y").split()


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and the measures the rules look at.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier line), n_repeat_words (words in
    three-word windows found twice or more, the first included), n_distinct
    (different words), n_function (common function words) and n_capitals (runs of two or more capitals).  A null text measures like an empty one.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = pack(docs, _words=words(value), _text=value, _lines=F.filter(
        F.split(value, "\n"), lambda line: F.length(F.btrim(line, F.lit(" " + GAPS))) > 0))
    # Windows are compared by a 64-bit hash of their three words.
    hashed = split.withColumn("_hashes", F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
                    lambda k: F.xxhash64(F.get("_words", k), F.get("_words", k + 1), F.get("_words", k + 2)))))
    # Most texts repeat no window; only the others are sorted.
    placed = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))))
    again = placed.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, k: F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False))), lambda x: x["k"])))
    covered = F.aggregate(F.transform("_starts", lambda x, k: F.least(
        F.coalesce(F.get("_starts", k + 1) - x, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b)
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        F.size(F.filter("_words", lambda word: word.isin(FUNCTION_WORDS))).cast("long").alias("n_function"),
        F.regexp_count("_text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capitals"),
    )
    # Filters on a measure stay above the explode; further down Spark would put the
    # whole way to the words in place of every mention of them.
    return again.select("row", F.explode(F.array(measures)).alias("m")).select("row", "m.*")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Each rule's vote on a measured text."""
    n = F.col("n_words")
    return {
        "symbols": _vote(200 * F.col("n_symbols") <= F.col("word_chars"), 20 * F.col("n_symbols") > F.col("word_chars")),
        "function_words": _vote(12 * F.col("n_function") >= n, 50 * F.col("n_function") < n),
        "word_length": _vote(F.col("word_chars").between(3 * n, 9 * n), ~F.col("word_chars").between(2 * n, 14 * n)),
        "capitals": _vote(50 * F.col("n_capitals") <= n, 5 * F.col("n_capitals") > n),
        # One rule for all kinds of repetition: rules are weighed as if they voted independently.
        "repetition": _vote(
            (10 * F.col("n_repeat_words") <= n) & (10 * F.col("n_dup_lines") <= F.col("n_lines")),
            (10 * F.col("n_repeat_words") > 3 * n) | (8 * F.col("n_distinct") < n) & (n < 2000)),
    }


@dataclass(frozen=True)
class Reliability:
    """Share of good texts, and per rule how often it votes -1, 0 and 1 on good and on bad texts."""
    good: float
    on_good: dict[str, tuple[float, ...]]
    on_bad: dict[str, tuple[float, ...]]

    def evidence(self, rule: str) -> list[float]:
        """What each vote of a rule, -1, 0 or 1, adds to the log odds of a good text."""
        return [log(a / b) for a, b in zip(self.on_good[rule], self.on_bad[rule])]

    def posterior(self) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule in self.on_good:
            odds = odds + F.get(F.array(*map(F.lit, self.evidence(rule))), F.col(rule) + 1)
        return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame) -> Reliability:
    """Expectation-maximisation over the vote patterns of all texts.

    Only the number of texts with each pattern reaches the driver, at most
    3 ** rules rows.  It starts from rules that are mostly right.  That start also
    counts as much as a twentieth of the texts in every step, so that good stays
    good when few texts are bad, no share is 0 or 1, and an empty table gives the
    start back.
    """
    rules = list(votes())
    start = Reliability(0.9, dict.fromkeys(rules, (0.05, 0.1, 0.85)), dict.fromkeys(rules, (0.5, 0.2, 0.3)))
    counts = {tuple(r[:-1]): r[-1] for r in voted.groupBy(*rules).count().collect()}
    total = sum(counts.values())
    weight = 1 + total / 20
    model = start
    for _ in range(MAX_STEPS):
        evidence = [model.evidence(r) for r in rules]
        prior = log(model.good / (1 - model.good))
        good = {p: n / (1 + exp(-prior - sum(e[v + 1] for e, v in zip(evidence, p)))) for p, n in counts.items()}
        bad = {p: n - good[p] for p, n in counts.items()}

        def shares(first: dict, texts: dict) -> dict[str, tuple[float, ...]]:
            return {r: tuple((sum(n for p, n in texts.items() if p[k] == v) + weight * first[r][v + 1])
                             / (sum(texts.values()) + weight) for v in (-1, 0, 1)) for k, r in enumerate(rules)}
        model = Reliability((sum(good.values()) + weight * start.good) / (total + weight),
                            shares(start.on_good, good), shares(start.on_bad, bad))
    return model


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with base_failed, good_probability and kept.

    Reliability is estimated on the texts that pass the base check.
    """
    voted = measured.withColumn("base_failed", base_failed())
    model = estimate(voted.where(~F.col("base_failed")).select(*[v.alias(k) for k, v in votes().items()]))
    return (voted.select("*", *[v.alias(k) for k, v in votes().items()])
            .withColumn("good_probability", model.posterior())
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= KEEP_FROM)))


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the base check and is more likely good than bad.

    Null and empty texts fail the base check.  Repeated rows are judged alike.
    """
    # Stored with the texts: measuring costs more than writing, and both the estimate and the verdict need it.
    measured = Scratch(docs.sparkSession, "quality-rules").keep(measure(docs, text), "measured")
    return judge(measured).where("kept").select("row.*")


def quality_by_rules(spark: SparkSession, base: str) -> DataFrame:
    """Measures, base check and verdict of every document."""
    scratch = Scratch(spark, "quality-rules")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    measured = measure(docs)
    measured = scratch.keep(measured.withColumn("row", F.struct("row.doc_id")), "measured")
    return judge(measured).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "good_probability")
