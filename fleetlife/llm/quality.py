"""Quality rules whose cutoffs carry a guarantee: at most a set share of good documents is rejected.

Every document gets a few measures, such as its share of symbols. A rule rejects documents whose measure exceeds a
cutoff. Cutoffs are chosen on labelled documents, per length band: candidates are tested from the mildest to the
strictest with an exact binomial test, and testing stops at the first that cannot be shown to reject few enough good
documents. Testing in a fixed order needs no correction for the number of candidates; the error level is divided by
the number of bands and rules (Bonferroni), and the allowed share by the number of rules, so the guarantee holds for
all bands and rules at once.

Everything here is a DataFrame expression; a document is measured in its own row, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Length bands by number of words: under 100, under 1,000, and longer.
BANDS = (100, 1000)
#: Candidate cutoffs of each measure, from the mildest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05),
    "shout_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15),
    "repeat_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
}
MAX_FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds more than once.

    Windows are compared by the 64-bit hash of their words.
    """
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashed,
        lambda h: F.slice(
            F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))),
            F.lit(1),
            F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)),
        ),
    )

    def positions(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        again = let(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, i: F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))
                | ((i > 0) & F.coalesce(F.get(o, F.greatest(i - 1, F.lit(0)))["h"] == x["h"], F.lit(False))),
            ),
        )
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(WINDOW)))

    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(let(positions(w), covered)),
    )


def with_measures(docs: DataFrame, text: str = "text", to: str = "measures") -> DataFrame:
    """Add a struct of counts and shares for each row's whole text.

    A null text counts as empty: all its counts and shares are 0. The struct replaces a column of its name.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    share = lambda part, all_: F.when(all_ > 0, part / all_).otherwise(F.lit(0.0))

    def measured(words: Column, lines: Column) -> Column:
        n_words = F.size(words).cast("long")
        word_chars = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w))
        symbols = F.regexp_count(whole, F.lit(SYMBOLS)).cast("long")
        shouts = F.regexp_count(whole, F.lit(r"[\p{Lu}!]")).cast("long")
        duplicates = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
        counts = F.struct(
            n_words.alias("n_words"),
            word_chars.alias("word_chars"),
            symbols.alias("n_symbols"),
            duplicates.alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            shouts.alias("n_shouts"),
            F.size(lines).cast("long").alias("n_lines"),
        )
        return let(
            counts,
            lambda c: F.struct(
                *(c[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                share(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
                share(c["n_shouts"], c["word_chars"]).alias("shout_share"),
                share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
                share(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_share"),
                ((c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])).alias("base_failed"),
                sum(((c["n_words"] >= edge).cast("int") for edge in BANDS), F.lit(0)).alias("band"),
            ),
        )

    return docs.withColumn(to, let(words_of(whole), lambda words: let(lines, lambda found: measured(words, found))))


def binomial_at_most(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, share), summed from term k down to term 0 in units of term k.

    Only meant for k under n * share, where the terms fall towards 0. The logarithm of term k is the sum of
    k logarithms, so the value stays exact where term 0 alone would vanish.
    """
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    odds = math.log(share) - math.log1p(-share)
    log_top = F.aggregate(
        steps, n * math.log1p(-share), lambda total, i: total + F.log((n - i + 1) / i.cast("double")) + F.lit(odds)
    )
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        # Term i - 1 from term i.
        term = state["term"] * i / (n - i + 1) * F.lit((1 - share) / share)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    tail = F.aggregate(F.reverse(steps), start, add, lambda state: state["total"])
    return F.exp(log_top + F.log(tail))


def choose_cutoffs(
    labelled: DataFrame,
    cutoffs: dict[str, tuple[float, ...]] = CUTOFFS,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_level: float = ERROR_LEVEL,
    good: str = "quality",
) -> DataFrame:
    """One row per length band with a cutoff for each rule; null where no cutoff could be certified.

    ``labelled`` has the struct ``measures`` and the label ``good`` (1 good, 0 bad; other labels are left out).
    Of the certified cutoffs, the mildest is taken that rejects the most bad documents less good ones. Rows are
    counted before anything is shuffled, so the work after the scan is a few hundred rows at any input size.
    """
    measures = F.col("measures")
    # Rows that the base rules reject get a null label instead of a filter, and a band is never null: Spark would
    # push a filter on a measure below the projection and measure every text once more for it.
    rows = labelled.where(F.col(good).isin(0, 1))
    strictness = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"),
                sum(((measures[rule] > x).cast("int") for x in values), F.lit(0)).alias("hit"),
            )
            for rule, values in cutoffs.items()
        )
    )
    # ``hit`` is how many of the rule's candidates reject the row: candidate i does if i > count - hit.
    counted = (
        rows.select(
            F.coalesce(measures["band"], F.lit(0)).alias("band"),
            F.when(~measures["base_failed"], F.col(good)).alias("good"),
            F.explode(strictness).alias("of"),
        )
        .groupBy("band", "of.rule", "good", "of.hit")
        .count()
    )
    n_values = F.create_map(*(x for rule, values in cutoffs.items() for x in (F.lit(rule), F.lit(len(values)))))
    tried = (
        counted.withColumn("candidate", F.explode(F.sequence(F.lit(1), n_values[F.col("rule")])))
        .withColumn("rejects", F.col("hit") > n_values[F.col("rule")] - F.col("candidate"))
    )
    per = (
        tried.groupBy("band", "rule", "candidate")
        .agg(
            F.coalesce(F.sum(F.when(F.col("good") == 1, F.col("count"))), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when((F.col("good") == 1) & F.col("rejects"), F.col("count"))), F.lit(0)).alias("wrong"),
            F.coalesce(F.sum(F.when((F.col("good") == 0) & F.col("rejects"), F.col("count"))), F.lit(0)).alias("right"),
        )
    )
    share = max_false_rejection / len(cutoffs)
    level = error_level / (len(cutoffs) * (len(BANDS) + 1))
    certified = F.when(
        F.col("wrong") < F.col("n") * share, binomial_at_most(F.col("wrong"), F.col("n"), share) <= level
    ).otherwise(F.lit(False))
    tests = F.sort_array(
        F.collect_list(F.struct("candidate", certified.alias("ok"), (F.col("right") - F.col("wrong")).alias("gain")))
    )

    def best(found: Column) -> Column:
        failed = F.filter(found, lambda x: ~x["ok"])
        passed = F.filter(found, lambda x: F.coalesce(x["candidate"] < F.get(failed, F.lit(0))["candidate"], F.lit(True)))
        ranked = F.transform(passed, lambda x: F.struct(x["gain"].alias("gain"), (-x["candidate"]).alias("mildness")))
        return F.filter(F.array(F.array_max(ranked)), lambda x: x["gain"] > 0)

    value = F.coalesce(
        *(
            F.when(
                F.col("rule") == rule,
                F.get(F.array(*map(F.lit, values)), -F.get(F.col("best"), F.lit(0))["mildness"] - 1),
            )
            for rule, values in cutoffs.items()
        )
    )
    chosen = per.groupBy("band", "rule").agg(tests.alias("tests")).withColumn("best", let(F.col("tests"), best))
    return (
        chosen.withColumn("value", value)
        .groupBy("band")
        .agg(*(F.max(F.when(F.col("rule") == rule, F.col("value"))).alias(rule) for rule in cutoffs))
    )


def apply_cutoffs(measured: DataFrame, chosen: DataFrame, rules: tuple[str, ...] = tuple(CUTOFFS)) -> DataFrame:
    """Add ``kept``: false where the base rules or a chosen cutoff reject the row.

    ``chosen`` has one row per length band, three in all, so it is broadcast.
    """
    limits = chosen.select(F.col("band").alias("_band"), F.struct(*rules).alias("_limits"))
    exceeded = F.lit(False)
    for rule in rules:
        exceeded |= F.coalesce(F.col("measures")[rule] > F.col("_limits")[rule], F.lit(False))
    return (
        measured.join(F.broadcast(limits), F.col("measures")["band"] == F.col("_band"), "left")
        .withColumn("kept", ~(F.col("measures")["base_failed"] | exceeded))
        .drop("_band", "_limits")
    )


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``measures`` and ``kept`` to ``docs`` (doc_id, text), with cutoffs learnt from ``labels`` (doc_id, quality).

    Rows with a null doc_id have no label but are judged like others. Of repeated labels, the smallest counts.
    Without labels only the base rules reject: fewer than 10 words, or over 20 % of the words in repeated windows.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Measured before the join, so that no text is shuffled.
    measured = with_measures(docs.select("doc_id", "text")).select("doc_id", "measures")
    return apply_cutoffs(with_measures(docs), choose_cutoffs(measured.join(known, "doc_id")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = judge_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged.select("doc_id", *(F.col("measures")[x].alias(x) for x in columns), "kept")
