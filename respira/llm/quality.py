"""Quality rules whose cutoffs limit, with high confidence, how many good documents they reject.

Four measures of a text are compared with cutoffs, which grow stricter together in ten steps. For each
stratum (language), labelled documents show how many good ones each step would reject. From the mildest
on, steps are tested in order until one fails: a step is admissible if the exact binomial test shows that
it rejects at most the allowed share of good documents. A fixed order needs no correction within a
stratum; the error is divided by the number of strata, so all statements hold together. Some 240 good
labels are enough for five strata. With fewer, no step is admissible, and nothing is rejected. Everything
is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.session import new_output_dir
from respira.sources.tables import table_path

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
FALSE_REJECTION = 0.02
ERROR = 0.05
# Cutoffs of each measure, from the strictest step to the mildest; a document above one of its step is rejected.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0),
    "repeated_lines": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9),
    "repeated_words": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5),
    "characters_per_word": (7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 14.0, 16.0, 20.0, 30.0),
}
_SPACES = " \t\n\x0b\x0c\r"


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each whole text: words, their characters, symbols, repeated lines and words.

    One row for each input row, with ``doc_id`` and ``lang``; a null or empty text has zeros.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    counted = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), words.alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    n = F.size("words")

    # A number for each window: its hash, the last digits replaced by its place. Sorted, equal windows
    # are neighbours, and the places tell which words they cover.
    def window(i: Column) -> Column:
        code = F.shiftrightunsigned(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), 2)
        return code - code % n + i

    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))).otherwise(
        F.array().cast("array<bigint>"))
    counted = counted.select(
        "doc_id", "lang", "n_symbols", n.cast("long").alias("n_words"), windows.alias("windows"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))

    def code(value: Column) -> Column:
        return value - value % F.col("n_words")

    def repeated(value: Column, i: Column) -> Column:
        return ((i > 0) & (code(F.get("windows", i - 1)) == code(value))
                | F.coalesce(code(F.get("windows", i + 1)) == code(value), F.lit(False)))

    places = F.sort_array(F.transform(F.filter("windows", repeated), lambda x: x % F.col("n_words")))
    counted = counted.withColumn("places", places).drop("windows")
    covered = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda done, at: F.struct((done.n + F.least(F.lit(3), at - done.last)).alias("n"), at.alias("last")),
        lambda done: done.n)
    return counted.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          covered.alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeated_lines": 3 * F.col("n_dup_lines") / words,
            "repeated_words": F.col("n_repeat_words") / words, "characters_per_word": F.col("word_chars") / words}


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - reduce(lambda a, b: a + b, (F.log(x + i) for i in range(8)))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials, for ``k`` below ``n * p``.

    Terms are added from the largest down; those beyond forty standard deviations are less than the
    precision of a double.
    """
    first = F.exp(log_gamma(n + 1.0) - log_gamma(k + 1.0) - log_gamma(n - k + 1.0)
                  + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.sequence(F.lit(0).cast("long"), F.least(k, (40 * F.sqrt(n)).cast("long") + 40))
    return first * F.aggregate(
        steps, F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda done, i: F.struct((done["sum"] + done["term"]).alias("sum"),
                                 (done["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term")),
        lambda done: done["sum"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                   error: float = ERROR) -> DataFrame:
    """For each ``lang`` with an admissible strictness, the map ``cutoffs`` from measures to their cutoffs.

    ``false_rejection`` bounds the good documents that all measures together reject; with probability
    1 - ``error`` it holds in all languages. Of the admissible strictnesses, the one that catches most bad
    documents is taken, the mildest if several do; one that catches no larger share of them than it may
    reject of good ones is of no use. Labels without a quality or a known document are not used.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), "quality")
    # The mildest strictness is the highest level: a document is rejected if its own level reaches the chosen one.
    level = F.greatest(*(reduce(lambda a, b: a + b, ((value > c).cast("int") for c in CUTOFFS[name]))
                         for name, value in _measures().items()))
    counts = (measured.join(known, measured.doc_id == known["_id"]).groupBy("lang", level.alias("level"))
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))
    group = Window.partitionBy("lang")
    above = group.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = counts.select(
        "lang", "level", F.sum("good").over(above).alias("k"), F.sum("good").over(group).alias("n"),
        F.sum("bad").over(above).alias("caught"), F.sum("bad").over(group).alias("bad"))
    # A null language is not collected; counting one stratum more errs on the safe side.
    strata = F.size(F.collect_set("lang").over(Window.partitionBy())) + 1
    # Stricter cutoffs reject more, so the first test that fails ends the sequence by itself.
    safe = F.when(F.col("k") < F.col("n") * false_rejection,
                  binomial_tail(F.col("k"), F.col("n"), false_rejection) <= error / F.col("strata"))
    chosen = F.max_by("level", F.struct("caught", "level"))
    return (sums.withColumn("strata", strata)
            .where(safe & (F.col("level") > 0) & (F.col("caught") > F.col("bad") * false_rejection))
            .groupBy("lang").agg(chosen.alias("level"))
            .select("lang", F.create_map(*(x for name, c in CUTOFFS.items() for x in (
                F.lit(name), F.element_at(F.array(*map(F.lit, c)), F.col("level"))))).alias("cutoffs")))


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``measure``, ``base_failed`` and ``kept`` for every document.

    A document fails the base rules with fewer than 50 words or more than half of them in repeated
    windows. It is kept if it passes them and exceeds no cutoff of its language; a null language is a
    stratum of its own. Every input row gives one row; a repeated ``doc_id`` counts each time.
    """
    stored = new_output_dir(spark, "quality")
    measure(docs).write.parquet(stored)
    measured = spark.read.parquet(stored)
    cutoffs = choose_cutoffs(measured, labels).withColumnRenamed("lang", "_lang")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    exceeds = reduce(lambda a, b: a | b, (
        F.coalesce(value > F.element_at("cutoffs", F.lit(name)), F.lit(False)) for name, value in _measures().items()))
    return (measured.join(cutoffs, measured.lang.eqNullSafe(cutoffs["_lang"]), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~exceeds)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def keep_good(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns kept."""
    kept = judge(spark, docs, labels).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept["_kept"]), "left_semi")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge(spark, spark.read.parquet(table_path(folder, "documents")),
                 spark.read.parquet(table_path(folder, "labels")))
