"""Quality rules whose cutoffs provably reject few good documents.

Three shares are measured per document: symbols, capitals and repeated wording. For each
language and share, documents labelled good are the holdout: the lowest cutoff is chosen for
which the share of good documents above it is below its limit, by an exact binomial test. The
allowed error is divided over all languages and shares (Bonferroni); along one share no further
correction is needed, because the test can only get harder as the cutoff falls. A language with
too few labels to prove anything gets no cutoff. Everything is built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
SHARES = ("symbol_share", "capital_share", "repeat_share")
# At most this share of a language's good documents may be rejected, with this probability of error.
MAX_FALSE_REJECTION = 0.05
ERROR = 0.05
CUTOFF_STEP = 0.02


def _count_of(chars: str) -> Column:
    return F.length("text") - F.length(F.translate("text", chars, ""))


def measured(docs: DataFrame) -> DataFrame:
    """Counts and shares of ``docs(doc_id, lang, text)``; a null text counts as empty.

    ``n_repeat_words`` counts the words inside any three-word window that occurs more than once:
    windows are sorted by hash, equal neighbours give the repeated ones, and sorted positions
    give the words they cover, so a long text costs no more per word than a short one.
    """
    df = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("mark"))
    df = df.withColumn("words", F.filter(F.split("text", WHITE_SPACE, -1), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.select("doc_id", "lang", "mark", "words", F.size("words").cast("long").alias("n_words"),
                   F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
                   _count_of(SYMBOLS).cast("long").alias("n_symbols"), _count_of(CAPITALS).cast("long").alias("n_capitals"),
                   lines.alias("lines"))
    window = F.transform("words", lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))
    kept = ["doc_id", "lang", "mark", "n_words", "word_chars", "n_symbols", "n_capitals"]
    df = df.select(*kept, (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.array_sort(F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"))
    kept.append("n_dup_lines")
    twice = F.filter("windows", lambda x, i: (F.get("windows", i + 1)["hash"] == x["hash"])
                     | F.coalesce(F.get("windows", i - 1)["hash"] == x["hash"], F.lit(False)))
    df = df.select(*kept, F.array_sort(F.transform(twice, lambda x: x["at"])).alias("repeats"))
    covered = F.aggregate("repeats", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                          lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
                          lambda acc: acc["n"])
    df = df.select(*kept, covered.alias("n_repeat_words"))
    return df.withColumns({
        "symbol_share": F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)),
        "capital_share": F.coalesce(F.try_divide("n_capitals", "word_chars"), F.lit(0.0)),
        "repeat_share": F.coalesce(F.try_divide("n_repeat_words", "n_words"), F.lit(0.0)),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })


def _log_factorial(x: Column) -> Column:
    """ln x!, exactly up to 20 and by Stirling's series above (error under 1e-12)."""
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    return F.when(x <= 20, F.log(F.factorial(F.least(x, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X from Binomial(n, p), or 1 where k is not below the mean.

    Summed downwards from the term of k, each term from the last; terms over ten standard
    deviations below the mean are too small to change a double.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.least(k, 10 * F.sqrt(n * p) + 50).cast("int")
    zero = F.lit(0.0)
    total = F.aggregate(F.sequence(F.lit(0), steps), F.struct(zero.alias("sum"), F.lit(1.0).alias("term")),
                        lambda acc, i: F.struct((acc["sum"] + acc["term"]).alias("sum"),
                                                (acc["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term")),
                        lambda acc: acc["sum"])
    return F.when(k < n * p, F.least(F.lit(1.0), top * total)).otherwise(1.0)


def choose_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """``(lang, share, cutoff)``: the lowest safe cutoff per language and share, where there is one."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    shares = F.explode(F.array(*(F.struct(F.lit(s).alias("share"), F.col(s).alias("value")) for s in SHARES))).alias("s")
    # Good documents per language, share and grid cell: a small table whatever the number of labels.
    cells = (measures.join(good, "doc_id").select("lang", shares)
             .groupBy("lang", "s.share", F.ceil(F.col("s.value") / CUTOFF_STEP).cast("int").alias("cell")).agg(F.count("*").alias("n")))
    tables = cells.groupBy("lang", "share").agg(F.sum("n").alias("n"), F.collect_list(F.struct("cell", "n")).alias("cells"))
    tests = tables.crossJoin(F.broadcast(tables.agg(F.count("*").alias("tests"))))
    tests = tests.select("lang", "share", "n", "tests", "cells", F.explode(F.sequence(F.lit(1), F.lit(round(1 / CUTOFF_STEP)))).alias("at"))
    above = F.aggregate(F.filter("cells", lambda c: c["cell"] > F.col("at")), F.lit(0).cast("long"), lambda acc, c: acc + c["n"])
    tests = tests.select("lang", "share", "n", "tests", "at", above.alias("rejected"))
    safe = binomial_tail(F.col("rejected"), F.col("n"), MAX_FALSE_REJECTION / len(SHARES)) <= ERROR / F.col("tests")
    return tests.where(safe).groupBy("lang", "share").agg((F.min("at") * CUTOFF_STEP).alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the rules it broke.

    ``docs`` has doc_id, lang and text; ``labels`` doc_id and quality (1: good). A document is
    kept if it has 50 words or more, at most half of them repeated, and no share above its
    language's cutoff. Documents without language form a group of their own. Null and empty texts have no words and
    fail; rows given twice are returned twice; other columns are ignored. ``mark`` is the hash of
    the text, to tell rows with the same doc_id apart.
    """
    measures = written(measured(docs), "measures")
    rules = choose_cutoffs(measures, labels).groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("share", "cutoff"))).alias("cutoffs"))
    rules = written(rules.withColumnRenamed("lang", "rule_lang"), "cutoffs")
    df = measures.join(F.broadcast(rules), F.col("lang").eqNullSafe(F.col("rule_lang")), "left")
    broken = F.filter(F.array(*(F.when(F.col(s) > F.col("cutoffs")[s], F.lit(s)) for s in SHARES)), lambda x: x.isNotNull())
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     (~F.col("base_failed") & (F.size(broken) == 0)).alias("kept"), broken.alias("rules_broken"), "mark")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that quality_verdicts keeps, with all their columns."""
    rejected = (quality_verdicts(docs, labels).where("NOT kept").select(F.col("doc_id").alias("rejected_id"), F.col("mark").alias("rejected_mark")).distinct())
    same = [F.col("doc.doc_id").eqNullSafe(F.col("rejected_id")), F.xxhash64("doc.text") == F.col("rejected_mark")]
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return whole.join(rejected.hint("merge"), reduce(Column.__and__, same), "left_anti").select("doc.*")
