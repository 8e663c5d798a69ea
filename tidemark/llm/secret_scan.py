"""Find credentials in texts: known forms by pattern, unknown ones by sliding-window entropy.

Everything is built-in Spark functions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The value follows one of the names, in any case; it counts from 6 characters on.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Greedy runs at least this long are the runs of any length that pass the length test.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# Candidates: unbroken runs of base64 and URL-safe characters that mix letters and digits.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MIXED = r"(?=.*[0-9])(?=.*[A-Za-z])"
WINDOW = 20
# Least entropy in bits of some window, by the narrowest class that holds the whole candidate.
CLASSES = (("hexadecimal", r"^[0-9A-Fa-f]+$", 3.0), ("alphanumeric", r"^[A-Za-z0-9]+$", 3.7), ("base64", r"^.+$", 3.9))
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Long mixed strings that are no secrets: UUIDs, dated or numbered slugs of plain words, documentation samples.
# Possessive repeats run in a loop; others would take one stack frame per part of a long slug.
ALLOWED = (r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^(?:[A-Za-z]++|[0-9]{1,8}+)(?:[_/-](?:[A-Za-z]++|[0-9]{1,8}+))++$", r"(?i)example|placeholder|x{6}")


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as structs (start, kind, end, match): text between matches gives the positions."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.arrays_zip(F.transform(gaps, lambda g: F.length(g)).alias("gap"), hits.alias("hit"))
    found = F.aggregate(
        F.filter(steps, lambda s: s["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>").alias("found")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + F.length(s["hit"])).alias("at"),
            F.concat(acc["found"], F.array(F.struct((acc["at"] + s["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                    (acc["at"] + s["gap"] + F.length(s["hit"])).alias("end"), s["hit"].alias("hit")))).alias("found")),
        lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>"))


def peak_entropy(text: Column) -> Column:
    """The highest Shannon entropy, in bits, of any WINDOW neighbouring characters of ``text``.

    One pass keeps a count per character of ALPHABET; a step takes in one character and lets one
    go, changing the sum of n * log2(n) by those two counts alone.
    """
    letters = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def moved(counts: Column, new: Column, old: Column) -> Column:
        """``counts`` with one more of code ``new`` and one less of ``old``; code 0, for no character, has a spare entry."""
        low, high = F.least(new, old), F.greatest(new, old)
        by = F.when(new < old, 1).otherwise(-1)
        return F.concat(F.slice(counts, 1, low), F.array(F.get(counts, low) + by), F.slice(counts, low + 2, high - low - 1),
                        F.array(F.get(counts, high) - by), F.slice(counts, high + 2, len(ALPHABET) + 1))

    def peak(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(0)
            n_new, n_old = F.get(acc["counts"], new), F.when(old > 0, F.get(acc["counts"], old)).otherwise(0)
            change = weight(n_new + 1) - weight(n_new) + weight(n_old - 1) - weight(n_old)
            return F.struct(F.when(new == old, acc["counts"]).otherwise(moved(acc["counts"], new, old)).alias("counts"),
                            (acc["sum"] + F.when(new == old, 0.0).otherwise(change)).alias("sum"),
                            # The window before this one, once it was full.
                            F.when(i >= WINDOW, F.least(acc["low"], acc["sum"])).otherwise(acc["low"]).alias("low"))

        start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("low"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda acc: F.log2(F.lit(float(WINDOW))) - F.least(acc["low"], acc["sum"]) / WINDOW)

    # Bound as a lambda's argument, the codes are made once and not again in every step.
    return F.get(F.transform(F.array(letters), peak), 0)


def _looks_random(text: Column) -> Column:
    limit = F.lit(None).cast("double")
    for _, pattern, bits in reversed(CLASSES):
        limit = F.when(text.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(~text.rlike(MIXED) | allowed, False).otherwise(peak_entropy(text) >= limit)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts per kind and all spans found.

    ``spans`` lists ``kind:start:end`` in text order; ``base_sha256`` is the digest of that list
    for the three pattern kinds alone. The entropy kind adds strings that no pattern covers.
    Null and empty texts have no spans. Other columns are ignored.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    df = df.select("doc_id", _matches(text, ASSIGN, "assign").alias("assign"), _matches(text, ACCESS, "access").alias("access"),
                   _matches(text, HEX, "hex").alias("hex"), _matches(text, CANDIDATE, "entropy").alias("candidates"))
    df = df.select("doc_id", F.filter("assign", lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= 6).alias("assign"),
                   "access", "hex", "candidates")
    df = df.select("doc_id", "assign", "access", "hex", "candidates", F.concat("assign", "access", "hex").alias("base"))
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    df = df.select("doc_id", "assign", "access", "hex", "base", free.alias("free"))
    df = df.withColumn("random", F.filter("free", lambda c: _looks_random(c["hit"])))
    return df.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                     F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.concat("base", "random")).alias("spans"),
                     F.size("random").cast("long").alias("n_entropy"))
