"""The secret scan against a plain Python version, and on very long unbroken strings."""

import collections
import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from tidemark.llm.secret_scan import ALPHABET, WINDOW, peak_entropy, scan_secrets

KINDS = [("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
         ("access", re.compile(r"AKIA[A-Z0-9]+"), 20), ("hex", re.compile(r"[0-9a-f]+"), 24)]


def plain_scan(text):
    """Counts per kind and the digest of all spans, by scanning the text kind by kind."""
    counts, spans = [], []
    for order, (kind, pattern, least) in enumerate(KINDS):
        hits = [m for m in pattern.finditer(text) if len(m.group(m.lastindex or 0)) >= least]
        counts.append(len(hits))
        spans += [(m.start(), order, m.end(), kind) for m in hits]
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    return *counts, hashlib.sha256(joined.encode()).hexdigest()


def test_known_forms_match_a_plain_scan(spark):
    # Credentials made up for this test, between text that ends, opens and touches them.
    parts = ["password", "Token", "api_key", "APIKEY", " = ", ": ", '"', "'", "hunter2hunter", "abc", "é", "😀", "AKIA", "A1B2C3D4E5F6G7H8I9", "\n", " ",
             "deadbeefdeadbeefdeadbeef", "0123456789abcdef", "-", "."]
    rng = random.Random(7)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(400)] + [None, ""]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in rows} == {i: plain_scan(t or "") for i, t in enumerate(texts)}


def test_window_entropy_matches_counting_every_window(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(ALPHABET[:rng.randint(2, 66)]) for _ in range(rng.randint(WINDOW, 70))) for _ in range(150)]

    def peak(text):
        windows = (collections.Counter(text[i:i + WINDOW]) for i in range(len(text) - WINDOW + 1))
        return max(-sum(n / WINDOW * math.log2(n / WINDOW) for n in counts.values()) for counts in windows)

    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", peak_entropy(F.col("text")).alias("peak")).collect()
    assert all(abs(r["peak"] - peak(r["text"])) < 1e-9 for r in found)


def test_very_long_unbroken_strings(spark):
    # An embedded image and an endless slug, both made up.
    rng = random.Random(9)
    image, slug = "".join(rng.choice(ALPHABET) for _ in range(100_000)), "/".join(["word", "12"] * 150_000)
    rows = scan_secrets(spark.createDataFrame([(1, image), (2, slug)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert "entropy:0:100000" in rows[0]["spans"] and rows[1]["spans"] == ""
