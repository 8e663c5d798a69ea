"""Near-duplicate classes within one large group of edited copies, against comparing every pair."""

import os
import random
from itertools import combinations

import pyarrow as pa

from tidemark.llm.near_duplicates import SIMILARITY, near_duplicates, shingle_weights, signatures, weighted_jaccard
from tidemark.session import checkpoint_root


def test_classes_of_a_large_group_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for i in range(80):
        # Made-up copies: from unchanged but for one word to too different from most others.
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(200)] = f"edit{i}x{rng.randrange(1000)}"
        texts.append(" ".join(words))
        if i % 10 == 0:
            texts.append(" ".join([*words[:-1], f"last{i}"]))
    # Other texts make what the copies share common, but not worthless.
    others = [(1000 + i, f"other{i}") for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + others, "doc_id long, text string")
    pairs = list(combinations(range(len(texts)), 2))
    similar = weighted_jaccard(*(pa.array([texts[p[side]] for p in pairs]) for side in (0, 1)), shingle_weights(docs)) >= SIMILARITY
    least = list(range(len(texts)))
    for _ in texts:
        for (a, b), linked in zip(pairs, similar):
            if linked:
                least[a] = least[b] = min(least[a], least[b])
    assert 3 < len(set(least)) < len(texts) / 2 + 10
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == dict(enumerate(least)) | {i: i for i, _ in others}


def test_every_twin_is_found_among_many_half_alike_texts(spark):
    rng = random.Random(11)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for i in range(250):
        # Made-up twins: both too different from all others by the edits they share, and each with one of its own.
        words = list(base)
        for at in rng.sample(range(5, 190, 6), 5):
            words[at] = f"edit{i}x{at}"
        texts += [" ".join([*words[:-1], f"last{i}x{side}"]) for side in range(2)]
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    runs = os.path.join(checkpoint_root(spark), "runs")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    compared = [os.path.join(runs, name) for name in set(os.listdir(runs)) - before if name.startswith("pairs-")]
    assert spark.read.schema("a binary, b binary").parquet(*compared).count() < 12 * len(texts)
    assert [i for i in range(250) if got[2 * i] != got[2 * i + 1]] == []
    assert len(set(got.values())) > 200


def test_similar_texts_of_small_buckets_are_linked_however_few_signature_values_agree(spark):
    rng = random.Random(3)
    texts = []
    for i in range(60):
        # Made-up twins of which about half the shingles agree.
        words = [f"word{i}x{at}" for at in range(120)]
        texts.append(" ".join(words))
        for at in rng.sample(range(5, 115, 5), 7):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = shingle_weights(docs)
    bands, _ = signatures(pa.array(texts), weights)
    similar = weighted_jaccard(pa.array(texts[::2]), pa.array(texts[1::2]), weights) >= 0.5
    linked = {i for i in range(60) if similar[i] and (bands[2 * i] == bands[2 * i + 1]).any()}
    assert len(linked) > 30
    got = {r.doc_id: r.class_id for r in near_duplicates(docs, similarity=0.5).collect()}
    assert {i for i in range(60) if got[2 * i] == got[2 * i + 1]} == linked
