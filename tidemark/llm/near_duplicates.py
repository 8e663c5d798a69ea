"""Find near-duplicate documents by weighted MinHash over TF-IDF shingles.

1. Count in how many distinct texts each five-word shingle occurs, in a sketch of fixed size, and
   weigh shingles by frequency in the text times inverse document frequency. The rarest shingle
   weighs at most WEIGHT_RATIO times the most common one, so that what a large group of copies
   shares still counts, and its near copies are found like those of a single text.
2. Draw a signature per text by improved consistent weighted sampling (Ioffe, 2010): two texts
   agree on a value with a probability equal to their weighted Jaccard similarity.
3. Bucket texts by bands of the signature. In small buckets every two texts are compared; in
   larger ones all are compared with the bucket's most central text, the one that shares most
   buckets with others, which for edited copies is their common original.
4. Keep pairs whose exact weighted Jaccard similarity reaches the threshold, and join them into
   classes.
5. Find all other links between the texts of large buckets by their rarest shingles. Texts that are
   similar enough share one of those that make up the rarest fifth of their weight (at a threshold of
   0.8), and what follows it in both is heavy enough for the overlap they need. So no link is lost,
   while texts that only have a common passage, or many edits of their own, never meet. Each text is
   first compared with the one that has the fewest edits of its own; then all pairs of texts that are
   still in different classes are.

Words are compared without case and punctuation. Exact copies are one text throughout, so a
text copied a million times is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import map_batches, written
from tidemark.llm.word_hashing import PUNCTUATION, hash_words, mix, shingles, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# With 12 bands of 3 values, a pair of similarity 0.8 shares no band once in 5,000 times.
BANDS = 12
BAND_ROWS = 3
# Document frequencies are counted in this many hash buckets, whatever the size of the corpus.
FREQUENCY_BUCKETS = 1 << 16
# At this ratio, weights move a similarity near the threshold by about 0.02 where edits are rare and the rest is common.
WEIGHT_RATIO = 1.25
SMALL_BUCKET = 8
# Shingles are ordered by how many texts of large buckets hold them, counted in this many hash buckets.
ORDER_BUCKETS = 1 << 18
# Texts meet only others of a fitting size; the sizes that fit one text span this many classes.
SIZE_CLASSES = 10
# A similarity of 0.8 makes 29 of 36 values agree on average in a shared bucket, and hardly ever fewer than 18. Pairs
# below are not compared at once; if they are similar all the same, their rarest shingles bring them together.
MIN_EQUAL_SHARE = 18 / 36


def _gamma_quantiles(size: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution."""
    x = np.linspace(0, 30, 300_001)
    return np.interp((np.arange(size) + 0.5) / size, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles(1 << 13)
_LOG_GAMMA = np.log(_GAMMA)


def _weighted_shingles(texts: pa.Array, weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text index (ascending), shingle hash and weight."""
    hashes, rows, _ = shingles(hash_words(texts, PUNCTUATION), SHINGLE_WORDS)
    order = np.lexsort((hashes, rows)) if len(texts) > 1 else np.argsort(hashes)
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    firsts = np.flatnonzero(new)
    hashes, rows = hashes[firsts], rows[firsts]
    times = np.diff(np.append(firsts, len(new)))
    if weights is None:
        return rows, hashes, times
    return rows, hashes, (times * weights[hashes % np.uint64(len(weights))]).astype(np.float32)


def shingle_frequencies(texts: DataFrame, buckets: int) -> tuple[np.ndarray, int]:
    """In how many of the distinct ``texts`` the shingles of each of ``buckets`` hash buckets occur, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(buckets, dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, part in text_slices(batch.column(0)):
                _, hashes, _ = _weighted_shingles(part, None)
                counts += np.bincount((hashes % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], n))],
                                         ["bucket", "documents"])

    # At most one row per bucket and one more, however large the corpus.
    rows = (texts.select("text").mapInArrow(count, "bucket long, documents long")
            .groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow())
    bucket, documents = rows["bucket"].to_numpy(), rows["documents"].to_numpy()
    frequencies = np.zeros(buckets, dtype=np.int64)
    frequencies[bucket[bucket >= 0]] = documents[bucket >= 0]
    return frequencies, int(documents[bucket < 0].sum())


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Weight of each of the FREQUENCY_BUCKETS shingle hash buckets, from 1 (in all of the distinct ``texts``) to WEIGHT_RATIO."""
    frequencies, total = shingle_frequencies(texts, FREQUENCY_BUCKETS)
    rarity = np.log(np.maximum(total / np.maximum(frequencies, 1), 1)) / np.log(max(total, 2))
    return (1 + (WEIGHT_RATIO - 1) * rarity).astype(np.float32)


def signatures(texts: pa.Array, weights: np.ndarray) -> tuple[list[np.ndarray | None], list[bytes | None]]:
    """BANDS hashes per text, and one byte of each value of its signature; none for a text without words."""
    out: list[np.ndarray | None] = [None] * len(texts)
    marks: list[bytes | None] = [None] * len(texts)
    for first, part in text_slices(texts):
        rows, hashes, w = _weighted_shingles(part, weights)
        if not len(rows):
            continue
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        log_w = np.log(w)
        bands = np.zeros((BANDS, len(starts)), dtype=np.uint64)
        values = np.zeros((BANDS * BAND_ROWS, len(starts)), dtype=np.uint8)
        for k in range(BANDS * BAND_ROWS):
            # Per shingle and value: r and c from Gamma(2, 1), b uniform; the least a wins (Ioffe, algorithm 1).
            z = mix_seed(hashes, k)
            r_at = z & np.uint64(8191)
            r = _GAMMA[r_at]
            log_c = _LOG_GAMMA[(z >> np.uint64(13)) & np.uint64(8191)]
            b = ((z >> np.uint64(26)) & np.uint64(65535)).astype(np.float32) / np.float32(65536)
            t = np.floor(log_w / r + b)
            log_a = log_c - r * (t - b) - r
            # The value and the identity (shingle, t) of the winner travel in one integer.
            level = (np.clip(log_a + 100, 0, 127) * np.float32(1 << 25)).astype(np.uint64)
            mark = ((z >> np.uint64(32)) ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1))) & np.uint64(0xFFFFFFFF)
            best = np.minimum.reduceat((level << np.uint64(32)) | mark, starts)
            values[k] = best & np.uint64(0xFF)
            bands[k // BAND_ROWS] = mix(bands[k // BAND_ROWS] ^ (best & np.uint64(0xFFFFFFFF)) + np.uint64(k + 1))
        for row, hashed, mark in zip(rows[starts], bands.T.view(np.int64), values.T):
            out[first + row], marks[first + row] = hashed, mark.tobytes()
    return out, marks


def mix_seed(hashes: np.ndarray, k: int) -> np.ndarray:
    """An independent hash of each shingle for the ``k``-th value of the signature."""
    values = (hashes ^ np.uint64((k + 1) * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(0x9FB21C651E98DF25)
    return (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def weighted_jaccard(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts at each index; 0 if neither has words."""
    out = np.zeros(len(left))
    for first, part in text_slices(left):
        n = len(part)
        for begin, other in text_slices(right.slice(first, n)):
            rows_a, a, weight_a = _weighted_shingles(part.slice(begin, len(other)), weights)
            rows_b, b, weight_b = _weighted_shingles(other, weights)
            keys_a, keys_b = (mix(h + mix(r.astype(np.uint64) + np.uint64(1))) for h, r in ((a, rows_a), (b, rows_b)))
            _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            shared = np.bincount(rows_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), len(other))
            total = np.bincount(rows_a, weight_a, len(other)) + np.bincount(rows_b, weight_b, len(other)) - shared
            out[first + begin:first + begin + len(other)] = shared / np.where(total > 0, total, 1)
    return out


def rarest_shingles(texts: pa.Array, weights: np.ndarray, frequencies: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """The shingles of which a text must share one with every text that is similar enough.

    Returns text index, shingle hash, the text's weight, and the greatest weight of a similar text
    that shares this shingle but none before it.
    """
    found = []
    for first, part in text_slices(texts):
        rows, hashes, w = _weighted_shingles(part, weights)
        order = np.lexsort((hashes, frequencies[hashes % np.uint64(len(frequencies))], rows))
        hashes, w = hashes[order], w[order].astype(np.float64)
        size = np.bincount(rows, w, len(part))
        ends = np.cumsum(size)
        # From each shingle to the end of its text: the most that two texts can share if this is their first common one.
        rest = ends[rows] - np.cumsum(w) + w
        # Overlap o and weights s, t give the similarity o / (s + t - o). The margin is for rounding.
        reach = rest * (1 + similarity) / similarity * (1 + 1e-6) - size[rows]
        keep = reach >= similarity * size[rows]
        found.append((first + rows[keep], hashes[keep].view(np.int64), size[rows[keep]], reach[keep]))
    return tuple(np.concatenate(columns) for columns in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))


def _buckets(signed: DataFrame) -> DataFrame:
    """Rows ``(key, marks, bucket, n)`` of ``signed(key, marks, bands)`` in buckets of ``n`` texts, two or more."""
    rows = signed.select("key", "marks", F.posexplode("bands").alias("band", "value")).select("key", "marks", F.xxhash64("band", "value").alias("bucket"))
    return rows.join(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket")


def _pairs(buckets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of text keys to compare: all pairs of small buckets, and each text of a large one with the most central."""
    small = (buckets.where(F.col("n") <= SMALL_BUCKET).groupBy("bucket").agg(F.array_sort(F.collect_list("key")).alias("keys"))
             .select("keys", F.posexplode("keys").alias("at", "a"))
             .select("a", F.explode(F.slice("keys", F.col("at") + 2, F.lit(SMALL_BUCKET))).alias("b")))
    text = F.struct("key", "marks")
    large = buckets.where(F.col("n") > SMALL_BUCKET)
    central = (large.join(buckets.groupBy("key").agg(F.sum("n").alias("score")), "key")
               .groupBy("bucket").agg(F.max(F.struct("score", "key", "marks")).alias("top"))
               .select("bucket", F.struct("top.key", "top.marks").alias("b")))
    large = large.join(central, "bucket").select(text.alias("a"), "b").where("a.key <> b.key")

    def alike(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left, right = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint8).reshape(-1, BANDS * BAND_ROWS) for c in batch.columns[2:])
        keep = pa.array((left == right).mean(axis=1) >= MIN_EQUAL_SHARE)
        yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(keep)

    # Only texts of large buckets meet again by their rarest shingles, so only their pairs may be judged by signature.
    large = large.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"),
                         F.col("a.marks").alias("left"), F.col("b.marks").alias("right"))
    return small.unionByName(map_batches(large.dropDuplicates(["a", "b"]), alike, "a binary, b binary")).distinct()


def _rarest_of_each(texts: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Rows ``(key, shingle, size, reach)`` with the rarest_shingles of ``texts(key, text)``, rare among these texts."""
    frequencies, _ = shingle_frequencies(texts, ORDER_BUCKETS)

    def rarest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, *columns = rarest_shingles(batch.column(1), weights, frequencies, similarity)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], ["key", "shingle", "size", "reach"])

    return map_batches(texts.select("key", "text"), rarest, "key binary, shingle long, size double, reach double")


def _of_several_classes(rarest: DataFrame, components: DataFrame) -> DataFrame:
    """``rarest`` with each text's ``component``, for shingles that texts of different ones hold."""
    placed = rarest.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    several = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(several.select("shingle"), "shingle")


_FITTING_PAIR = "x.component <> y.component AND x.size <= y.reach AND y.size <= x.reach"


def _ordered_pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _pairs_with_plainest(placed: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each text with the one that has the least of its own among those that share a rare shingle."""
    text = F.struct("key", "component", "size", "reach")
    plainest = placed.groupBy("shingle").agg(F.max(F.struct((F.col("reach") / F.col("size")).alias("share"), text.alias("y"))).getField("y").alias("y"))
    return _ordered_pairs(placed.select("shingle", text.alias("x")).join(plainest, "shingle").where(_FITTING_PAIR))


def _remaining_pairs(placed: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``(a, b)`` of texts of different classes that can be similar enough."""
    step = max(-float(np.log(similarity)) / SIZE_CLASSES, 1e-3)

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / F.lit(step))

    # The lighter text of a pair waits in the class of its size, the heavier one looks in all classes that fit it.
    waiting = placed.where("reach >= size").select("*", F.lit(False).alias("looks"), size_class(F.col("size")).alias("class"))
    classes = F.sequence(size_class(F.col("size") * (similarity * (1 - 1e-6))), size_class(F.least("size", "reach")))
    looking = placed.select("*", F.lit(True).alias("looks"), F.explode(classes).alias("class"))
    met = written(waiting.unionByName(looking), "size-classes")
    largest = (met.groupBy("shingle", "class", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle", "class").agg(F.max(F.struct("n", "component")).getField("component").alias("largest")))
    # Of two texts of different classes, one at least is outside the largest class.
    outside = met.join(largest, ["shingle", "class"]).where("component <> largest").drop("largest")
    return _ordered_pairs(outside.alias("x").join(met.alias("y"), ["shingle", "class"]).where(f"x.looks <> y.looks AND {_FITTING_PAIR}"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row ``(doc_id, class_id)`` per row of ``docs(doc_id, text)``.

    ``class_id`` is the least doc_id among documents connected by pairs of texts whose
    weighted Jaccard similarity is at least ``similarity``. Rows whose texts are equal but for case share a class; a null
    text counts as empty. Null doc_ids get a row too, and a class of only such rows has a null class_id.
    Texts under five words are one shingle. Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    docs = docs.withColumn("key", F.unhex(F.md5("text")))
    rows = written(docs.select("doc_id", "key"), "rows")
    texts = written(docs.select("key", "text").dropDuplicates(["key"]), "texts")
    weights = shingle_weights(texts)

    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bands, marks = signatures(batch.column(1), weights)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                                         ["key", "bands", "marks"])

    signed = map_batches(texts.select("key", "text"), sign, "key binary, bands array<bigint>, marks binary")
    signed = written(signed.where("bands IS NOT NULL"), "signatures")

    def verify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keep = pa.array(weighted_jaccard(batch.column(2), batch.column(3), weights) >= similarity)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(keep)

    def similar(pairs: DataFrame) -> DataFrame:
        with_texts = (pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))
        return written(map_batches(with_texts.select("a", "b", "text_a", "text_b"), verify, "a binary, b binary"), "links")

    def joined(components: DataFrame, pairs: DataFrame) -> DataFrame:
        links = similar(written(pairs, "pairs"))
        return connected_components(links.unionByName(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    buckets = written(_buckets(signed), "buckets")
    components = connected_components(similar(written(_pairs(buckets), "pairs")))
    crowded = written(texts.join(buckets.where(F.col("n") > SMALL_BUCKET).select("key").distinct(), "key", "left_semi"), "crowded-texts")
    rarest = written(_rarest_of_each(crowded, weights, similarity), "rarest-shingles")
    components = joined(components, _pairs_with_plainest(_of_several_classes(rarest, components)))
    components = joined(components, _remaining_pairs(written(_of_several_classes(rarest, components), "several-classes"), similarity))
    least_ids = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    grouped = (least_ids.join(components.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "doc_id", F.coalesce("component", "key").alias("component")))
    classes = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    labelled = grouped.join(classes, "component").select("key", "class_id")
    return rows.join(labelled, "key").select("doc_id", "class_id")
