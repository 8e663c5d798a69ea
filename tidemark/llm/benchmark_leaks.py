"""Find benchmark items inside training documents, word for word or edited.

The rare runs of SEED_WORDS words of an item are its seeds, so an edited copy is found by any of them that
the edits left whole. Stock phrases that far more items hold than its other runs, such as "which of the
following is", are no seeds: each place with one would have to be compared with all those items. Wherever a document holds a seed, the item is aligned with the text
around it by Smith-Waterman over words, so replaced, missing or added words only lower the
score. Places that hold too few of the item's words to reach the least score are not aligned. The
benchmark is read in blocks of bounded size, each shipped to the tasks that scan the documents;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.word_hashing import PUNCTUATION, Words, hash_words, shingles, text_slices

SEED_WORDS = 4
MIN_SCORE = 0.5
# A run is common if it is in more than this many times as many items as the item's median run.
COMMON = 8
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1
# Seeds whose offset between document and item falls in one such bucket share an alignment.
OFFSET_BUCKET = 16
CELLS = 2_000_000
# Pairs of a place in a text and an equal seed that are handled at once.
SEED_PAIRS = 1_000_000


def rare_runs(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which runs of words, given by hash and item, are seeds: at least half of each item's, and all that are not common."""
    if not len(rows):
        return np.zeros(0, dtype=bool)
    _, run = np.unique(hashes, return_inverse=True)
    held = np.unique(np.stack([run, rows], axis=1), axis=0)
    items = np.bincount(held[:, 0])[run]
    order = np.lexsort((items, rows))
    found, first, times = np.unique(rows[order], return_index=True, return_counts=True)
    median = items[order][first + times // 2]
    return items <= COMMON * median[np.searchsorted(found, rows)]


class Items:
    """A block of benchmark items: their words, and a filtered look-up from seed hash to item."""

    def __init__(self, texts: list[str]):
        self.words: Words = hash_words(pa.array(texts, pa.string()), PUNCTUATION)
        hashes, rows, firsts = shingles(self.words, SEED_WORDS)
        rare = rare_runs(hashes, rows)
        hashes, rows, firsts = hashes[rare], rows[rare], firsts[rare]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.rows = hashes[order], rows[order]
        self.at = (firsts - self.words.bounds[:-1][rows])[order]
        self.filter = np.zeros(1 << 22, dtype=bool)
        self.filter[self.hashes & np.uint64(len(self.filter) - 1)] = True

    def find(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs (index into ``hashes``, index into the seeds) of equal hashes, about SEED_PAIRS at a time."""
        near = np.flatnonzero(self.filter[hashes & np.uint64(len(self.filter) - 1)])
        low = np.searchsorted(self.hashes, hashes[near], side="left")
        times = np.searchsorted(self.hashes, hashes[near], side="right") - low
        near, low, times = near[times > 0], low[times > 0], times[times > 0]
        parts = np.flatnonzero(np.diff(np.cumsum(times) // SEED_PAIRS)) + 1
        for near, low, times in zip(*(np.split(part, parts) for part in (near, low, times))):
            yield np.repeat(near, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of each padded item row in its window row, and where it ends.

    Padding is 0 in items and 1 in windows, so it never matches. Runs over item words; each step
    handles all windows at once, carrying gaps along the window with a running maximum.
    """
    slope = -GAP * np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), windows.shape[1] + 1), dtype=np.int32)
    best, end = np.zeros(len(items), dtype=np.int32), np.zeros(len(items), dtype=np.int64)
    for k in range(items.shape[1]):
        step = np.where(windows == items[:, k:k + 1], MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + step)
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        top = row.argmax(axis=1)
        score = row[np.arange(len(row)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
    return best, end


def _scored(words: Words, items: Items, found: np.ndarray, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Those of the places ``found`` (text, item, offset bucket) whose alignment reaches ``min_score``, its score and end word."""
    lengths = np.diff(items.words.bounds)[found[:, 1]]
    # Windows of like length are aligned together.
    found, lengths = found[np.argsort(lengths, kind="stable")], np.sort(lengths)
    scores, ends = np.zeros(len(found)), np.zeros(len(found), dtype=np.int64)
    first = 0
    while first < len(found):
        longest = int(lengths[min(first + 4096, len(found)) - 1])
        last = min(len(found), first + 4096, first + max(1, CELLS // (2 * longest + 3 * OFFSET_BUCKET)))
        part, width = found[first:last], int(lengths[last - 1])
        margin = OFFSET_BUCKET // 2 + width // 4
        item_at = items.words.bounds[:-1][part[:, 1]][:, None] + np.arange(width)
        inside = np.arange(width) < lengths[first:last][:, None]
        item_words = np.where(inside, items.words.hashes[np.minimum(item_at, len(items.words.hashes) - 1)], np.uint64(0))
        begin = words.bounds[:-1][part[:, 0]] + part[:, 2] * OFFSET_BUCKET - margin
        window_at = begin[:, None] + np.arange(width + OFFSET_BUCKET + 2 * margin)
        inside = (window_at >= words.bounds[:-1][part[:, 0]][:, None]) & (window_at < words.bounds[1:][part[:, 0]][:, None])
        window = np.where(inside, words.hashes[np.clip(window_at, 0, len(words.hashes) - 1)], np.uint64(1))
        # No alignment matches more words than the window holds of the item.
        held = sum((window == item_words[:, k:k + 1]).any(axis=1).astype(np.int64) for k in range(width))
        likely = np.flatnonzero(held / lengths[first:last] >= min_score)
        best, end = align(item_words[likely], window[likely])
        scores[first + likely] = best / (MATCH * lengths[first + likely])
        ends[first + likely] = begin[likely] + end - words.bounds[:-1][part[likely, 0]]
        first = last
    reached = scores >= min_score
    return found[reached], scores[reached], ends[reached]


def _leaks(texts: pa.Array, items: Items, min_score: float) -> tuple[np.ndarray, ...]:
    """Text index, item index, score and end word of the best alignment of each pair found."""
    words = hash_words(texts, PUNCTUATION)
    hashes, rows, firsts = shingles(words, SEED_WORDS)
    parts = []
    for at, seed in items.find(hashes):
        row, item = rows[at], items.rows[seed]
        bucket = (firsts[at] - words.bounds[:-1][row] - items.at[seed]) // OFFSET_BUCKET
        places = np.stack([row, item, bucket], axis=1)
        parts.append(_scored(words, items, np.unique(places, axis=0) if len(places) else places, min_score))
    found, scores, ends = (np.concatenate(part) for part in zip(*parts))
    order = np.lexsort((-scores, found[:, 1], found[:, 0]))
    pairs = found[order, :2]
    first_of_pair = np.ones(len(order), dtype=bool)
    first_of_pair[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    order = order[first_of_pair]
    return found[order, 0], found[order, 1], scores[order], ends[order]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Benchmark ids and texts in blocks of at most BLOCK_ITEMS items and about BLOCK_CHARS."""
    ids, texts, chars = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        chars += len(row.text)
        if len(ids) == BLOCK_ITEMS or chars >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rows ``(doc_id, item_id, score, end_word)``: benchmark items found in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``score`` is the best local
    alignment score as a share of that of a full copy (1.0: word for word); ``end_word`` is the
    number of the document's words up to the end of it. Null and empty texts match nothing;
    equal items or rows each get their own rows; other columns are ignored. A copy in which no
    SEED_WORDS words in a row are unchanged, stock phrases aside, is not found. Items under
    SEED_WORDS words are found only where the document holds nothing else.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, score double, end_word bigint")
    found = []
    for ids, texts in _blocks(benchmark.select("item_id", "text").where("trim(text) <> ''")):
        items = Items(texts)
        item_ids = pa.array(ids)

        def search(batches: Iterator[pa.RecordBatch], items: Items = items, item_ids: pa.Array = item_ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, part in text_slices(batch.column(1)):
                    row, item, score, end = _leaks(part, items, min_score)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + row)), item_ids.take(pa.array(item)), pa.array(score), pa.array(end)],
                        ["doc_id", "item_id", "score", "end_word"])

        found.append(docs.mapInArrow(search, schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)
