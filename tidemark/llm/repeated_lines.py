"""Delete passages of whole lines that an earlier document, or the same one, already holds.

Lines are compared by hash. For every run of lines of at least PASSAGE_WORDS words (the shortest
one from each line on), the least of the fingerprints inside it is selected, as in winnowing
(Schleimer et al., 2003): a repeated passage that long always shares a selected fingerprint. A
fingerprint is the hash of the shortest run of at least FINGERPRINT_WORDS words. Each later
occurrence is matched with the first one in the corpus, the match is extended line by line both
ways, and the lines it covers are deleted from the later place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, written
from tidemark.llm.word_hashing import mix, power_tables

PASSAGE_WORDS = 50
FINGERPRINT_WORDS = 25


def _line_hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def _line_words(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != "")))


def _run_ends(words: np.ndarray, at_least: int) -> np.ndarray:
    """For each line, the end of the shortest run from it with ``at_least`` words; len + 1 if none."""
    sums = np.append(0, np.cumsum(words))
    return np.searchsorted(sums, sums[:-1] + at_least, side="left")


def select_fingerprints(lines: np.ndarray, words: np.ndarray, passage: int = PASSAGE_WORDS,
                        fingerprint: int = FINGERPRINT_WORDS) -> list[tuple[int, int, int]]:
    """Selected fingerprints ``(hash, first line, end line)`` of one text; blank lines don't count."""
    places = np.flatnonzero(words)
    n, words = len(places), words[places]
    inner, outer = _run_ends(words, fingerprint), _run_ends(words, passage)
    starts = np.flatnonzero(outer <= n)
    if not len(starts):
        return []
    powers, inverses = power_tables(n + 1)
    sums = np.append(np.uint64(0), np.cumsum(mix(lines[places].view(np.uint64)) * powers[:n]))
    hashes = mix((sums[np.minimum(inner, n)] - sums[:-1]) * inverses[:n]).view(np.int64).tolist()
    ends = inner.tolist()
    chosen = {min((at for at in range(start, end) if ends[at] <= end), key=lambda at: (hashes[at], -at))
              for start, end in zip(starts.tolist(), outer[starts].tolist())}
    return [(hashes[at], int(places[at]), int(places[ends[at] - 1]) + 1) for at in sorted(chosen)]


def _extend(a: np.ndarray, b: np.ndarray, i: int, j: int, same: bool) -> tuple[int, int]:
    """The widest run of ``a`` around ``i`` that equals ``b`` around ``j``.

    In the same text, ``j`` comes first and the run goes back no further than to it, so the lines that it repeats stay.
    """
    back = min(i, j, i - j) if same else min(i, j)
    differ = np.flatnonzero(a[i - back:i][::-1] != b[j - back:j][::-1])
    start = i - (int(differ[0]) if len(differ) else back)
    ahead = min(len(a) - i, len(b) - j)
    differ = np.flatnonzero(a[i:i + ahead] != b[j:j + ahead])
    return start, i + (int(differ[0]) if len(differ) else ahead)


def repeated_spans(own: np.ndarray, other: np.ndarray, matches: list[tuple[int, int, int]], same: bool) -> list[tuple[int, int]]:
    """Lines of ``own`` that repeat lines of ``other``, from matches ``(line, end line, line in other)``.

    A match inside a run already found at the same distance adds nothing, so each run is compared once.
    """
    spans: set[tuple[int, int]] = set()
    runs: dict[int, int] = {}
    for line, end, first in sorted(matches):
        if end <= runs.get(line - first, 0):
            continue
        start, stop = _extend(own, other, line, first, same)
        runs[line - first] = stop
        # Blank lines may differ in number inside a match.
        spans.add((start, max(stop, end)))
    return sorted(spans)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, plus ``deleted_lines`` (long).

    The first occurrence by doc_id, then line, stays. Any repeat of 50 or more words of whole
    lines is found; what is deleted is at least 25 words long. Rows equal in doc_id and text
    count as one document and get the same result; null doc_ids come first. A null text stays
    null, an empty one empty. All other columns are kept; an input column ``deleted_lines`` is
    replaced.
    """
    docs = docs.drop("deleted_lines")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    mark = F.xxhash64("text")
    lines = written(docs.where("text IS NOT NULL").select("doc_id", mark.alias("mark"), _line_hashes(F.col("text")).alias("lines"),
                                                          _line_words(F.col("text")).alias("words")), "lines")

    def fingerprints(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, words = batch.column(2), batch.column(3)
        rows, found = [], []
        for row in range(batch.num_rows):
            new = select_fingerprints(np.asarray(hashes[row].values), np.asarray(words[row].values))
            rows += [row] * len(new)
            found += new
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), batch.column(1).take(pa.array(rows, pa.int64())),
                                          *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "mark", "hash", "line", "line_end"])

    marks = written(map_batches(lines, fingerprints, f"doc_id {id_type}, mark bigint, hash bigint, line bigint, line_end bigint")
                    .distinct(), "fingerprints")
    firsts = (marks.groupBy("hash").agg(F.min(F.struct("doc_id", "mark", "line")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("hash", "first.*").toDF("hash", "first_id", "first_mark", "first_line"))
    matches = marks.join(firsts, "hash").where(~(F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark"))
                                                 & (F.col("line") == F.col("first_line"))))
    # One row per pair of texts, so that each pair carries its lines once; its matches are at most the lines of the text.
    pairs = (matches.groupBy("doc_id", "mark", "first_id", "first_mark")
             .agg(F.collect_list(F.struct("line", "line_end", "first_line")).alias("matches")))
    own = lines.select("doc_id", "mark", F.col("lines").alias("own")).dropDuplicates(["doc_id", "mark"])
    other = own.toDF("first_id", "first_mark", "other")

    def alike(left: DataFrame, right: DataFrame, doc: str, key: str) -> Column:
        return left[doc].eqNullSafe(right[doc]) & (left[key] == right[key])

    pairs = pairs.join(own, alike(pairs, own, "doc_id", "mark")).select(pairs["*"], "own")
    pairs = pairs.join(other, alike(pairs, other, "first_id", "first_mark")).select(pairs["*"], "own", "other")

    def extend(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        matches, own, other, same = batch.columns[2:]
        rows, spans = [], []
        for row in range(batch.num_rows):
            found = repeated_spans(np.asarray(own[row].values), np.asarray(other[row].values),
                                   list(zip(*(part.to_pylist() for part in matches[row].values.flatten()))), same[row].as_py())
            rows += [row] * len(found)
            spans += found
        starts, ends = zip(*spans) if spans else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), batch.column(1).take(pa.array(rows, pa.int64())),
                                          pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["doc_id", "mark", "start", "end"])

    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("mark") == F.col("first_mark"))
    spans = map_batches(pairs.select("doc_id", "mark", "matches", "own", "other", same.alias("same")),
                        extend, f"doc_id {id_type}, mark bigint, start bigint, end bigint")
    # A document has at most one span per line, so its list is bounded by the document.
    cuts = spans.distinct().groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    cuts = written(cuts.toDF("cut_id", "cut_mark", "cuts"), "cuts")
    body = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    # Always a merge join: how many documents need cuts grows with the corpus, so a broadcast would not last.
    joined = docs.select(body, mark.alias("mark")).join(
        cuts.hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("mark") == F.col("cut_mark")), "left")
    parts = F.split("doc.text", "\n", -1)
    left = F.filter(parts, lambda _, at: ~F.exists("cuts", lambda cut: (at >= cut["start"]) & (at < cut["end"])))
    text = F.when(F.col("cuts").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    deleted = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(parts) - F.size(left)).cast("long")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns), deleted.alias("deleted_lines"))
