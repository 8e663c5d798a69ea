"""Byte-level BPE token ids of whole documents, and the bytes back from ids.

Texts are first cut into words, numbers, runs of signs and runs of white space, and byte pairs
are merged only within such a piece. The cuts are found for many texts at once, without a
regular expression: every character becomes a symbol, every symbol a function from the state
before it to the state after it. Composing functions is associative, so a prefix scan gives all
states in a few array passes, and a symbol's state tells whether a piece starts there.

The functions that can arise are few, so each is a small number and composing two is a look-up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tidemark.llm.word_hashing import mix, power_tables, text_slices

CACHED_PIECES = 400_000
SHORT_PIECE_BYTES = 64
NO_RANK = (1 << 31) - 1

# Symbols: what a character is, with a look at the ones behind it.
# SHORT and LONG are apostrophes before one of s t m d, and before one of re ve ll.
# SPACE and BLANK are the last white space before another character; GAP is all other white space.
END, LETTER, NUMBER, SIGN, SHORT, LONG, GAP, SPACE, BLANK = range(9)
# States: what the characters so far leave open.
FREE, IN_WORD, IN_NUMBER, IN_SIGNS, IN_GAP, AFTER_SPACE, TWO_LEFT, ONE_LEFT = range(8)

# Per symbol: the state it leads to, other states for some states before it, and the states in which it opens no piece.
RULES = {
    END: (FREE, {}, ()),
    LETTER: (IN_WORD, {TWO_LEFT: ONE_LEFT, ONE_LEFT: FREE}, (IN_WORD, AFTER_SPACE, TWO_LEFT, ONE_LEFT)),
    NUMBER: (IN_NUMBER, {}, (IN_NUMBER, AFTER_SPACE)),
    SIGN: (IN_SIGNS, {}, (IN_SIGNS, AFTER_SPACE)),
    SHORT: (ONE_LEFT, {IN_SIGNS: IN_SIGNS, AFTER_SPACE: IN_SIGNS}, (IN_SIGNS, AFTER_SPACE)),
    LONG: (TWO_LEFT, {IN_SIGNS: IN_SIGNS, AFTER_SPACE: IN_SIGNS}, (IN_SIGNS, AFTER_SPACE)),
    GAP: (IN_GAP, {}, (IN_GAP,)),
    SPACE: (AFTER_SPACE, {}, ()),
    BLANK: (FREE, {}, ()),
}
OPENS = np.array([[state not in RULES[symbol][2] for symbol in RULES] for state in range(8)])

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_CHARACTER = 0x110000
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def composed_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that symbols and their sequences stand for, symbols first.

    Gives the table of compositions, first function by row, and each function's one result,
    or -1 if the result depends on the state before.
    """
    functions = [tuple(special.get(state, to) for state in range(8)) for to, special, _ in RULES.values()]
    # Symbols with equal effects share a function but keep their own numbers.
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    table: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):
        for i in range(len(functions)):
            for pair in ((done, i), (i, done)):
                both = tuple(functions[pair[1]][state] for state in functions[pair[0]])
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
                table[pair] = known[both]
        done += 1
    composed = np.array([[table[i, j] for j in range(done)] for i in range(done)], dtype=np.int16)
    return composed, np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], dtype=np.int8)


COMPOSED, RESULT = composed_functions()


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or sign for every code point, by the Unicode version of the tiktoken library."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, NO_CHARACTER))))
    classes = np.full(NO_CHARACTER + 1, SIGN, dtype=np.uint8)
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        finder = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(finder.encode_ordinary(everything)).decode("utf-8")
        classes[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = symbol
    classes[WHITE_SPACE] = GAP
    classes[NO_CHARACTER] = END
    return classes


def symbols_of(codes: np.ndarray) -> np.ndarray:
    """The symbol of every character; texts end with NO_CHARACTER."""
    symbols = character_classes()[codes]
    following = np.append(symbols[1:], END)
    last = np.flatnonzero((symbols == GAP) & (following != GAP) & (following != END))
    quotes = np.flatnonzero(codes == ord("'"))
    symbols[last] = np.where(codes[last] == ord(" "), SPACE, BLANK)
    first, second = (codes[np.minimum(quotes + k, len(codes) - 1)] for k in (1, 2))
    symbols[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.logical_or.reduce(pairs)]] = LONG
    return symbols


def states_after(symbols: np.ndarray) -> np.ndarray:
    """The state after every symbol, by a prefix scan over the symbols' functions.

    Each pass doubles the number of symbols that a function covers. Once no function depends on
    the state before it, longer reaches change nothing.
    """
    functions = symbols.astype(np.int16)
    functions[:1] = COMPOSED[END, functions[:1]]
    reach = 1
    while (RESULT[functions] < 0).any():
        functions[reach:] = COMPOSED[functions[:-reach], functions[reach:]]
        reach *= 2
    return RESULT[functions]


def piece_bounds(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which pieces start in the joined texts, and how many pieces each text has.

    Every text closes with one empty piece, so that offsets of neighbours delimit all pieces.
    """
    end = np.array([NO_CHARACTER], dtype=np.uint32)
    codes = np.concatenate([x for text in texts for x in (np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), end)])
    symbols = symbols_of(codes)
    before = np.append(FREE, states_after(symbols)[:-1])
    starts = np.flatnonzero(OPENS[before, symbols])
    widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    widths[codes == NO_CHARACTER] = 0
    ends = np.flatnonzero(symbols[starts] == END)
    return (np.cumsum(widths) - widths)[starts], np.diff(ends, prepend=-1)


def gathered(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the runs that start at ``firsts``, run after run."""
    return np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def distinct_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal slices, and for every slice the number of its group."""
    powers, inverses = power_tables(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_HASHES[data] * powers[:len(data)]))
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    _, firsts, same_as = np.unique(hashes, return_index=True, return_inverse=True)
    lengths, model = ends - starts, firsts[same_as]
    if (lengths != lengths[model]).any() or (data != data[gathered(starts[model], lengths)]).any():
        # Two different slices share a hash: treat all as different.
        return np.arange(len(starts)), np.arange(len(starts))
    return firsts, same_as


class BytePairs:
    """Encoder and decoder for one table of byte-pair ranks, with a bounded memory of pieces seen before."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.known: dict[bytes, tuple[int, ...]] = {}
        # All tokens' bytes end to end, so that decoding is one gather.
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.fromiter(map(len, tokens), dtype=np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        # Two tokens that join to a third, as one sorted key, and the third's id, which is its rank.
        joins = {self.ranks[t[:k]] << 32 | self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.join_keys = np.array(sorted(joins) + [NO_RANK << 32])
        self.join_ranks = np.array([joins[key] for key in self.join_keys[:-1].tolist()] + [NO_RANK])

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours join to, or NO_RANK."""
        keys = left << 32 | right
        found = np.searchsorted(self.join_keys[:-1], keys)
        return np.where(self.join_keys[found] == keys, self.join_ranks[found], NO_RANK)

    def _learn(self, pieces: list[bytes]) -> None:
        """Merge the bytes of new short pieces, all pieces at once, one merge of each per round."""
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64)
        parts, columns = self.byte_ids[data], np.arange(width)
        pairs = np.full(parts.shape, NO_RANK)
        pairs[:, :-1] = np.where(columns[1:] < sizes[:, None], self._joined(parts[:, :-1], parts[:, 1:]), NO_RANK)
        open_rows = np.arange(len(pieces))
        while True:
            # The lowest rank comes first, and of equal ones the leftmost.
            at = pairs[open_rows].argmin(axis=1)
            merged = pairs[open_rows, at]
            more = merged != NO_RANK
            open_rows, at, merged = open_rows[more], at[more], merged[more]
            if not len(open_rows):
                break
            parts[open_rows, at] = merged
            for table, gone in ((parts, at + 1), (pairs, at)):
                table[open_rows] = np.take_along_axis(table[open_rows], np.minimum(columns + (columns >= gone[:, None]), width - 1), axis=1)
            sizes[open_rows] -= 1
            for left in (at - 1, at):
                inside = (left >= 0) & (left + 1 < sizes[open_rows])
                rows, left = open_rows[inside], left[inside]
                pairs[rows, left] = self._joined(parts[rows, left], parts[rows, left + 1])
            # Nothing joins with what lies behind a piece's last part.
            pairs[open_rows, sizes[open_rows] - 1] = NO_RANK
        for piece, row, size in zip(pieces, parts.tolist(), sizes.tolist()):
            self.known[piece] = tuple(row[:size])

    def _merged_long(self, piece: bytes) -> tuple[int, ...]:
        """Merge one long piece by a heap of its pairs, so that no merge costs a pass over the whole piece."""
        size, ranks = len(piece), self.ranks
        # The part that starts at i ends at ends[i]; lefts[i] is where its left neighbour starts. 0: joined to another.
        ends, lefts = list(range(1, size + 1)) + [0], list(range(-1, size))
        waiting = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle], lefts[end] = end, 0, start
            for a, b in ((lefts[start], end), (start, ends[end])):
                if a >= 0 and b and piece[a:b] in ranks:
                    heappush(waiting, (ranks[piece[a:b]], a, b))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return tuple(ids)

    def ids_of(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of every piece."""
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        by_width: dict[int, list[bytes]] = {}
        long: dict[bytes, tuple[int, ...]] = {}
        for piece in set(pieces).difference(self.known):
            rank = self.ranks.get(piece)
            if rank is not None or not piece:
                self.known[piece] = () if rank is None else (rank,)
            elif len(piece) > SHORT_PIECE_BYTES:
                long[piece] = self._merged_long(piece)
            else:
                by_width.setdefault(len(piece).bit_length(), []).append(piece)
        for alike in by_width.values():
            self._learn(alike)
        if long:
            return [long[p] if p in long else self.known[p] for p in pieces]
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the byte at which each token starts in the joined texts, and the ids per text."""
        starts, counts = piece_bounds(texts)
        data = "".join(texts).encode("utf-8")
        ends = np.append(starts[1:], len(data))
        firsts, same_as = distinct_slices(np.frombuffer(data, dtype=np.uint8), starts, ends)
        known = self.ids_of([data[a:b] for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist())])
        lengths = np.fromiter(map(len, known), dtype=np.int64, count=len(known))
        known_ids = np.fromiter(chain.from_iterable(known), dtype=np.int32, count=int(lengths.sum()))
        ids = known_ids[gathered((np.cumsum(lengths) - lengths)[same_as], lengths[same_as])]
        made = np.cumsum(lengths[same_as])
        return ids, np.cumsum(self.lengths[ids]) - self.lengths[ids], np.diff(made[np.cumsum(counts) - 1], prepend=0)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, each token's put at its offset."""
        out = np.empty(int(self.lengths[ids].sum()), dtype=np.uint8)
        out[gathered(offsets, self.lengths[ids])] = self.token_bytes[gathered(self.firsts[ids], self.lengths[ids])]
        return out


@lru_cache(1)
def loaded(rank_file: bytes) -> BytePairs:
    """The ranks of this Python worker, kept with its known pieces from task to task."""
    return BytePairs(rank_file)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list per row from values end to end."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.astype(np.int32))


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Rows ``(doc_id, ids, offsets, n_tokens, decoded)`` for ``docs(doc_id, text)``.

    ``rank_file`` holds a base64 token and its rank per line. ``offsets`` are the bytes of the
    text's UTF-8 form at which the tokens start; ``decoded`` are the bytes made from the ids, equal to that
    form. Strings that other tools treat as special tokens are ordinary text. Null and empty
    texts have no ids and no bytes. Every row gets one row, repeated ones included; other columns
    are ignored. A text is never cut, however long.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded(rank_file)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                ids, offsets, counts = pairs.encode([text or "" for text in part.to_pylist()])
                decoded = pairs.decode(ids, offsets)
                # Offsets so far count from the first text of the slice.
                firsts = np.cumsum(counts) - counts
                text_starts = np.append(offsets, len(decoded))[firsts]
                bounds = np.append(text_starts, len(decoded)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), lists(ids, counts), lists(offsets - np.repeat(text_starts, counts), counts),
                     pa.array(counts), pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(decoded)])],
                    ["doc_id", "ids", "offsets", "n_tokens", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, ids array<int>, offsets array<int>, n_tokens bigint, decoded binary")
