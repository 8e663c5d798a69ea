"""SentencePiece token ids of whole documents, and text back from ids.

Encoding is a streaming Viterbi search. For a byte-pair model a segmentation is the model's own
exactly if every two neighbouring pieces would stay apart when merged alone, so of all pieces
ending at a position just one extends a surviving path. Only back-pointers since the last
settled boundary are kept: once the paths to the last positions, as many as the longest piece
has characters, all pass through one boundary, the ids before it are final and given out.

No piece crosses from a word to the space before the next, so all paths meet there as well; ids
of words seen before come from a bounded cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tidemark.llm.word_hashing import text_slices

SPACE = "▁"
CACHED_WORDS = 400_000
KEPT_BORDERS = 400_000
SETTLE_EVERY = 64
NOT_A_PIECE = -1


class Borders(dict):
    """Whether two neighbouring parts stay apart, by their codes ``left << 32 | right``; a bounded memory."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, key: int) -> bool:
        if len(self) >= KEPT_BORDERS:
            self.clear()
        self[key] = apart = self._test(self.model.parts[key >> 32], self.model.parts[key & 0xFFFFFFFF])
        return apart

    def _test(self, left: str, right: str) -> bool:
        for a, a_made, a_used in self.model.edges[left][1]:
            for b, b_made, b_used in self.model.edges[right][0]:
                score = self.model.scores.get(a + b)
                if score is not None:
                    # No merge across the border may come in time; of equal ranks the leftmost comes first.
                    at = max(-score, a_made, b_made)
                    if at < a_used and at <= b_used:
                        return False
        return True


class PieceModel(dict):
    """Encoder and decoder for one SentencePiece byte-pair model; as a dict, ids by word."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = library.unk_id()
        self.byte_fallback = self.unknown not in self.byte_ids
        self.texts = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                # High bytes wait as lone surrogates until a whole character can be decoded.
                self.texts.append(chr(value) if value < 128 else chr(0xDC00 + value))
            elif library.is_control(i) or library.is_unused(i) or library.is_unknown(i):
                self.texts.append("" if library.is_control(i) else "⁇" if library.is_unknown(i) else piece)
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.texts.append(piece.replace(SPACE, " "))
        self.longest = max(map(len, self.ids))
        several = [p for p in self.ids if len(p) > 1]
        crosses = any(SPACE in p.lstrip(SPACE) for p in several)
        newline = r"\n" if not any("\n" in p for p in several) else ""
        self.words = re.compile(r"(?s).+" if crosses else rf"{SPACE}*[^{SPACE}{newline}]+|{SPACE}+" + (r"|\n" if newline else ""))
        # Codes of pieces that merging makes and of single characters; NOT_A_PIECE marks other ends of pieces.
        self.parts: list[str] = []
        self.codes = {p[k:]: NOT_A_PIECE for p in several for k in range(1, len(p))}
        self.edges: dict[str, tuple[list, list]] = {}
        for piece in self.ids:
            self._add(piece)
        self.apart = Borders(self)

    def _add(self, part: str) -> int:
        edges = self._edges(part)
        if edges is None:
            return self.codes.setdefault(part, NOT_A_PIECE)
        self.edges[part], self.codes[part] = edges, len(self.parts)
        self.parts.append(part)
        return self.codes[part]

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How ``piece`` grows at its left and at its right edge; None if merging never makes it.

        Each step is ``(part, made, used)``: the part at that edge, and the ranks of the merges
        that make it and that take it up.
        """
        parts, made = list(piece), -np.inf
        left, right = [[parts[0], made, np.inf]], [[parts[-1], made, np.inf]]
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                return None
            at, made = -at, max(made, -score)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left[-1][2] = made
                left.append([parts[0], made, np.inf])
            if at == len(parts) - 1:
                right[-1][2] = made
                right.append([parts[-1], made, np.inf])
        return left, right

    def segments(self, text: str) -> Iterator[str]:
        """The model's pieces of ``text``, each given out as soon as it is settled."""
        codes, apart, settled = self.codes, self.apart, 0
        back, last = {0: 0}, {0: -1}
        for end in range(1, len(text) + 1):
            for start in range(end - 1, settled - 1, -1):
                code = codes.get(text[start:end])
                if code is None:
                    if end - start > 1:
                        break
                    code = self._add(text[start:end])
                if code != NOT_A_PIECE and (start == 0 or apart[last[start] << 32 | code]):
                    back[end], last[end] = start, code
                    break
            if end % SETTLE_EVERY == 0 and end - settled > self.longest:
                paths = set(range(end - self.longest + 1, end + 1))
                while len(paths) > 1:
                    top = max(paths)
                    paths.remove(top)
                    paths.add(back[top])
                meet = paths.pop()
                if meet > settled:
                    yield from self._trace(text, back, settled, meet)
                    # The code at the boundary stays: the next piece is tested against it.
                    back, last = ({k: v for k, v in kept.items() if k >= meet} for kept in (back, last))
                    settled = meet
        yield from self._trace(text, back, settled, len(text))

    @staticmethod
    def _trace(text: str, back: dict[int, int], start: int, end: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(text[back[end]:end])
            end = back[end]
        return pieces[::-1]

    def __missing__(self, word: str) -> list[int]:
        ids = []
        for piece in self.segments(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_fallback:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8"))
            else:
                ids.append(self.unknown)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; none for an empty text."""
        if not text:
            return np.empty(0, dtype=np.int32)
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        text = "".join(map(self.texts.__getitem__, ids)).removeprefix(" ")
        try:
            text.encode("utf-8")
            return text
        except UnicodeEncodeError:
            return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


@lru_cache(1)
def loaded(model: bytes) -> PieceModel:
    """The model of this Python worker, kept with its known words from task to task."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """The model file's bytes, which travel to the tasks, so only the caller needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Rows ``(doc_id, ids, n_tokens, decoded)`` for ``docs(doc_id, text)``.

    The model must be a byte-pair one that leaves text as it is but for a space put in front.
    ``decoded`` is the text made from the ids alone. It equals the input, except that a
    character U+2581 comes back as a space. Null and empty texts have no ids and decode to an
    empty text. Every row gets one row, repeated ones included; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                ids = [pieces.encode(text or "") for text in part.to_pylist()]
                lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), lists, pa.array(lengths), pa.array([pieces.decode(i.tolist()) for i in ids], pa.string())],
                    ["doc_id", "ids", "n_tokens", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, ids array<int>, n_tokens bigint, decoded string")
