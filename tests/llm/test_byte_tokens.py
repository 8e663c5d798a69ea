"""Byte-level BPE: ids against the tiktoken library, bytes back from ids."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm import byte_tokens

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pairs(rank_file):
    return byte_tokens.BytePairs(rank_file)


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def per_text(pairs, texts):
    ids, offsets, counts = pairs.encode(texts)
    assert pairs.decode(ids, offsets).tobytes() == "".join(texts).encode("utf-8")
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_ids_equal_the_librarys_on_random_mixtures(pairs, library):
    # Made-up texts from characters that decide where pieces begin.
    parts = ["'", "s", "re", "ve", "ll", "m", "t", "d", "x", " ", "  ", "\n", "1", "٣", "!", "é", "漢", "😀", "́", "A", "\t", "'s", "\x85", "\x1c", "\0"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(5000)]
    assert per_text(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_every_character_is_classed_as_in_the_library(pairs, library):
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000, 3)]]
    texts = ["".join(f"a{c}1{c} {c}" for c in characters[i:i + 2000]) for i in range(0, len(characters), 2000)]
    assert per_text(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_long_pieces_and_special_token_strings(pairs, library):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcde") for _ in range(20_000)), " " * 5000 + "x", "<|endoftext|>", "=" * 3000, ""]
    assert per_text(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_equal_hashes_of_different_pieces_change_nothing(pairs, library, monkeypatch):
    monkeypatch.setattr(byte_tokens, "mix", lambda hashes: hashes % np.uint64(7))
    texts = ["one two three four five six seven eight nine ten eleven"]
    assert per_text(pairs, texts) == [library.encode_ordinary(t) for t in texts]


def test_a_full_memory_of_pieces_changes_nothing(pairs, library, monkeypatch):
    monkeypatch.setattr(byte_tokens, "CACHED_PIECES", 3)
    texts = ["first words here", "other words there", "first words here"]
    assert [per_text(pairs, [t])[0] for t in texts] == [library.encode_ordinary(t) for t in texts]


def test_odd_rows_and_empty_tables(spark, rank_file, library):
    rows = [(1, None, "a"), (2, "", "b"), (3, "it's 3 o'clock ", "c"), (3, "it's 3 o'clock ", "c"), (None, "é", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_tokens.encode_and_decode(docs, rank_file).collect()
    assert [(r["doc_id"], r["ids"], r["n_tokens"], bytes(r["decoded"])) for r in found] == [
        (i, library.encode_ordinary(t or ""), len(library.encode_ordinary(t or "")), (t or "").encode("utf-8")) for i, t, _ in rows]
    for row in found:
        tokens = [library.decode_single_token_bytes(i) for i in row["ids"]]
        assert row["offsets"] == [sum(map(len, tokens[:k])) for k in range(len(tokens))]
    assert byte_tokens.encode_and_decode(docs.limit(0), rank_file).count() == 0
