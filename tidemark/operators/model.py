"""Sentence classification by a caller-supplied model.

Spark splits texts into sentences; each task then loads the model once and classifies the
sentences of a whole Arrow batch in one call. The model returns a class 0..4 per sentence.
A batch whose call fails scores 0 with ``score_failed`` set, instead of failing the task.
"""

from __future__ import annotations

import re
import itertools
import sys
from typing import Callable, Iterator, Protocol, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lookup import DEFAULT_SMALL_ROWS, bounded_rows
from tidemark.functions.text import TOKEN_PATTERN, sentences, strip_non_ascii


class SentenceModel(Protocol):
    def classify(self, sentences: Sequence[str]) -> Sequence[int]:
        """Class 0 (very negative) to 4 (very positive) for each sentence."""


class LexiconModel:
    """A model that classifies sentences by word weights, as the built-in scorer does."""

    def __init__(self, weights: dict[str, int]):
        self.weights = weights
        self.token = re.compile(TOKEN_PATTERN, re.ASCII)

    def classify(self, sentences: Sequence[str]) -> list[int]:
        out = []
        for s in sentences:
            total = sum(self.weights.get(t.lower(), 0) for t in self.token.findall(s))
            out.append(2 + max(-2, min(2, total)))
        return out


def lexicon_model_factory(lexicon: DataFrame, limit: int = DEFAULT_SMALL_ROWS) -> Callable[[], SentenceModel]:
    """A factory for LexiconModel over a lexicon table of at most ``limit`` words."""
    rows = bounded_rows(lexicon.select(F.lower("word").alias("word"), "weight"), limit)
    if rows is None:
        raise ValueError(f"lexicon has more than {limit} words")
    weights = {r["word"]: int(r["weight"]) for r in rows}
    return lambda: LexiconModel(weights)


# Ship this module's functions and classes to the Python workers by value, so the model runs
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _signed(value: int, scale: str) -> int:
    if scale == "centered":
        return value - 2
    return -value if value == 1 else value


def _classes(model: SentenceModel, posts: list[list[str]]) -> list[list[int] | None]:
    """Sentence classes of each post, None for a post that the model can't handle.

    All posts go in one call; only if that fails is each tried alone, so one bad text costs no
    other post its score. A model that can't be reached fails the task, which Spark then repeats.
    """
    flat = [s for sentences in posts for s in sentences]
    try:
        classes = list(model.classify(flat)) if flat else []
        if len(classes) != len(flat):
            raise ValueError("model returned a wrong number of classes")
    except OSError:
        raise
    except Exception:
        return [None] if len(posts) == 1 else [_classes(model, [post])[0] for post in posts]
    ends = list(itertools.accumulate(map(len, posts)))
    return [classes[end - len(post):end] for post, end in zip(posts, ends)]


def annotate_with_model(posts: DataFrame, model_factory: Callable[[], SentenceModel], text: str = "text",
                        keep: tuple[str, ...] = ("msg_offset", "id"), scale: str = "labelled") -> DataFrame:
    """Score every post with the model: ``keep`` columns, ``sentiment`` (sum of signed
    sentence classes), ``sentences`` and ``score_failed``."""
    prepared = posts.select(*keep, sentences(strip_non_ascii(F.col(text))).alias("_sentences"))
    key_fields = [f for f in prepared.schema.fields if f.name in keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    schema += ", sentiment int, sentences int, score_failed boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            lists = [list(x) if x is not None else [] for x in pdf["_sentences"]]
            classes = _classes(model, lists)
            scores = [0 if c is None else sum(_signed(int(x), scale) for x in c) for c in classes]
            out = pdf[list(keep)].copy()
            out["sentiment"] = pd.array(scores, dtype="int32")
            out["sentences"] = pd.array([len(s) for s in lists], dtype="int32")
            out["score_failed"] = [c is None for c in classes]
            yield out

    return prepared.mapInPandas(run, schema)
