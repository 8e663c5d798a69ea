"""Train, save and use a five-class sentence model.

The model is a Spark ML pipeline: lower-cased words, their counts over a bounded vocabulary,
and multinomial logistic regression. It learns from labelled sentences, here the lexicon's own
classes as stand-ins, and afterwards needs nothing but a sentence's words. Loaded from where it was saved, it
predicts over whole tables, or turns into a small plain model that annotate_with_model runs in tasks.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import TOKEN_PATTERN

# Sentences of one post in HELD_OUT_ONE_IN are kept from training.
HELD_OUT_ONE_IN = 5
VOCABULARY = 50_000


def is_held_out(post_id: Column, one_in: int = HELD_OUT_ONE_IN) -> Column:
    """Whether a post is kept for testing: by its id alone, so redeliveries fall on the same side on every run."""
    return F.pmod(F.crc32(F.coalesce(post_id.cast("string"), F.lit(""))), F.lit(one_in)) == 0


def train_sentence_model(sentences: DataFrame, path: str, vocabulary: int = VOCABULARY, iterations: int = 60) -> PipelineModel:
    """Learn from ``sentences(words, value)``, save the model at the new folder ``path``, and return it as loaded from there.

    ``words`` are a sentence's tokens joined by spaces and ``value`` its class 0 to 4. Equal
    sentences of one class are counted once with a weight. Only the ``vocabulary`` most frequent
    words count. Without a sentence there is nothing to learn, which is an error.
    """
    weighted = (sentences.where(F.col("words").isNotNull() & F.col("value").isNotNull())
                .groupBy(F.lower("words").alias("words"), F.col("value").cast("double").alias("value")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if weighted.isEmpty():
            raise ValueError("no labelled sentences to learn from")
        stages = [Tokenizer(inputCol="words", outputCol="tokens"),
                  CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocabulary),
                  LogisticRegression(featuresCol="counts", labelCol="value", weightCol="weight", predictionCol="predicted", family="multinomial",
                                     regParam=1e-4, maxIter=iterations)]
        Pipeline(stages=stages).fit(weighted).save(path)
    finally:
        weighted.unpersist()
    return PipelineModel.load(path)


def predict_classes(sentences: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted``, the model's class for every row's ``words``; null words count as none."""
    predicted = model.transform(sentences.withColumn("words", F.coalesce("words", F.lit(""))))
    return predicted.select(*sentences.columns, F.col("predicted").cast("int").alias("predicted"))


class WordWeightModel:
    """A trained model as plain word weights, to classify sentences inside a task."""

    def __init__(self, weights: dict[str, np.ndarray], intercepts: np.ndarray):
        self.weights, self.intercepts = weights, intercepts
        self.token = re.compile(TOKEN_PATTERN, re.ASCII)

    def classify(self, sentences: Sequence[str]) -> list[int]:
        """Class 0 to 4 for each sentence."""
        nothing = np.zeros(len(self.intercepts))
        return [int(np.argmax(sum((self.weights.get(t.lower(), nothing) for t in self.token.findall(s)), self.intercepts))) for s in sentences]


# The tasks get this module's classes by value, so they run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trained_model_factory(path: str) -> Callable[[], WordWeightModel]:
    """A factory for annotate_with_model over the model saved at ``path``; its size is bounded by the vocabulary."""
    _, words, classes = PipelineModel.load(path).stages
    weights = dict(zip(words.vocabulary, classes.coefficientMatrix.toArray().T.copy()))
    intercepts = classes.interceptVector.toArray()
    return lambda: WordWeightModel(weights, intercepts)
