"""Posts that mention tracked phrases, for very many phrases at once.

A phrase is a run of words. Every post gives its own runs of the lengths that phrases have, each once, and
an equality join finds those that are phrases. Spark broadcasts the phrases while they are small;
beyond that it joins by shuffle, and a word that occurs everywhere makes no group of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import TRACKING_WORD_PATTERN


def phrase_words(text: Column) -> Column:
    """The words of a text: runs of letters, digits, underscores and apostrophes, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(TRACKING_WORD_PATTERN), 0), F.lower)


def word_runs(words: Column, length: int) -> Column:
    """All runs of ``length`` words that follow each other, joined by spaces."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def opening_phrases(texts: DataFrame, text: str, lengths: Iterable[int] = (2, 3)) -> DataFrame:
    """The distinct ``phrase``s that texts open with: their first two and first three words, as far as they have so many."""
    openings = F.array_compact(F.array(*[F.when(F.size("words") >= n, F.array_join(F.slice("words", 1, n), " ")) for n in lengths]))
    return texts.select(phrase_words(F.col(text)).alias("words")).select(F.explode(openings).alias("phrase")).distinct()


def phrase_mentions(posts: DataFrame, phrases: DataFrame, lengths: Iterable[int] = (2, 3)) -> DataFrame:
    """Per ``phrase`` the number of different posts that mention it and of their known authors; 0 where nobody does.

    ``posts(id, user_id, text)`` may hold redeliveries. ``phrases`` are distinct, lower-cased, with one space
    between words, and have as many words as ``lengths`` says.
    """
    worded = posts.select("id", "user_id", phrase_words(F.coalesce("text", F.lit(""))).alias("words"))
    runs = worded.select("id", "user_id", F.explode(F.array_distinct(F.concat(*[word_runs(F.col("words"), n) for n in lengths]))).alias("phrase"))
    found = runs.join(phrases, "phrase").groupBy("phrase").agg(F.countDistinct("id").alias("posts"), F.countDistinct("user_id").alias("authors"))
    return phrases.join(found, "phrase", "left").select("phrase", F.coalesce("posts", F.lit(0)).alias("posts"), F.coalesce("authors", F.lit(0)).alias("authors"))
