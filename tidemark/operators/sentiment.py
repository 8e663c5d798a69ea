"""Sentence sentiment: split posts into sentences, classify each with a word lexicon, and
score posts by summing signed sentence classes.

A sentence's class is ``2 + clamp(sum of token weights, -2, 2)``: 0 very negative, 1
negative, 2 neutral, 3 positive, 4 very positive. On the ``labelled`` scale a sentence scores
its class, negated only when the label is exactly ``Negative``, so classes 0..4 score 0, -1,
2, 3, 4 and every neutral sentence adds 2; text split at dots in URLs or abbreviations gains
extra sentences. The ``centered`` scale scores ``class - 2``.

Lexicons are dimension tables. Up to ``inline_limit`` words, the lexicon is inlined into the
plan and scoring is a per-row expression with no shuffle: one regular-expression scan per
sentence (a prefix trie of the lexicon words, bounded to whole tokens) finds the lexicon
tokens, and only those few are looked up. A larger lexicon is joined to the
exploded tokens of the distinct texts instead, which costs a shuffle keyed by text and sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lookup import DEFAULT_SMALL_ROWS, bounded_rows, inline_lookup
from tidemark.functions.text import lexicon_token_pattern, lexicon_tokens, sentences, strip_non_ascii, tokens

# Sentence labels for classes 0 to 4.
LABELS = ["Verynegative", "Negative", "Neutral", "Positive", "Verypositive"]
SCALES = ("labelled", "centered")


class Lexicon:
    """Word weights for sentence scoring, from a DataFrame of ``word`` and ``weight``.

    Words are matched against lower-cased tokens. ``weight_of`` (a look-up in the plan) and ``pattern``
    (the lexicon-token expression) are set when the lexicon has at most ``inline_limit``
    rows; otherwise both are None and ``table`` is joined.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = DEFAULT_SMALL_ROWS):
        self.table = (lexicon.select(F.lower("word").alias("word"), F.col("weight").cast("int").alias("weight"))
                      .where(F.col("word").isNotNull() & F.col("weight").isNotNull())
                      .groupBy("word").agg(F.sum("weight").cast("int").alias("weight")))
        rows = bounded_rows(self.table, inline_limit)
        self.weight_of: Callable[[Column], Column] | None = None
        self.pattern: str | None = None
        if rows is not None:
            pairs = sorted((r["word"], r["weight"]) for r in rows)
            self.weight_of = inline_lookup(pairs)
            self.pattern = lexicon_token_pattern([w for w, _ in pairs])

    @property
    def inlined(self) -> bool:
        return self.weight_of is not None


def _class_of(weight_sum: Column) -> Column:
    return F.lit(2) + F.greatest(F.lit(-2), F.least(F.lit(2), weight_sum))


def _label_of(value: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), value + 1)


def sign_sentence(value: Column, scale: str = "labelled") -> Column:
    """Signed score of a sentence class: on the labelled scale only class 1 (label
    Negative) is negated, so classes 0..4 score 0, -1, 2, 3, 4; centered gives class - 2."""
    return _signed(value, scale)


def _signed(value: Column, scale: str) -> Column:
    """Signed score of a sentence class; ``value`` should be a plain column, since it is
    used more than once."""
    if scale == "labelled":
        # Only the label Negative (class 1) is negated.
        return F.when(value == 1, -value).otherwise(value)
    if scale == "centered":
        return value - 2
    raise ValueError(f"unknown scale {scale!r}")


def _sentence_class(sentence: Column, lexicon: Lexicon) -> Column:
    hits = lexicon_tokens(F.lower(sentence), lexicon.pattern)
    weight_sum = F.aggregate(hits, F.lit(0),
                             lambda acc, w: acc + F.coalesce(lexicon.weight_of(w), F.lit(0)))
    return _class_of(weight_sum)


def sentence_annotations(clean_text: Column, lexicon: Lexicon) -> Column:
    """Array of ``struct(sentence_index, words, value, label)`` for an ASCII text.

    Built in stages so that each sentence is tokenized and classified once.
    """
    classified = F.transform(sentences(clean_text), lambda s, i: F.struct(
        i.alias("sentence_index"), F.array_join(tokens(s), " ").alias("words"),
        _sentence_class(s, lexicon).alias("value")))
    return F.transform(classified, lambda x: F.struct(
        x["sentence_index"].alias("sentence_index"), x["words"].alias("words"), x["value"].alias("value"),
        _label_of(x["value"]).alias("label")))


def score_expr(text: Column, lexicon: Lexicon, scale: str = "labelled") -> Column:
    """Post score as a column: sum of signed sentence classes of the ASCII-stripped text.

    Null or empty text, or text without a sentence, scores 0.
    """
    classes = F.transform(sentences(strip_non_ascii(text)), lambda s: _sentence_class(s, lexicon))
    signed = F.transform(classes, lambda v: _signed(v, scale))
    return F.coalesce(F.aggregate(signed, F.lit(0), lambda acc, x: acc + x), F.lit(0)).cast("int")


def annotate_sentences(posts: DataFrame, lexicon: Lexicon, text: str = "text",
                       keep: tuple[str, ...] = ("msg_offset", "id")) -> DataFrame:
    """One row per sentence: ``keep`` columns, sentence_index, words, value and label."""
    clean = strip_non_ascii(F.col(text))
    if lexicon.inlined:
        return posts.select(*keep, F.inline(sentence_annotations(clean, lexicon)))
    keyed = posts.select(*keep, F.sha2(clean, 256).alias("_text"))
    return (keyed.join(_annotated_texts(posts.select(clean.alias("_clean")), lexicon), "_text")
            .select(*keep, "sentence_index", "words", "value", _label_of(F.col("value")).alias("label")))


def _annotated_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Sentences of each distinct text of ``_clean``, keyed by its digest ``_text``: a key that posts of every source have.

    ``known`` is the number of tokens that the lexicon lists.
    """
    distinct = texts.select(F.sha2("_clean", 256).alias("_text"), "_clean").where("_clean IS NOT NULL").dropDuplicates(["_text"])
    exploded = _sentence_tokens(distinct, "_clean", ("_text",))
    per_sentence = (exploded.join(lexicon.table, F.lower(F.col("token")) == F.col("word"), "left")
                    .groupBy("_text", "sentence_index")
                    .agg(F.sort_array(F.collect_list(F.struct("token_index", "token"))).alias("_toks"),
                         F.sum(F.coalesce("weight", F.lit(0))).alias("_w"), F.count("word").alias("known")))
    return per_sentence.select("_text", "sentence_index", F.array_join(F.col("_toks.token"), " ").alias("words"),
                               _class_of(F.col("_w").cast("int")).alias("value"), "known")


def _sentence_tokens(df: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    with_sentences = df.select(*keep, F.posexplode(sentences(F.col(text))).alias("sentence_index", "sentence"))
    return with_sentences.select(*keep, "sentence_index",
                                 F.posexplode(tokens(F.col("sentence"))).alias("token_index", "token"))


def score_posts(posts: DataFrame, lexicon: Lexicon, text: str = "text", scale: str = "labelled",
                alias: str = "sentiment") -> DataFrame:
    """Add the post score column ``alias`` (int) to every row of ``posts``.

    With an inlined lexicon this is a projection. Otherwise each distinct text is scored once
    by a join, and its score joined back by the text's digest.
    """
    if scale not in SCALES:
        raise ValueError(f"unknown scale {scale!r}")
    if lexicon.inlined:
        return posts.withColumn(alias, score_expr(F.col(text), lexicon, scale))
    return _with_text_sum(posts, lexicon, text, _signed(F.col("value"), scale), alias)


def mark_known_posts(posts: DataFrame, lexicon: Lexicon, text: str = "text", alias: str = "known") -> DataFrame:
    """Add ``alias``: whether the post's sentences hold at least one word of the lexicon."""
    if lexicon.inlined:
        found = F.exists(sentences(strip_non_ascii(F.col(text))), lambda s: F.size(lexicon_tokens(F.lower(s), lexicon.pattern)) > 0)
        return posts.withColumn(alias, F.coalesce(found, F.lit(False)))
    return _with_text_sum(posts, lexicon, text, F.col("known"), alias).withColumn(alias, F.col(alias) > 0)


def _with_text_sum(posts: DataFrame, lexicon: Lexicon, text: str, value: Column, alias: str) -> DataFrame:
    """Add the sum of ``value`` over the sentences of each post's text, 0 where it has none."""
    clean = strip_non_ascii(F.col(text))
    per_text = (_annotated_texts(posts.select(clean.alias("_clean")), lexicon)
                .groupBy("_text").agg(F.sum(value).cast("int").alias("_sum")))
    return (posts.withColumn("_text", F.sha2(clean, 256)).join(per_text, "_text", "left")
            .withColumn(alias, F.coalesce("_sum", F.lit(0))).drop("_text", "_sum"))
