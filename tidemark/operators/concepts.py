"""Concepts: named topics defined by hashtag lists. Build the tag lookup, assign concepts to
posts, derive the tracked-term list, filter posts by tracked terms and apply concept edits.

The concept table is a small dimension. Lookups against it are inlined behind a row-count check
(tidemark.functions.lookup); a larger table falls back to ordinary joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lookup import DEFAULT_SMALL_ROWS, bounded_rows, inline_lookup
from tidemark.functions.text import tracking_words

MATCH_MODES = ("exact", "normalized")


def normalize_tag(tag: Column) -> Column:
    """Lower-case and strip one leading ``#``; spaces stay."""
    return F.regexp_replace(F.lower(tag), r"^#", "")


def _match_key(tag: Column, match: str) -> Column:
    if match == "exact":
        return tag
    if match == "normalized":
        return normalize_tag(tag)
    raise ValueError(f"unknown match mode {match!r}")


def track_terms(concepts: DataFrame) -> DataFrame:
    """One row per element of every tag list, repeats kept, text unchanged."""
    return concepts.select("concept", F.explode("hashtag_list").alias("term"))


def concept_tags(concepts: DataFrame, match: str = "exact") -> DataFrame:
    """Distinct (tag, concept, priority) pairs, tags compared under ``match``."""
    return (concepts.select("concept", "priority", F.explode("hashtag_list").alias("tag"))
            .where(F.col("tag").isNotNull())
            .select(_match_key(F.col("tag"), match).alias("tag"), "concept", "priority")
            .dropDuplicates(["tag", "concept"]))


def concept_index(concepts: DataFrame, match: str = "exact") -> DataFrame:
    """Tag-to-concept lookup: one row per distinct tag and the single concept it maps to.

    A tag in several lists goes to the lowest priority, null priority counting as highest,
    then to the name first in binary order.
    """
    rank = F.struct(F.col("priority").isNull(), F.col("priority"), F.col("concept"))
    tags = (concepts.select("concept", "priority", F.explode("hashtag_list").alias("tag"))
            .where(F.col("tag").isNotNull())
            .select(_match_key(F.col("tag"), match).alias("tag"), "concept", "priority"))
    return (tags.groupBy("tag")
            .agg(F.min(rank).getField("concept").alias("concept")))


class ConceptIndex:
    """The tag-to-concept lookup of a concept table under one match mode, fixed when built.

    Up to ``inline_limit`` tags it is held in the plan, so assigning concepts is a
    per-row lookup in the scan's stage; a larger index is joined (broadcast when small
    enough for the optimizer, else shuffled). Building it once also snapshots the concepts
    for a long-running stream.
    """

    def __init__(self, concepts: DataFrame, match: str = "exact", inline_limit: int = DEFAULT_SMALL_ROWS):
        self.match = match
        self.table = concept_index(concepts, match)
        rows = bounded_rows(self.table, inline_limit)
        self.lookup: Callable[[Column], Column] | None = None
        if rows is not None:
            self.lookup = inline_lookup(sorted((r["tag"], r["concept"]) for r in rows), "string")


def assign_concept(posts: DataFrame, concepts: DataFrame | ConceptIndex, match: str = "exact",
                   small_rows: int = DEFAULT_SMALL_ROWS) -> DataFrame:
    """Add ``last_tag`` and ``concept``: the concept of the post's last hashtag alone.

    An unmatched last tag gives null even when an earlier tag matches; with no concepts every
    concept is null. ``concepts`` is a concept table or a prebuilt ConceptIndex.
    """
    index = concepts if isinstance(concepts, ConceptIndex) else ConceptIndex(concepts, match, small_rows)
    with_tag = posts.withColumn("last_tag", F.try_element_at(F.col("hashtags"), F.lit(-1)))
    key = _match_key(F.col("last_tag"), index.match)
    if index.lookup is not None:
        return with_tag.withColumn("concept", index.lookup(key))
    table = index.table.withColumnRenamed("tag", "_tag").withColumnRenamed("concept", "_concept")
    return (with_tag.withColumn("_key", key).join(table, F.col("_key") == F.col("_tag"), "left")
            .withColumn("concept", F.col("_concept"))
            .drop("_key", "_tag", "_concept"))


def concept_sets(posts: DataFrame, concepts: DataFrame, match: str = "exact",
                 small_rows: int = DEFAULT_SMALL_ROWS) -> DataFrame | None:
    """Add ``concepts``: the distinct concepts listing any of the post's hashtags, computed in
    place from a tag-to-concepts map in the plan. None when the concept table has more than
    ``small_rows`` tags (use assign_concept_any, which joins)."""
    pairs = concept_tags(concepts, match).select("tag", "concept")
    rows = bounded_rows(pairs, small_rows)
    if rows is None:
        return None
    by_tag: dict[str, list[str]] = {}
    for r in rows:
        by_tag.setdefault(r["tag"], []).append(r["concept"])
    lookup = inline_lookup([(tag, sorted(names)) for tag, names in sorted(by_tag.items())], "array<string>")
    found = F.transform(F.col("hashtags"),
                        lambda t: F.coalesce(lookup(_match_key(t, match)), F.array().cast("array<string>")))
    return posts.withColumn("concepts", F.array_distinct(F.flatten(found)))


def assign_concept_any(posts: DataFrame, concepts: DataFrame, match: str = "exact",
                       small_rows: int = DEFAULT_SMALL_ROWS) -> DataFrame:
    """One row per post and distinct concept listing any of the post's hashtags.

    A small concept table is inlined as a tag-to-concepts map and each post's concept
    set is computed in place, with no shuffle. A larger one is joined to the exploded tags.
    """
    sets = concept_sets(posts, concepts, match, small_rows)
    if sets is not None:
        return sets.withColumn("concept", F.explode("concepts")).drop("concepts")
    pairs = concept_tags(concepts, match).select("tag", "concept")
    # Matched once per distinct list of hashtags, a key that posts of every source have.
    lists = posts.select("hashtags").distinct()
    tags = lists.select("hashtags", F.explode(F.transform("hashtags", lambda t: _match_key(t, match))).alias("tag"))
    listed = tags.join(pairs, "tag").select("hashtags", "concept").distinct()
    return posts.join(listed, "hashtags").select(*posts.columns, "concept")


def _trimmed_terms(terms: DataFrame) -> DataFrame:
    term = F.regexp_replace(F.col("term"), r"^\s+|\s+$", "")
    return terms.select(term.alias("term")).where(F.length("term") > 0)


def filter_tracked(posts: DataFrame, terms: DataFrame, small_rows: int = DEFAULT_SMALL_ROWS) -> DataFrame:
    """Keep posts that mention a tracked term, ignoring case.

    A term starting with ``#`` matches a hashtag equal to the rest of it; any other term
    matches a hashtag or a whole word of the text (a maximal run of letters, digits,
    underscores and apostrophes). Substrings do not match. Each post is kept once.
    """
    trimmed = _trimmed_terms(terms)
    is_tag = F.col("term").startswith("#")
    wanted = trimmed.select(
        F.lower(F.when(is_tag, F.expr("substring(term, 2)")).otherwise(F.col("term"))).alias("term"),
        F.when(is_tag, F.lit("tag")).otherwise(F.lit("any")).alias("kind")).distinct()
    post_tags = F.transform(F.coalesce(F.col("hashtags"), F.array().cast("array<string>")), lambda t: F.lower(t))
    words = F.coalesce(tracking_words(F.col("text")), F.array().cast("array<string>"))
    rows = bounded_rows(wanted, small_rows)
    if rows is not None:
        # True: a term for words and hashtags; False: for hashtags alone.
        terms_for: dict[str, bool] = {}
        for r in rows:
            terms_for[r["term"]] = terms_for.get(r["term"], False) or r["kind"] == "any"
        lookup = inline_lookup(sorted(terms_for.items()), "boolean")
        hit = (F.exists(post_tags, lambda t: lookup(t).isNotNull())
               | F.exists(words, lambda w: F.coalesce(lookup(w), F.lit(False))))
        return posts.where(hit)
    # Posts of some sources have no offset; what they say decides whether they match.
    key = F.sha2(F.to_json(F.struct("text", "hashtags")), 256)
    candidates = posts.select(
        key.alias("_key"),
        F.explode(F.array_union(
            F.transform(post_tags, lambda t: F.struct(t.alias("term"), F.lit(True).alias("is_tag"))),
            F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(False).alias("is_tag"))))).alias("c"))
    matched = (candidates.join(wanted, F.col("c.term") == F.col("term"))
               .where(F.col("c.is_tag") | (F.col("kind") == "any"))
               .select("_key").distinct())
    return posts.withColumn("_key", key).join(matched, "_key", "left_semi").drop("_key")


def upsert_concepts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply concept edits: the latest edit of a name replaces its whole row, even with a null
    or empty list; new names are added; others stay. Names compare exactly."""
    latest = (updates.groupBy("concept")
              .agg(F.max_by(F.struct("hashtag_list", "priority"), "updated_at").alias("_row"))
              .select("concept", "_row.hashtag_list", "_row.priority"))
    kept = current.select("concept", "hashtag_list", "priority").join(latest, "concept", "left_anti")
    return kept.unionByName(latest)
