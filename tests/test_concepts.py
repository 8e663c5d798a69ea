import pytest

from tidemark.operators import concepts as cc

CONCEPTS = [("Browse", ["view", "click"], 0), ("Convert", ["purchase", "#signup", "click"], 1),
            ("Fault", ["error"], 2), ("Promo", ["promo"], 3), ("Empty", [], 4), ("Nothing", None, 5)]


@pytest.fixture(scope="module")
def concepts(spark):
    return spark.createDataFrame(CONCEPTS, "concept string, hashtag_list array<string>, priority int")


def tagged(spark, lists):
    return spark.createDataFrame([(i, i, tags) for i, tags in enumerate(lists)],
                                 "msg_offset long, id long, hashtags array<string>")


CASES = [["purchase"], ["purchase", "misc"], ["promo", "error"], ["click"], ["signup"], ["VIEW"]]


def test_last_tag_exact(spark, concepts):
    rows = cc.assign_concept(tagged(spark, CASES), concepts).orderBy("msg_offset").collect()
    assert [r.concept for r in rows] == ["Convert", None, "Fault", "Browse", None, None]
    assert [r.last_tag for r in rows] == ["purchase", "misc", "error", "click", "signup", "VIEW"]


def test_last_tag_normalized(spark, concepts):
    rows = cc.assign_concept(tagged(spark, CASES), concepts, match="normalized").orderBy("msg_offset").collect()
    assert [r.concept for r in rows] == ["Convert", None, "Fault", "Browse", "Convert", "Browse"]


def test_any_tag(spark, concepts):
    rows = cc.assign_concept_any(tagged(spark, CASES + [["click", "click", "view"]]), concepts).collect()
    got = sorted((r.msg_offset, r.concept) for r in rows)
    assert got == [(0, "Convert"), (1, "Convert"), (2, "Fault"), (2, "Promo"), (3, "Browse"), (3, "Convert"),
                   (6, "Browse"), (6, "Convert")]


def test_any_tag_join_path_matches(spark, concepts):
    df = tagged(spark, CASES + [["click", "click", "view"]])
    inline = sorted((r.msg_offset, r.concept) for r in cc.assign_concept_any(df, concepts).collect())
    joined = sorted((r.msg_offset, r.concept) for r in cc.assign_concept_any(df, concepts, small_rows=0).collect())
    assert inline == joined


def test_index_ties_go_to_lowest_priority_then_name(spark):
    rows = [("B", ["t", "u"], None), ("A", ["u"], None), ("C", ["t", "t"], 5), ("D", [None, "v"], 1)]
    df = spark.createDataFrame(rows, "concept string, hashtag_list array<string>, priority int")
    index = {r.tag: r.concept for r in cc.concept_index(df).collect()}
    assert index == {"t": "C", "u": "A", "v": "D"}


def test_no_concepts_gives_null(spark):
    empty = spark.createDataFrame([], "concept string, hashtag_list array<string>, priority int")
    rows = cc.assign_concept(tagged(spark, [["a"]]), empty).collect()
    assert rows[0].concept is None


def test_track_terms_keeps_repeats(spark, concepts):
    terms = [r.term for r in cc.track_terms(concepts).collect()]
    assert sorted(terms) == sorted(["view", "click", "purchase", "#signup", "click", "error", "promo"])


def test_filter_tracked_whole_words_and_tags(spark):
    terms = spark.createDataFrame([("#heat",), (" wave ",), ("",), ("#",)], "term string")
    posts = spark.createDataFrame([
        (0, 0, "a heatwave today", []), (1, 1, "the WAVE is here", []), (2, 2, "hot", ["HEAT"]),
        (3, 3, "heat outside", []), (4, 4, "wave's edge", []), (5, 5, None, ["wave"]), (6, 6, "x", None)],
        "msg_offset long, id long, text string, hashtags array<string>")
    kept = sorted(r.msg_offset for r in cc.filter_tracked(posts, terms).collect())
    joined = sorted(r.msg_offset for r in cc.filter_tracked(posts, terms, small_rows=0).collect())
    assert kept == [1, 2, 5] == joined


def test_upsert_concepts(spark):
    from pyspark.sql import functions as F
    current = spark.createDataFrame([("Heat Wave", ["#heat"], 3), ("Keep", ["k"], 1)],
                                    "concept string, hashtag_list array<string>, priority int")
    updates = spark.createDataFrame([
        ("Heat Wave", ["#a"], 2, "2026-05-05 08:00:00"), ("Heat Wave", None, 4, "2026-05-06 08:00:00"),
        ("heat wave", ["#b"], 9, "2026-05-05 08:00:00")],
        "concept string, hashtag_list array<string>, priority int, updated_at string"
    ).withColumn("updated_at", F.col("updated_at").cast("timestamp"))
    got = {r.concept: (r.hashtag_list, r.priority) for r in cc.upsert_concepts(current, updates).collect()}
    assert got == {"Heat Wave": (None, 4), "Keep": (["k"], 1), "heat wave": (["#b"], 9)}
