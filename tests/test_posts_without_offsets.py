"""Posts of sources without offsets: large lexicons, term lists and concept tables give what small ones give."""

from tidemark.operators.concepts import assign_concept_any, filter_tracked
from tidemark.operators.sentiment import Lexicon, annotate_sentences, mark_known_posts, score_posts

WEIGHTS = [("love", 1), ("dumb", -1), ("fine", 0)]
POSTS = [(None, None, "I love it. Dumb!", ["a", "b"]), (None, None, "I love it. Dumb!", ["a", "b"]), (None, None, "fine", ["B"]),
         (None, 4, "rain", []), (None, 5, None, None), (None, 6, "", ["c", None])]


def posts(spark):
    return spark.createDataFrame(POSTS, "msg_offset long, id long, text string, hashtags array<string>")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_scores_do_not_depend_on_the_size_of_the_lexicon(spark):
    words = spark.createDataFrame(WEIGHTS, "word string, weight int")
    small, large = Lexicon(words), Lexicon(words, inline_limit=0)
    for scale in ("labelled", "centered"):
        assert rows(score_posts(posts(spark), small, scale=scale)) == rows(score_posts(posts(spark), large, scale=scale))
    assert rows(annotate_sentences(posts(spark), small)) == rows(annotate_sentences(posts(spark), large))
    known = rows(mark_known_posts(posts(spark), small).select("id", "known"))
    assert known == rows(mark_known_posts(posts(spark), large).select("id", "known"))
    assert [k for _, k in known].count(True) == 3


def test_matches_do_not_depend_on_the_size_of_the_lists(spark):
    terms = spark.createDataFrame([("#a",), ("rain",), ("c",)], "term string")
    assert rows(filter_tracked(posts(spark), terms)) == rows(filter_tracked(posts(spark), terms, small_rows=0))
    assert filter_tracked(posts(spark), terms, small_rows=0).count() == 4
    concepts = spark.createDataFrame([("one", ["a", "b"], 1), ("two", ["a", "c"], 2)], "concept string, hashtag_list array<string>, priority int")
    assert rows(assign_concept_any(posts(spark), concepts)) == rows(assign_concept_any(posts(spark), concepts, small_rows=0))
    assert assign_concept_any(posts(spark), concepts, small_rows=0).count() == 5
