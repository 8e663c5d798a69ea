import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plans import physical_plan
from tidemark.functions.text import TOKEN_PATTERN, lexicon_token_pattern
from tidemark.operators.sentiment import Lexicon, annotate_sentences, score_posts

# Test lexicon: four positive and four negative words.
WEIGHTS = [("love", 1), ("great", 1), ("nice", 1), ("good", 1),
           ("hate", -1), ("awful", -1), ("dumb", -1), ("bad", -1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(spark.createDataFrame(WEIGHTS, "word string, weight int"))


@pytest.fixture(scope="module")
def joined_lexicon(spark):
    return Lexicon(spark.createDataFrame(WEIGHTS, "word string, weight int"), inline_limit=0)


def posts(spark, texts):
    return spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "msg_offset long, id long, text string")


def test_documented_example_sentences(spark, lexicon):
    df = posts(spark, ["I love you. I hate him. You are nice. He is dumb"])
    rows = annotate_sentences(df, lexicon).orderBy("sentence_index").collect()
    assert [(r.sentence_index, r.words, r.value, r.label) for r in rows] == [
        (0, "I love you .", 3, "Positive"), (1, "I hate him .", 1, "Negative"),
        (2, "You are nice .", 3, "Positive"), (3, "He is dumb", 1, "Negative")]
    assert score_posts(df, lexicon).first().sentiment == 4
    assert score_posts(df, lexicon, scale="centered").first().sentiment == 0


@pytest.mark.parametrize("text, labelled, centered", [
    ("I love it, great.", 4, 2),
    ("I saw the café.", 2, 0),
    ("I hate it, awful.", 0, -2),
    ("That is dumb. Good day!", 2, 0),
    (None, 0, 0),
    ("", 0, 0),
    ("\U0001F600\U0001F621", 0, 0),
    ("LOVE love Love!!! ... ", 4, 2),
])
def test_post_scores(spark, lexicon, text, labelled, centered):
    df = posts(spark, [text])
    assert score_posts(df, lexicon).first().sentiment == labelled
    assert score_posts(df, lexicon, scale="centered").first().sentiment == centered


def test_every_class_scores_as_labelled(spark, lexicon):
    # One sentence per class 0..4: the labelled scale gives 0, -1, 2, 3, 4.
    texts = ["hate awful.", "hate.", "plain.", "love.", "love great."]
    got = {r.msg_offset: r.sentiment for r in score_posts(posts(spark, texts), lexicon).collect()}
    assert got == {0: 0, 1: -1, 2: 2, 3: 3, 4: 4}


def test_join_path_equals_inline_path(spark, lexicon, joined_lexicon):
    texts = ["I love you. I hate him.", "That is dumb. Good day!", None, "", "a.b.c. love!!", "x" * 50,
             "Great, GREAT, great... bad? bad! can't", "été nice", "  .  ", "no end mark"]
    df = posts(spark, texts)
    inline = {r.msg_offset: r.sentiment for r in score_posts(df, lexicon).collect()}
    joined = {r.msg_offset: r.sentiment for r in score_posts(df, joined_lexicon).collect()}
    assert inline == joined
    a = sorted(tuple(r) for r in annotate_sentences(df, lexicon).collect())
    b = sorted(tuple(r) for r in annotate_sentences(df, joined_lexicon).collect())
    assert a == b


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["love", "good", "goodness", "go", "can't", "late", "lat", "!", "a b"]),
                min_size=0, max_size=6, unique=True),
       st.text(alphabet="abcdeglnorstvy' !?.,GOOD\t", max_size=40))
def test_lexicon_pattern_finds_exactly_the_lexicon_tokens(words, text):
    pattern = lexicon_token_pattern(words)
    tokens = [t.lower() for t in re.findall(TOKEN_PATTERN, text, re.ASCII)]
    assert re.findall(pattern, text.lower()) == [t for t in tokens if t in set(words)]


def test_sentences_with_odd_spacing_and_marks(spark, lexicon):
    df = posts(spark, ["  ...Hi!!  there?. ok"])
    rows = annotate_sentences(df, lexicon).orderBy("sentence_index").collect()
    assert [r.words for r in rows] == ["Hi ! !", "there ? .", "ok"]


def test_model_hook_matches_builtin_scorer(spark, lexicon):
    from tidemark.operators.model import LexiconModel, annotate_with_model
    texts = ["I love you. I hate him.", None, "", "Good. Bad. Great!"]
    df = posts(spark, texts)
    weights = dict(WEIGHTS)
    scored = annotate_with_model(df, lambda: LexiconModel(weights)).collect()
    builtin = {r.msg_offset: r.sentiment for r in score_posts(df, lexicon).collect()}
    assert {r.msg_offset: r.sentiment for r in scored} == builtin
    assert not any(r.score_failed for r in scored)


def test_model_hook_flags_failed_calls(spark):
    from tidemark.operators.model import annotate_with_model

    class Broken:
        def classify(self, sentences):
            raise RuntimeError("model unavailable")

    rows = annotate_with_model(posts(spark, ["I love it.", "x"]), Broken).collect()
    assert all(r.score_failed and r.sentiment == 0 for r in rows)


def test_scoring_is_a_projection_without_shuffle(spark, lexicon):
    plan = physical_plan(score_posts(posts(spark, ["I love it."]), lexicon))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
