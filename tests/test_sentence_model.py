"""The trained sentence model: accuracy on posts it never saw, and the same classes wherever it runs."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sentence_model import WordWeightModel, is_held_out, predict_classes, train_sentence_model, trained_model_factory
from tidemark.plans import posts
from tidemark.schemas import TABLE_SCHEMAS
from tidemark.sources.tables import table_path


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    folder, path = os.path.join(data_root, "sf0.01"), str(tmp_path_factory.mktemp("models") / "sentences")
    return folder, path, posts.train_sentence_model(spark, folder, path).persist()


def test_errs_at_most_half_as_often_as_the_commonest_label(trained):
    _, _, rows = trained
    commonest = rows.where("NOT held_out").groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    found = rows.where("held_out").agg(F.count("*").alias("n"), F.avg((F.col("label") != F.col("predicted")).cast("int")).alias("wrong"),
                                       F.avg((F.col("label") != commonest).cast("int")).alias("baseline")).first()
    assert found["n"] >= 1000 and found["wrong"] <= found["baseline"] / 2
    assert rows.where("predicted IS NULL OR predicted NOT BETWEEN 0 AND 4").isEmpty()


def test_every_sentence_has_a_row_and_posts_are_never_split(spark, trained):
    folder, _, rows = trained
    sentences = posts.annotate_sentences_query(spark, folder)
    assert rows.count() == sentences.count() == rows.select("msg_offset", "sentence_index").distinct().count()
    sides = sentences.join(rows, ["msg_offset", "sentence_index"]).groupBy("id").agg(F.min("held_out").alias("low"), F.max("held_out").alias("high"))
    assert sides.where("low <> high").isEmpty()
    share = sides.agg(F.avg(F.col("low").cast("int"))).first()[0]
    assert 0.1 < share < 0.3


def test_saved_model_scores_posts_inside_tasks(spark, trained):
    folder, path, rows = trained
    scored = posts.sentence_scores_with_model(spark, folder, trained_model_factory(path))
    signed = F.when(F.col("predicted") == 1, -1).otherwise(F.col("predicted"))
    expected = rows.groupBy("msg_offset").agg(F.sum(signed).cast("int").alias("expected"))
    compared = scored.join(expected, "msg_offset", "left").select("sentiment", F.coalesce("expected", F.lit(0)).alias("expected"), "score_failed")
    assert compared.count() > 0 and compared.where("score_failed OR sentiment <> expected").isEmpty()


def test_small_and_odd_training_sets(spark, scratch_dir):
    schema = "words string, value int"
    rows = spark.createDataFrame([("good day", 3), ("Good day", 3), ("bad day", 1), (None, 2), ("x", None)], schema)
    model = train_sentence_model(rows, os.path.join(scratch_dir, "few"))
    asked = spark.createDataFrame([("GOOD", 0), ("bad", 0), (None, 0), ("", 0)], schema)
    classes = [r["predicted"] for r in predict_classes(asked, model).collect()]
    assert classes[:2] == [3, 1] and classes[2] == classes[3] is not None
    alike = train_sentence_model(rows.where("value = 1"), os.path.join(scratch_dir, "one"))
    assert {r["predicted"] for r in predict_classes(asked, alike).collect()} == {1}
    in_tasks = trained_model_factory(os.path.join(scratch_dir, "one"))()
    assert isinstance(in_tasks, WordWeightModel) and in_tasks.classify(["good", ""]) == [1, 1]
    with pytest.raises(ValueError, match="no labelled sentences"):
        train_sentence_model(rows.limit(0), os.path.join(scratch_dir, "none"))


def test_held_out_side_depends_on_the_id_alone(spark):
    ids = spark.range(1000).select(is_held_out(F.col("id")).alias("long"), is_held_out(F.col("id").cast("string")).alias("text"))
    assert ids.where("long <> text").isEmpty()
    assert spark.sql("SELECT CAST(NULL AS bigint) AS id").select(is_held_out(F.col("id")).alias("h")).first()["h"] is not None


def test_posts_are_decoded_once_for_training_and_prediction(spark, scratch_dir):
    # Made-up posts, encoded twice as the topic holds them.
    fields = {"geo": None, "user_id": 1, "hashtags": ["x"], "timestamp": "2026-05-04T00:00:00", "screen_name": "made_up"}
    values = [json.dumps(json.dumps({"id": i, "text": f"good day{i}. bad night.", **fields})) for i in range(20)]
    tables = {"topic_messages": [{"msg_offset": i, "arrival_time": datetime(2026, 5, 4), "value": v} for i, v in enumerate(values)],
              "lexicon": [{"word": "good", "weight": 1}, {"word": "bad", "weight": -1}]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(table_path(scratch_dir, name))
    rows = posts.train_sentence_model(spark, scratch_dir)
    assert rows.inputFiles() and not [f for f in rows.inputFiles() if "topic_messages" in f]
    assert rows.count() == 40 and rows.where("label <> predicted").isEmpty()
