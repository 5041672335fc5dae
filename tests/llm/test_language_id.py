"""Language identification by its accuracy on documents that it hasn't seen."""

from pyspark.sql import functions as F

from tallyroll.llm.language_id import Training, identify, language_id_job, train


def test_held_out_accuracy(spark, sf_dir):
    got = language_id_job(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = got.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_texts_without_letters_and_without_training(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "12 !", "a"), (3, "words", None)], "doc_id long, text string, lang string")
    untrained = identify(rows, train(rows.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}
    trained = identify(rows, train(rows, Training(shards=1)))
    assert {r["doc_id"]: r["lang_pred"] for r in trained.collect()} == {1: "und", 2: "und", 3: "a"}
