"""Stages of the corpus pipeline on rows whose ids are repeated, missing or reused."""

import os

from conftest import data
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_near_duplicates, run
from orderbase.llm.staging import stage


def test_near_duplicates_are_dropped_row_by_row(spark):
    def text(word):
        return " ".join(f"{word}{i}" for i in range(30))

    rows = [
        (1, text("a")), (1, text("a")),  # one row twice
        (None, text("b")), (None, text("b")), (None, text("c")),  # no ids
        (2, text("d")), (3, text("d")), (3, text("e")),  # id 3 names a copy and a text of its own
        (4, None), (4, None), (None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(r.text or "" for r in kept.collect())
    assert texts == ["", "", "", *(text(w) for w in "abcde")]


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """All stages over a small table with repeated rows, missing ids and sources, and empty and very long texts.

    The password is made up for the test.
    """
    docs = spark.read.parquet(data("sf0.001") + "/documents.parquet")
    good = docs.join(spark.read.parquet(data("sf0.001") + "/labels.parquet").where("quality = 1").select("doc_id"), "doc_id")
    first = good.orderBy(F.length("text").desc(), "doc_id").limit(1).select(*docs.columns)
    secret = "password=correcthorsebattery"
    odd = (
        first.withColumn("text", F.concat("text", F.lit(f" {secret} zebrafinch")))
        .union(first.withColumn("doc_id", F.lit(None).cast("long")))
        .union(first.withColumn("source", F.lit(None).cast("string")))
        .union(first.withColumn("text", F.lit(None).cast("string")))
        .union(first.withColumn("text", F.concat("text", F.lit(" " * 1_100_000), F.lit("longgap"))))
    )
    docs.union(odd).withColumn("row", F.lit("clash")).withColumn("score", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(data("sf0.001") + "/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, rows = kept.columns, [kept.count()]
    for _, function in STAGES[:-1]:
        kept = stage(function(spark, kept, str(tmp_path)), "tested")
        assert kept.columns == columns
        rows.append(kept.count())
    assert rows[0] > rows[1] > rows[2] == rows[3]
    assert not kept.where(F.col("text").contains(secret)).count()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in kept.collect())
    packed = run(spark, str(tmp_path))
    assert packed.select(F.sum(F.size("input_ids"))).first()[0] == expected
