"""Build a training set from a table of documents, stage by stage.

Every stage takes all rows its predecessor kept and is written before the next
begins, so a lost executor or a stopped run costs one stage at most.  A stage is
a function of ``(spark, docs, sf_dir)``; ``sf_dir`` is the folder of the source
tables, of which the first stage reads ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbase.llm import minhash, mixing, packing, quality, secret_scan
from orderbase.llm.queries import held_out, table
from orderbase.llm.staging import small, stage

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc`` for every row, whatever its id; written, so that every row keeps its number."""
    return stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def _without(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents of ``numbered`` but for the ``rows``."""
    return numbered.join(small(stage(rows, "dropped")), "row", "left_anti").select("doc.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    numbered = _numbered(docs)
    labels = table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    ids = numbered.select("row", F.col("doc.doc_id").alias("doc_id"))
    scores = quality.quality_scores(
        numbered.select(F.col("row").alias("doc_id"), "doc.text"), labels.join(ids, "doc_id").select(F.col("row").alias("doc_id"), "label")
    )
    return _without(numbered, scores.where(F.col("score") < LEAST_QUALITY).select(F.col("doc_id").alias("row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles, whatever the ids."""
    numbered = _numbered(docs)
    found = minhash.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    return _without(numbered, found.where("not kept").select(F.col("doc_id").alias("row")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the text."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its target share of words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and cut into sequences of 1024 tokens, similar documents side by side."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
