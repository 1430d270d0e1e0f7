"""Jobs over a folder of text tables: each takes a session and the folder.

Each job runs its operator over the whole table and returns compact columns
(ids, counts, digests) that are easy to store and compare.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbase.llm import boilerplate, lattice, licenses, minhash, mixing, packing, quality, revisits, secret_scan, topk
from orderbase.llm.chat import conversation_trees, format_branches, parse, unescape
from orderbase.llm.dialogue import repair_conversations
from orderbase.llm.repeats import repeated_stretches


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id) -> F.Column:
    """Every fifth document by checksum: never learned from, so scores on it are honest."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 and above is predicted good."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.quality_scores(
        table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label"))
    )
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth vector, on 1/256 steps."""
    vectors = table(spark, folder, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    scaled = vectors.where(finite).select(F.col("vec_id").cast("long").alias("id"), steps.alias("steps"))
    entries = F.filter(
        F.transform("steps", lambda w, i: F.struct(i.alias("term"), w.alias("weight"))), lambda e: e["weight"] != 0
    )
    sparse = scaled.select("id", entries.alias("e")).select("id", F.col("e.term").alias("terms"), F.col("e.weight").alias("weights"))
    found = topk.top_k(sparse.where("id % 50 = 0"), sparse, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings within a label."""
    return lattice.near_duplicates(table(spark, folder, "embeddings"), 0.93)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from each document, with its source's target."""
    return mixing.mixed_sizes(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with coverage and spans."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = secret_scan.with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secret_spans", lambda s: s["kind"] < len(secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.BASE_KINDS)],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("secret_spans")).alias("spans"),
    )


def _piece_digests(batches):
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        rows = []
        ids = batch.column(1)
        flat, at = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        for number, first, pieces in zip(batch.column(0).to_pylist(), at.tolist(), batch.column(2).to_pylist(), strict=False):
            for p in pieces:
                own = flat[first + p["offset"] : first + p["offset"] + p["length"]]
                rows.append((p["doc_id"], p["start"], p["length"], zlib.crc32(np.ascontiguousarray(own)),
                             p["doc_tokens"], number, p["offset"]))
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the packed sequences."""
    packed = packing.pack(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.mapInArrow(
        _piece_digests,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 % or more."""
    return minhash.near_duplicates(table(spark, folder, "documents"), width=2, percent=80)


def _read_back(batches):
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        rows = []
        for tree, text, mask in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns = parse(text)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            learnt = "".join(unescape(text[m["start"] : m["end"]]) for m in mask)
            rows.append((tree, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learnt),
                         hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and digest what is read back from the result."""
    formatted = format_branches(conversation_trees(turns))
    return formatted.select("tree_id", "formatted", "loss_mask").mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def revisit_digests(captures: DataFrame) -> DataFrame:
    """Resolve the revisits among ``captures`` and digest their headers and bodies."""
    return revisits.resolve_revisits(captures).select(
        "record_id", "response_id", "outcome", F.map_keys("headers").alias("header_names"),
        F.col("headers")["date"].alias("date"), F.sha2(F.col("body").cast("binary"), 256).alias("body_sha256"),
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it stands after lines frequent in its source are removed."""
    return boilerplate.remove_frequent_lines(table(spark, folder, "documents")).drop("cleaned")


def repeated_stretch_digests(docs: DataFrame) -> DataFrame:
    """Find the repeated stretches of ``docs`` (``doc_id, text``): the strongest one, and digests of all and of what is left."""
    # The quotient of two numbers below 2**26 as a double tells any two fractions apart.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    told = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = repeated_stretches(docs).withColumn("top", strongest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(told, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def _told_hashes(batches):
    """SHA-256 of each conversation's lines, which arrive together and in order, without holding them."""
    conv_id, digest = None, None
    for batch in batches:
        done = []
        for number, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest is None or number != conv_id:
                if digest is not None:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = number, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pa.RecordBatch.from_pylist([{"conv_id": c, "repaired_sha256": d} for c, d in done], _HASHES)
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}], _HASHES)


_HASHES = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repair conversations (``conv_id, turn, role, text``): the report, and a digest of the repaired messages."""
    repair = repair_conversations(turns)
    told = repair.messages.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", F.concat_ws(":", "role", "text")
    )
    hashes = told.mapInArrow(_told_hashes, "conv_id long, repaired_sha256 string")
    return repair.report.join(hashes, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )
