"""Pack tokenized documents into fixed-length sequences along a space-filling curve.

Each text becomes a hashed vector of its byte trigrams, projected to a few
dimensions.  Its position on a Hilbert curve through that space is the sort key:
Spark range-partitions documents by it, so similar ones are neighbours, and each
partition cuts its stream of tokens into full sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

LENGTH, END = 1024, 0
#: Hashed vector length, curve dimensions and bits per dimension (60 bits in all).
HASHED, DIMENSIONS, BITS = 512, 4, 15
#: Pre-tokenization pattern and special token of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of rows of integer coordinates below ``2**bits``.

    Undoes, from the coarsest bit down, the reflections and exchanges that the curve
    applies in each cell, then interleaves the Gray-decoded bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            flip = (x[i] >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap if i else 0
    for i in range(1, n):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= parity
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """Curve position of each text; texts shorter than three bytes lie at the centre."""
    axes = np.random.default_rng(11).normal(size=(HASHED, DIMENSIONS))
    places = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        if len(raw) > 2:
            mixed = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D) >> 23
            vector = np.sqrt(np.bincount(mixed, minlength=HASHED))
            places[i] = (vector - vector.mean()) @ axes / np.linalg.norm(vector)
    top = (1 << BITS) - 1
    return hilbert_keys(np.clip((places + 4) / 8 * top, 0, top).astype(np.int64), BITS)


def load_encoding(folder: str):
    """The byte-level BPE vocabulary of ``folder``, special tokens included."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def load_encoder(folder: str) -> Callable[[str | None], np.ndarray]:
    """A function that gives the ids of a whole text, followed by the end id."""
    encoding = load_encoding(folder)

    def token_ids(text: str | None) -> np.ndarray:
        try:
            ids = encoding.encode(text or "", allowed_special="all")
        except ValueError:
            # The pattern runs out of stack on about a million blanks in a row.  The same
            # vocabulary in the other library has no such limit, but is several times slower.
            from tokenizers import Tokenizer

            slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            ids = slow.encode(text, add_special_tokens=False).ids
        return np.array([*ids, END], np.int32)

    return token_ids


def _cutter(folder: str, length: int):
    """Cut a partition's tokens into sequences: one output row per sequence."""

    fields = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("offset", pa.int64()),
                        ("length", pa.int64()), ("doc_tokens", pa.int64())])
    names = ["sequence_id", "input_ids", "pieces"]

    def run(batches):
        token_ids = load_encoder(folder)
        number = TaskContext.get().partitionId() << 40
        held, filled, pieces = [], 0, []
        ready: list[tuple] = []

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in ready], pa.int64()), pa.array([r[1] for r in ready], pa.list_(pa.int32())),
                 pa.array([r[2] for r in ready], pa.list_(fields))], names)
            ready.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, start = token_ids(text), 0
                while start < len(ids):
                    part = ids[start : start + length - filled]
                    pieces.append({"doc_id": doc_id, "start": start, "offset": filled,
                                   "length": len(part), "doc_tokens": len(ids)})
                    held.append(part)
                    start, filled = start + len(part), filled + len(part)
                    if filled == length:
                        ready.append((number, np.concatenate(held), pieces))
                        number, held, filled, pieces = number + 1, [], 0, []
                        if len(ready) == 500:
                            yield flush()
        if filled:
            ready.append((number, np.concatenate(held), pieces))
        if ready:
            yield flush()

    return run


def pack(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH) -> DataFrame:
    """Sequences of at most ``length`` tokens that hold every token of ``docs`` exactly once.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Every row is tokenized whole and
    ends with id 0; a null or empty text is that id alone.  Repeated rows and null ids
    are packed like any other.  Only the last sequence of a partition can be short.
    Returns ``sequence_id, input_ids, pieces``; ``pieces`` lists ``doc_id, start, offset,
    length, doc_tokens``: ids ``start`` to ``start + length`` of a document lie at
    ``offset``.  An empty table gives no sequence.
    """

    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series(curve_keys(texts.tolist()))

    place = F.pandas_udf(keys, LongType())
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", place("text").alias("place"))
        .repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
    )
    return ordered.select("doc_id", "text").mapInArrow(
        _cutter(tokenizer_dir, length),
        "sequence_id long, input_ids array<int>, pieces array<struct<"
        "doc_id:long,start:long,offset:long,length:long,doc_tokens:long>>",
    )
