"""Exact top-k inner-product search over sparse integer vectors.

Queries and candidates are dealt into blocks, and every pair of blocks meets in
one task.  There the candidates' weights are laid out as postings per term.  Term
by term, the postings are scaled by the query weights and added into dense score
arrays, so no candidate is skipped.  The best of each block pair are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one block of candidates, of one block of queries, and queries scored at once.
CANDIDATES, QUERIES, CHUNK = 4096, 4096, 256
_NONE = np.iinfo(np.int64).min


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, and per entry its row, term and weight."""
    table = table.sort_by("id").combine_chunks()
    terms = table.column("terms").combine_chunks()
    weights = table.column("weights").combine_chunks()
    size = np.diff(terms.offsets.to_numpy())
    return (
        table.column("id").to_numpy(), np.repeat(np.arange(len(size)), size),
        terms.flatten().to_numpy(), weights.flatten().to_numpy(),
    )


def _best(k: int):
    def run(queries, candidates):
        out: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            q_ids, q_row, q_term, q_weight = _rows(queries)
            ids, row, term, weight = _rows(candidates)
            order = np.argsort(term, kind="stable")
            row, weight = row[order], weight[order]
            terms, starts = np.unique(term[order], return_index=True)
            ends = np.append(starts[1:], len(row))
            at = np.searchsorted(terms, q_term)
            known = (at < len(terms)) & (terms[np.minimum(at, len(terms) - 1)] == q_term) if len(terms) else at < 0
            first = 0
            while first < len(q_ids):
                # All vectors of one id are scored together.
                last = q_ids[min(first + CHUNK, len(q_ids)) - 1]
                n = int(np.searchsorted(q_ids, last, side="right")) - first
                scale = np.zeros((len(terms), n), np.int64)
                own = known & (q_row >= first) & (q_row < first + n)
                np.add.at(scale, (at[own], q_row[own] - first), q_weight[own])
                scores = np.zeros((len(ids), n), np.int64)
                for t in np.flatnonzero(scale.any(axis=1)):
                    posting = slice(starts[t], ends[t])
                    scores[row[posting]] += weight[posting, None] * scale[t]
                asked, own_first = np.unique(q_ids[first : first + n], return_index=True)
                if len(asked) < n:
                    scores = np.maximum.reduceat(scores, own_first, axis=1)
                first += n
                for j, query in enumerate(asked):
                    score = np.where(ids == query, _NONE, scores[:, j])
                    if len(ids) > k:
                        found = np.flatnonzero(score >= np.partition(score, -k)[-k])
                    else:
                        found = np.arange(len(ids))
                    found = found[score[found] > _NONE]
                    found = found[np.argsort(-score[found], kind="stable")[:k]]
                    out["query_id"].append(np.full(len(found), query))
                    out["id"].append(ids[found])
                    out["score"].append(score[found])
        return pa.table({c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in out.items()})

    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, all if there are fewer.

    Both tables hold ``id long, terms array<int>, weights array<long>``; a term occurs
    once per row and absent terms weigh 0.  Scores are exact while they fit 64 bits.
    A candidate with the query's own id is left out.  Ties go to the smaller id; rows that
    repeat an id compete as rows of their own.  Repeated query rows count once; if a query id
    has several vectors, each candidate has its best score among them.  Rows with a null take no part, and empty
    tables give no rows.  Returns ``query_id, rank, id, score``, ranks from 1.
    """
    whole = "id is not null and terms is not null and weights is not null"
    queries, candidates = queries.where(whole).distinct(), candidates.where(whole)
    across = max(1, -(-queries.count() // QUERIES))
    down = max(1, -(-candidates.count() // CANDIDATES))

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.select("*", block(across).alias("q"), every(down).alias("c"))
    right = candidates.select("*", block(down).alias("c"), every(across).alias("q"))
    best = (
        left.groupBy("q", "c").cogroup(right.groupBy("q", "c"))
        .applyInArrow(_best(k), "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
