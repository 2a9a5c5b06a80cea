"""Exact top-k search by inner product over integer term weights.

Candidates are kept as postings: for every term, the weights of a block of
vectors.  A query adds its own weight times each posting to a score array, term
by term, so the scores are complete and exact; the best are then picked by
partition selection.  Queries and candidates both come in blocks of bounded
size, and each task scores one block against the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import load_table

CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
SCALE = 256


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """floor(SCALE * x) of all vectors as rows; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    weights = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    weights[np.arange(weights.shape[1]) < lengths[:, None]] = values.astype(np.int64)
    return weights


def best_in_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, int, int]]:
    """(query row, id, score) of the k best candidates for each query of a block."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(vectors[order].T)
    found = []
    scores, product = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for row, (query_id, weights) in enumerate(zip(query_ids, queries)):
        scores[:] = 0
        for term in np.flatnonzero(weights[: len(postings)]):
            np.multiply(postings[term], weights[term], out=product)
            scores += product
        own, after = np.searchsorted(ids, query_id, "left"), np.searchsorted(ids, query_id, "right")
        places = np.concatenate([np.arange(own), np.arange(after, len(ids))]) if after > own else None
        left = scores if places is None else scores[places]
        if len(left) > k:
            least = np.partition(left, len(left) - k)[len(left) - k]
            chosen = np.flatnonzero(left >= least)
        else:
            chosen = np.arange(len(left))
        # Candidates lie in id order, so a stable sort leaves ties to smaller ids.
        chosen = chosen[np.argsort(-left[chosen], kind="stable")][:k]
        where = chosen if places is None else places[chosen]
        found.extend((row, int(ids[w]), int(scores[w])) for w in where)
    return found


def top_k(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5
) -> DataFrame:
    """The k highest-scoring other rows for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the candidate's id under its own
    name, and ``score``, the inner product of floor(256 x) over the components.

    * Ties go to the smaller id; fewer than k candidates are all returned.
    * Rows whose id or vector is null, or whose vector holds a null or
      non-finite component, take no part.
    * Rows that share a query's id count as its own; a query row that occurs
      several times is searched once.
    * Scores are exact as long as they fit a bigint.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    total, asking = rows.agg(F.count("id"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // CANDIDATES_PER_BLOCK) or 1, -(-asking // QUERIES_PER_BLOCK) or 1

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    place = F.xxhash64("id", "vector")
    candidates = rows.select("id", "vector", F.pmod(place, F.lit(blocks)).cast("int").alias("block"), everywhere(query_blocks).alias("query_block"))
    queries = rows.where("asks").dropDuplicates(["id", "vector"]).withColumn("place", place)
    queries = queries.select(
        "id", "place", "vector", everywhere(blocks).alias("block"), F.pmod("place", F.lit(query_blocks)).cast("int").alias("query_block")
    )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, places = asked["id"].to_numpy(), asked["place"].to_numpy()
        found = best_in_block(ids, _matrix(asked["vector"]), held["id"].to_numpy(), _matrix(held["vector"]), k)
        row, other, score = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"query_id": ids[row], "place": places[row], "other": other, "score": score})

    keys = ["block", "query_block"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(
        search, "query_id long, place long, other long, score long"
    )
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "other")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("other").alias(id_col), "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(load_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS w
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
