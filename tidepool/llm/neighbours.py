"""Exact top-k inner products by adding up weighted postings, dimension by dimension.

Every group of queries meets every part of the candidates in one task. Candidates
pass through it in batches that hold one posting array per dimension; there each
query's weights are added into a dense array of scores, its best candidates are
picked, and the picks of all batches are merged. A row holds one vector, so no
batch grows with the tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: About as many vectors meet in one cell: candidates of one part and queries of one group.
CANDIDATES, QUERIES = 8192, 8192


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and the weights by dimension and vector, of rows of ``vec_id`` and ``weights``."""
    vectors = batch.column("weights")
    n = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    dense = np.zeros((len(batch), int(n.max(initial=0))), np.int64)
    dense[np.arange(dense.shape[1]) < n[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return batch.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), np.ascontiguousarray(dense.T)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, postings: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best candidates of each query in one batch, by score and then by smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.take(postings, order, axis=1)
    # The narrowest numbers that hold every sum: they pass through the processor's caches soonest.
    reach = int(np.abs(queries).max(initial=0)) * int(np.abs(postings).max(initial=0)) * len(postings)
    exact = np.int32 if reach < np.iinfo(np.int32).max else np.int64
    queries, postings, product = queries.astype(exact), postings.astype(exact), np.empty(len(ids), exact)
    own = zip(np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right"))
    picks, best = [], []
    for weights, (first, last) in zip(queries.T, own):
        scores = np.zeros(len(ids), exact)
        for term in np.flatnonzero(weights[: len(postings)]):
            scores += np.multiply(postings[term], weights[term], out=product)
        pick = np.arange(len(ids))
        if len(ids) > k + last - first:
            scores[first:last] = np.iinfo(exact).min
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            pick = np.concatenate((above, level[: k - len(above)]))
        pick = pick[(pick < first) | (pick >= last)]
        picks.append(ids[pick])
        best.append(scores[pick])
    asked = np.repeat(query_ids, [len(pick) for pick in picks])
    return pa.RecordBatch.from_pydict({"query_id": asked, "vec_id": np.concatenate(picks), "score": np.concatenate(best).astype(np.int64)})


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query its ``k`` other vectors of highest integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); a component
    x counts as ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer
    candidates gets all of them. Rows without an id, without a vector, or with a
    null or non-finite component take no part. Rows repeated with the same id
    and vector count once; a missing dimension counts as zero.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
        .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights"))
        .dropDuplicates()
    )
    # Only ids are read to size the grid: parts of candidates by groups of queries.
    sizes = vectors.agg(F.count("vec_id").alias("candidates"), F.count_if(is_query).alias("queries")).first()
    parts, groups = (max(1, math.ceil(n / size)) for n, size in ((sizes["candidates"], CANDIDATES), (sizes["queries"], QUERIES)))
    place = F.xxhash64("vec_id")
    part, group = F.pmod(place, F.lit(parts)), F.pmod(place, F.lit(groups))
    queries = rows.where(is_query).select("vec_id", "weights", F.lit(0).alias("side"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), group.alias("group"))
    candidates = rows.select("vec_id", "weights", F.lit(1).alias("side"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    cells = queries.unionByName(candidates).select("vec_id", "weights", "side", (F.col("part") * groups + F.col("group")).cast("int").alias("cell"))
    # Each cell is one task; its queries come first and stay, its candidates pass by.
    cells = cells.repartitionById(parts * groups, F.col("cell")).sortWithinPartitions("side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            is_candidate = pc.equal(batch.column("side"), 1)
            asked.append(batch.filter(pc.invert(is_candidate)))
            passing = batch.filter(is_candidate)
            if len(passing):
                asked = [some for some in asked if len(some)]
                ids, postings = _matrix(passing)
                for some in asked:
                    yield _best(*_matrix(some), ids, postings, k)

    picks = cells.mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return picks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five best matches among all ``embeddings`` of each whose ``vec_id`` is divisible by ``every``."""
    return top_k(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % every == 0)
