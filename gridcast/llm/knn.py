"""Exact nearest neighbours by inner product, as a join of two Voronoi partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import stored

QUERIES_PER_PIVOT = 1024
PIVOTS = (4, 4096)
BLOCK_ROWS = 4096


def quantized(vector: Column) -> Column:
    """floor(256 * x) of every component; null if the vector or one of its components is null or not finite."""
    cast = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(cast, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(False)),
                  F.transform(cast, lambda x: F.floor(x * 256).cast("long")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _packed(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix.astype(np.int64)]


def _unpacked(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int64).reshape(len(vectors), -1).astype(np.float64)


def top_matches(queries: DataFrame, data: DataFrame, k: int, pivots: int | None = None) -> DataFrame:
    """For each query the k data vectors of the highest inner product, exactly; ties go to the smaller id.

    Queries and data are (vec_id long, v array<long>) of one dimension. A vector is no match of itself
    (same id). Both sides are grouped by their nearest pivot. A first pass solves each query within its
    own group and in that way finds a score that its k-th match must reach. The summary of a query group
    is its pivot c, its radius r and the lowest such score s. A data vector x can only matter to the
    group if c.x + r|x| >= s, as no query of the group scores higher with x; only then is it copied
    there. Groups are cut into blocks of bounded size, so a hot group spreads over many tasks.

    Pivots are the data vectors with the smallest id hashes. They steer cost, never results. Where the bound
    rules nothing out, as for random vectors of many dimensions, every group gets a copy of all data, so
    there is one pivot for `QUERIES_PER_PIVOT` queries, within the limits `PIVOTS`.
    Scores are sums of exact integers in float64 (below 2**53). An empty side gives an empty result.
    """
    pivots = pivots or min(max(queries.count() // QUERIES_PER_PIVOT, PIVOTS[0]), PIVOTS[1])
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").toPandas()
    schema = "query_id long, vec_id long, score long"
    if chosen.empty:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centres = _matrix(chosen["v"])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = _matrix(b["v"])
                cell = ((centres ** 2).sum(1) - 2 * (x @ centres.T)).argmin(1)
                yield b.assign(v=_packed(x), cell=cell, gap=np.sqrt(((x - centres[cell]) ** 2).sum(1)))

    asked, known = (stored(side.mapInPandas(assign, "vec_id long, v binary, cell long, gap double"), name)
                    for side, name in ((queries, "knn-queries"), (data, "knn-data")))

    def best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
        """The k best of each row of scores, ties to the smaller id; ids ascend."""
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        m = min(k, scores.shape[1])
        least = -np.partition(-scores, m - 1, axis=1)[:, m - 1]
        rows, columns = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
        found = pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[columns],
                              "score": scores[rows, columns].astype(np.int64)})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        right = right.sort_values("vec_id", ignore_index=True)
        ids, vectors, out = right["vec_id"].to_numpy(), _unpacked(right["v"]), []
        for i in range(0, len(left), 1024):
            part = left.iloc[i:i + 1024]
            out.append(best(_unpacked(part["v"]) @ vectors.T, part["vec_id"].to_numpy(), ids))
        return pd.concat(out)

    def joined(wanted: DataFrame, offered: DataFrame) -> DataFrame:
        """Solves each block of queries with each block of offered vectors of a cell; keeps each query's k best."""
        blocks = [side.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
                  for side, name in ((wanted, "query_blocks"), (offered, "data_blocks"))]
        blocks = blocks[0].join(blocks[1], "cell")

        def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
            return side.join(blocks, "cell").select(
                "vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), f"{own}_blocks").alias(own),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other))

        block = ["cell", "query", "data"]
        wanted, offered = dealt(wanted, "query", "data"), dealt(offered, "data", "query")
        found = wanted.groupBy(*block).cogroup(offered.groupBy(*block)).applyInPandas(solve, schema)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = stored(joined(asked, known), "knn-own-cells")
    reached = own.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")) \
        .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "score")
    # One row per pivot, whatever the number of queries.
    summary = asked.join(reached, "vec_id", "left").groupBy("cell").agg(
        F.max("gap").alias("radius"), F.min(F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))).alias("least")) \
        .toPandas()
    cells, radius, least = (summary[c].to_numpy() for c in ("cell", "radius", "least"))

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if not len(b) or not len(cells):
                continue
            x = _unpacked(b["v"])
            bound = x @ centres[cells].T + np.sqrt((x ** 2).sum(1))[:, None] * radius
            # A little slack covers the rounding of the square roots.
            needed = bound * (1 + 1e-12 * np.sign(bound)) + 1e-6 >= least
            yield b[["vec_id", "v"]].assign(cells=[cells[row] for row in needed])

    copies = stored(known.mapInPandas(replicate, "vec_id long, v binary, cells array<long>"), "knn-copies") \
        .select("vec_id", "v", F.explode("cells").alias("cell"))
    return joined(asked, copies).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, by integer inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("v")) \
        .where("v is not null")
    return top_matches(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
