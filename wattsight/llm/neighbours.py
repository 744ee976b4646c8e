"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are lengthened by one component to a common norm, after which the largest inner product
is the smallest distance. A table hashes a vector to the cell in which its projections on a few
random Gaussian directions fall. The difference of two projections is normal with the distance of
the vectors as deviation, so for each query the chance that a neighbour lies in a cell can be
worked out. A query visits cells in order of that chance until the chances add up to the wanted
recall. The distance to expect comes from a fixed sample, which can only overstate it. A query that
finds fewer rows than wanted is then compared with all.

Cells are cut into blocks of rows and of queries; one task compares one block with another, so no
cell has to fit a task. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import limit_batches, store
from wattsight.sources.tables import read_table

TABLES = 2
DIRECTIONS = 3
WIDTH = 1.0
PROBE_MASS = 0.85
SAMPLE = 2_000
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 4_096
SEED = 7


def usable(vector: Column) -> Column:
    """Whether all components are finite and not all are zero; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def normal_below(x: np.ndarray) -> np.ndarray:
    """Distribution function of the normal distribution, to about three digits."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.07056 * x ** 3, -60, 60)))


class Hashing:
    """Gaussian directions of each table, the common norm and a sample of vectors."""

    def __init__(self, sample: np.ndarray, norm: float, tables: int, directions: int, width: float, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.norm, self.width = max(norm, 1e-300), width
        self.directions = random.standard_normal((tables, sample.shape[1] + 1, directions))
        self.shifts = random.uniform(0, width, (tables, 1, directions))
        self.sample = self.lengthened(sample)

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        """Rows scaled by the common norm, with the component that brings them to length 1."""
        scaled = vectors / self.norm
        return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))])

    def projected(self, table: int, rows: np.ndarray) -> np.ndarray:
        return (rows @ self.directions[table] + self.shifts[table]) / self.width

    def probes(self, table: int, queries: np.ndarray, radius: np.ndarray, mass: float) -> tuple[np.ndarray, np.ndarray]:
        """Query numbers and cells to visit, the likeliest cells of each query first."""
        at = self.projected(table, queries)
        reach = int(np.ceil(2.5 * min(2.0, radius.max(initial=0)) / self.width)) + 1
        steps = np.arange(-reach, reach + 1)
        cells = np.floor(at)[:, :, None] + steps
        spread = np.maximum(radius, 1e-9)[:, None, None] / self.width
        chance = normal_below((cells + 1 - at[:, :, None]) / spread) - normal_below((cells - at[:, :, None]) / spread)
        grid = np.stack(np.meshgrid(*[np.arange(len(steps))] * at.shape[1], indexing="ij"), -1).reshape(-1, at.shape[1])
        joint = np.prod([chance[:, d, grid[:, d]] for d in range(at.shape[1])], axis=0)
        order = np.argsort(-joint, axis=1, kind="stable")
        upto = np.cumsum(np.take_along_axis(joint, order, 1), axis=1)
        visited = np.hstack([np.ones((len(queries), 1), bool), upto[:, :-1] < mass])
        query, place = np.nonzero(visited)
        chosen = grid[order[query, place]]
        return query, np.stack([cells[query, d, chosen[:, d]] for d in range(at.shape[1])], 1).astype(np.int64)


def cell_key(table: int, cells: np.ndarray) -> np.ndarray:
    """One number for a table and a cell."""
    key = np.full(len(cells), table, dtype=np.int64)
    for column in cells.T:
        key = key * 4096 + (column + 2048)
    return key


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best_pairs(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and score of the ``k`` best rows per query, ties to smaller ids.

    A matrix product picks candidates with a little to spare; their scores are then summed anew
    one by one, so that a score doesn't depend on the block in which it is computed.
    """
    rough = queries @ rows.T
    if rough.shape[1] > k:
        least = np.partition(rough, -k, axis=1)[:, -k][:, None]
        query, row = np.nonzero(rough >= least - 1e-9 * np.abs(least) - 1e-300)
    else:
        query, row = (x.ravel() for x in np.indices(rough.shape))
    score = (queries[query] * rows[row]).sum(axis=1)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], row[kept], score[kept]


def best_rows(query_cells: DataFrame, row_cells: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` best rows (``hits``) for each ``query`` among those that share a cell with it.

    Both sides have ``id``, ``vector`` and ``cell``; ``classes`` tells the ids of equal vectors.
    """
    counts = row_cells.groupBy("cell").count()
    query_counts = query_cells.groupBy("cell").count().withColumnRenamed("count", "queries")
    blocks = store(counts.join(query_counts, "cell").select(
        "cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("row_blocks"),
        F.ceil(F.col("queries") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "cell-blocks")

    def block(df: DataFrame, own: str, other: str) -> DataFrame:
        """Deal the rows of a cell to its blocks, once for each block of the other side."""
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return df.join(blocks, "cell").select("cell", mine, every, "id", "vector")

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        ids = right["id"].to_numpy()
        query, row, score = best_pairs(matrix(left["vector"]), matrix(right["vector"]), ids, k + 1)
        return pd.DataFrame({"query": left["id"].to_numpy()[query], "id": ids[row], "score": score})

    keys = ["cell", "row_block", "query_block"]
    found = (
        block(query_cells, "query", "row").groupBy(*keys).cogroup(block(row_cells, "row", "query").groupBy(*keys))
        .applyInPandas(compared, "query long, id long, score double")
    )
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "id"))), 1, k + 1)
    merged = found.groupBy("query").agg(best.alias("best")).select("query", F.explode("best").alias("hit"))
    merged = merged.join(classes.select(F.col("id").alias("_id"), "ids"), F.col("hit.id") == F.col("_id"))
    merged = merged.select("query", F.explode(F.transform("ids", lambda i: F.struct(F.col("hit.far").alias("far"), i.alias("id")))).alias("hit"))
    return merged.groupBy("query").agg(F.slice(F.array_sort(F.collect_list("hit")), 1, k + 1).alias("hits"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = TABLES, directions: int = DIRECTIONS,
            width: float = WIDTH, mass: float = PROBE_MASS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query among ``vectors`` (``vec_id``, ``embedding``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. A row is never its own neighbour.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do those of
    another dimension than most of the sample. Equal vectors are all found, by their smallest ids.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    embedding = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    text = F.to_json("vector")
    rows = rows.withColumn("same", F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")))

    sample = rows.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(sample.str.len().mode()[0])
    rows = rows.where(F.size("vector") == size)
    norm = rows.select(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    hashing = Hashing(matrix(sample[sample.str.len() == size]), norm, tables, directions, width)

    # Of equal vectors the k + 1 smallest ids are enough, as a query may be one of them.
    classes = (
        rows.groupBy("same", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
        .agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids"), F.max("is_query").alias("is_query"))
        .withColumn("ids", F.slice("ids", 1, k + 1))
        .groupBy("same").agg(F.first("vector").alias("vector"), F.flatten(F.collect_list("ids")).alias("ids"), F.max("is_query").alias("is_query"))
        .withColumn("ids", F.slice(F.array_sort("ids"), 1, k + 1))
    )
    classes = store(classes.withColumn("id", F.get("ids", F.lit(0))), "vector-classes")

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = hashing.lengthened(matrix(frame["vector"]))
            for table in range(tables):
                yield frame.assign(cell=cell_key(table, np.floor(hashing.projected(table, points)).astype(np.int64)))

    def probing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 512):
                part = frame.iloc[start: start + 512].reset_index(drop=True)
                vectors = matrix(part["vector"])
                points = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.zeros((len(part), 1))])
                closeness = points @ hashing.sample.T
                among = min(k + 1, closeness.shape[1])
                least = np.partition(closeness, -among, axis=1)[:, -among]
                radius = np.sqrt(np.maximum(0, 2 - 2 * least))
                for table in range(tables):
                    query, cells = hashing.probes(table, points, radius, mass)
                    yield part.iloc[query].assign(cell=cell_key(table, cells))

    cells = "id long, vector array<double>, cell long"
    row_cells = classes.select("id", "vector").mapInPandas(placed, cells)
    query_cells = classes.where("is_query").select("id", "vector").mapInPandas(probing, cells)
    answers = store(best_rows(query_cells, row_cells, classes, k), "neighbour-rows")

    least = min(k + 1, classes.agg(F.sum(F.size("ids"))).first()[0] or 0)
    full = answers.where(F.size("hits") >= least)
    short = store(classes.where("is_query").join(full.select(F.col("query").alias("id")), "id", "left_anti").select("id", "vector", F.lit(0).alias("cell")), "short-queries")
    if not short.isEmpty():
        answers = full.unionAll(best_rows(short, classes.select("id", "vector", F.lit(0).alias("cell")), classes, k))
    answers = answers.join(classes.where("is_query").select(F.col("id").alias("query"), "same"), "query").select("same", "hits")
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, k)
    return (
        rows.where("is_query").select(F.col("vec_id").alias("query_id"), "same").join(answers, "same")
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one by id."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
