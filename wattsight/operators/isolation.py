"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a Spark job.

* **Sampling** -- tree ``t`` trains on the ``sample_size`` rows with the smallest hash of
  ``(id, t, seed)``. A hash threshold sized from the row count first keeps about three
  times the needed rows per tree, so the top-k per tree runs over a few hundred rows, not
  over the whole table repeated per tree. Samples depend only on ids, never on partitioning.
* **Training** -- ``groupBy(tree).applyInPandas``: each task grows one tree (random feature,
  random split between the sample's min and max, depth limit ``ceil(log2 sample_size)``).
* **Scoring** -- the forest is ``n_trees x (2^(depth+1))`` nodes at most, a size fixed by the
  parameters and independent of the data, so it is broadcast and every partition of the
  feature table is scored with ``mapInPandas``. Score ``2^(-E[h(x)] / c(sample_size))``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER = 0.5772156649


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Nodes as rows (feature, split, left, right, size); leaves have feature -1."""
    nodes = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(rows)])
        if depth >= max_depth or len(rows) <= 1:
            return idx
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left_rows, right_rows = rows[sub[:, f] < split], rows[sub[:, f] >= split]
        nodes[idx][0], nodes[idx][1] = f, split
        nodes[idx][2] = build(left_rows, depth + 1)
        nodes[idx][3] = build(right_rows, depth + 1)
        return idx

    build(np.arange(len(x)), 0)
    return nodes


def fit_forest(df: DataFrame, id_col: str, features: list[str], n_trees: int = 100,
               sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Train the forest; returns node rows ``(tree, node, feature, split, left, right, size)``."""
    n = df.count()
    # A tree takes the rows with the smallest hashes; the share kept first holds far more than it needs.
    keep = min(1.0, 3.0 * sample_size / max(n, 1))
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree")
    h = F.xxhash64(F.col(id_col), F.col("tree"), F.lit(seed))
    samples = df.select(id_col, *features, trees).withColumn("_h", h).filter(F.col("_h") / F.lit(2.0 ** 64) + 0.5 <= keep)
    ranked = samples.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h", id_col)))
    samples = ranked.filter(F.col("_r") <= sample_size).select("tree", *features)
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["feature", "split", "left", "right", "size"])
        out.insert(0, "node", np.arange(len(nodes)))
        out.insert(0, "tree", tree)
        return out

    schema = "tree int, node long, feature long, split double, left long, right long, size long"
    return samples.groupBy("tree").applyInPandas(grow, schema)


def score_forest(df: DataFrame, nodes: DataFrame, id_col: str, features: list[str],
                 sample_size: int = 256) -> DataFrame:
    """``(id, score)`` for every row of ``df``; the forest is broadcast to the executors."""
    table = nodes.toPandas().sort_values(["tree", "node"])
    forest = {int(t): g[["feature", "split", "left", "right", "size"]].to_numpy() for t, g in table.groupby("tree")}
    bc = df.sparkSession.sparkContext.broadcast(forest)
    norm = c_factor(sample_size)
    path_beyond = np.array([c_factor(n) for n in range(sample_size + 1)])

    def score(batches):
        trees = bc.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            total = np.zeros(len(x))
            for arr in trees.values():
                feat, split = arr[:, 0].astype(int), arr[:, 1]
                left, right, size = arr[:, 2].astype(int), arr[:, 3].astype(int), arr[:, 4]
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    go_left = x[np.flatnonzero(active), f] < split[node[active]]
                    node[active] = np.where(go_left, left[node[active]], right[node[active]])
                    depth[active] += 1
                    active = feat[node] >= 0
                leaf_size = size[node]
                total += depth + path_beyond[leaf_size.astype(int)]
            mean_path = total / max(len(trees), 1)
            yield pd.DataFrame({id_col: pdf[id_col], "anomaly_score": np.power(2.0, -mean_path / norm)})

    id_type = dict(df.dtypes)[id_col]
    return df.select(id_col, *features).mapInPandas(score, f"{id_col} {id_type}, anomaly_score double")


def kth_largest(df: DataFrame, col: str, k: int, bins: int = 1000) -> float:
    """The ``k``-th largest value of ``col``, found by counting rows in ever narrower ranges."""
    df = df.select(F.col(col).alias("v"))
    low, high = df.agg(F.min("v"), F.max("v")).first()
    while high > low:
        width = (high - low) / bins
        place = F.least(F.floor((F.col("v") - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        counts = df.filter(F.col("v").between(low, high)).groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for r in sorted(counts.collect(), key=lambda r: -r["bin"]):
            if r["n"] >= k:
                break
            k -= r["n"]
        if (r["low"], r["high"]) == (low, high):
            break
        low, high = r["low"], r["high"]
    return high


def flag_top_share(scores: DataFrame, share: float = 0.01, col: str = "anomaly_score") -> DataFrame:
    """Flag the ``ceil(share * n)`` highest scores (ties at the cut are flagged too)."""
    n = scores.count()
    k = max(1, math.ceil(share * n)) if n else 0
    if k == 0:
        return scores.withColumn("is_anomaly", F.lit(False))
    cut = kth_largest(scores, col, k)
    return scores.withColumn("is_anomaly", F.col(col) >= F.lit(cut))
