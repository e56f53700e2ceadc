"""Approximate nearest neighbours by an adaptive scan of vector dimensions.

Vectors are rotated at random and dealt into lists around centroids. A query
scans the lists of its nearest centroids, as many as a brute-force trial on a
sample shows to be needed, a few dimensions at a time. After a random rotation
the inner product in the first d of D dimensions, scaled by D/d, estimates the
whole one with a known spread. A candidate whose estimate is too far below the
query's bar is abandoned; the others go on to the next columns. The bar is what
the query's k-th best among a few vectors reaches, which every query is compared
with. Survivors are scored exactly on the original vectors.

All queries of a list are scanned together, as matrix products, until few pairs
are left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import stored

# Vectors the centroids are fitted on at most, vectors per list aimed at, and most lists.
FIT_ROWS, LIST_ROWS, MAX_LISTS = 20_000, 2048, 4096

# Rows of a list (or of its queries) that one task holds, and dimensions scanned at a time.
BLOCK_ROWS, COLUMNS = 8192, 16

# Vectors that every query is compared with at most, and the share of all vectors that they may be.
SHOWN_ROWS, SHOWN_SHARE = 4096, 1 / 8

# Pairs of query and candidate scanned at once, numbers held of each side to score pairs, and rows compared with all centroids at once.
PAIRS, PAIR_VALUES, SLICE_ROWS = 1 << 18, 1 << 20, 256

# Share of pairs left from which on they are scanned one by one.
FEW = 1 / 32

# Share of the sample's true neighbours that must lie in the lists a query scans, and queries it is measured with.
COVERAGE, TRIAL_QUERIES = 0.97, 500

# Standard deviations that an estimate may lie below the bar before a candidate is abandoned.
DEVIATIONS = 3


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, v)`` without vectors that are null or zero or hold a null or non-finite component."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), v.alias("v")).where("vec_id IS NOT NULL")
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def fit_centroids(sample: np.ndarray, lists: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Centroids by Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        near = nearest_list(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        sizes = np.bincount(near, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def nearest_lists(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """All lists of every row, the nearest first."""
    return np.argsort((centroids**2).sum(axis=1) - 2 * rows @ centroids.T, axis=1, kind="stable")


def nearest_list(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest list of every row."""
    sizes, near = (centroids**2).sum(axis=1), np.zeros(len(rows), np.int64)
    for at in range(0, len(rows), SLICE_ROWS):
        near[at : at + SLICE_ROWS] = np.argmin(sizes - 2 * rows[at : at + SLICE_ROWS] @ centroids.T, axis=1)
    return near


def lists_to_probe(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must scan to find its neighbours, measured by brute force on the sample."""
    if len(sample) < 2:
        return 1
    trial = sample[:: max(1, len(sample) // TRIAL_QUERIES)]
    k = min(k + 1, len(sample))
    near = np.argpartition(-trial @ sample.T, k - 1, axis=1)[:, :k]
    place = np.argsort(nearest_lists(trial, centroids), axis=1)
    depth = np.take_along_axis(place, nearest_list(sample, centroids)[near], axis=1)
    return int(np.quantile(depth, COVERAGE, method="higher")) + 1


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products row by row in double precision; equal vectors get equal scores wherever they stand."""
    return (vectors * queries).sum(axis=1)


def first_bars(queries: np.ndarray, shown: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest inner product of every query with the shown vectors; minus infinity if they are fewer."""
    if len(shown) < k:
        return np.full(len(queries), -np.inf)
    return np.partition(queries @ shown.T, len(shown) - k, axis=1)[:, len(shown) - k]


def adaptive_scan(
    queries: np.ndarray, bars: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int, columns: int = COLUMNS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, with ids and scores of each one's k best vectors that reach its bar; ties go to the smaller id.

    ``columns`` dimensions are scanned at a time. Over random rotations, the
    inner product s of q and x has in d of D dimensions the mean s d/D and a
    variance of at most (|q|^2 |x|^2 + s^2) d/D (1 - d/D) / D.
    """
    dims, turned, turned_queries = vectors.shape[1], vectors @ rotation, queries @ rotation
    longest = np.sqrt((queries**2).sum(axis=1) * (vectors**2).sum(axis=1).max())
    bars = np.maximum(bars, -longest)

    def least(done: int) -> np.ndarray:
        """What a candidate must reach in its first ``done`` dimensions."""
        share = done / dims
        return share * bars - DEVIATIONS * np.sqrt(share * (1 - share) / dims) * np.hypot(longest, bars) - 1e-9 * longest

    found = []
    step = max(1, PAIRS // len(ids))
    for at in range(0, len(queries), step):
        part = slice(at, at + step)
        sums, done, alive = 0.0, 0, None
        while done < dims and (alive is None or np.count_nonzero(alive) > FEW * alive.size):
            sums = sums + turned_queries[part, done : done + columns] @ turned[:, done : done + columns].T
            done = min(done + columns, dims)
            alive = sums >= least(done)[part, None]
        pairs = np.flatnonzero(alive)
        q, x, sums = at + pairs // len(ids), pairs % len(ids), sums.ravel()[pairs]
        while done < dims:
            sums = sums + (turned_queries[q, done : done + columns] * turned[x, done : done + columns]).sum(axis=1)
            done = min(done + columns, dims)
            near = sums >= least(done)[q]
            q, x, sums = q[near], x[near], sums[near]
        size = max(1, PAIR_VALUES // dims)
        scores = [exact_scores(vectors[x[n : n + size]], queries[q[n : n + size]]) for n in range(0, len(q), size)]
        scores = np.concatenate([np.zeros(0), *scores])
        order = np.lexsort((ids[x], -scores, q))
        order = order[np.arange(len(q)) - np.searchsorted(q, q[order]) < k]
        found.append((q[order], ids[x[order]], scores[order]))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k nearest vectors found for each query, by inner product.

    ``is_query`` is a condition on ``vec_id``. Candidates are all vectors but
    the query's own id; ties go to the smaller id. Vectors that are null, zero
    or hold a null or non-finite component take no part, nor do vectors of
    another length than the most frequent one. Fewer than k candidates are all
    returned. Of equal vectors only the k + 1 smallest ids are indexed, since no
    query can return another. Other columns are ignored.
    """
    usable = stored(usable_vectors(vectors, id_col, vector_col))
    lengths = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    dims = lengths["n"] if lengths else 1
    usable = usable.where(F.size("v") == dims)
    copies = Window.partitionBy("v").orderBy("vec_id")
    indexed = stored(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    rows, digest = indexed.count(), F.xxhash64(F.lit(seed), "vec_id")
    drawn = indexed.select(digest.alias("digest"), "v").orderBy("digest").limit(FIT_ROWS).toPandas()
    sample = np.array(drawn["v"].tolist()).reshape(-1, dims) if len(drawn) else np.ones((1, dims))
    centroids = fit_centroids(sample, max(1, min(MAX_LISTS, rows // LIST_ROWS)), seed)
    probes = lists_to_probe(sample, centroids, k)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]

    # The shown vectors, those of the smallest digests, are one more list, which every query scans.
    digests, extra = drawn["digest"].to_numpy(np.int64), len(centroids)
    limit = int(digests[min(SHOWN_ROWS, int(rows * SHOWN_SHARE))]) if len(digests) else 0
    shown = sample[: np.searchsorted(digests, limit)]

    def assign(frames):
        for frame in frames:
            rows = np.array(frame["v"].tolist()).reshape(-1, dims)
            near = np.where(frame["shown"], extra, nearest_list(rows, centroids))
            yield pd.DataFrame({"list": near, "vec_id": frame["vec_id"], "v": frame["v"]})

    marked = indexed.withColumn("shown", digest < limit)
    listed = stored(marked.mapInPandas(assign, "list int, vec_id long, v array<double>"))
    sizes = np.zeros(extra + 1, np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))

    def probe(frames):
        for frame in frames:
            for at in range(0, len(frame), SLICE_ROWS):
                asking = frame.iloc[at : at + SLICE_ROWS]
                q = np.array(asking["v"].tolist()).reshape(-1, dims)
                order = nearest_lists(q, centroids)
                enough = np.argmax(np.cumsum(sizes[order], axis=1) >= min(k + 1, sizes[:extra].sum()), axis=1) + 1
                lists = [[extra, *o[: max(probes, n)].tolist()] for o, n in zip(order, enough, strict=True)]
                yield pd.DataFrame({"lists": lists, "query_id": asking["vec_id"], "q": asking["v"], "bar": first_bars(q, shown, k + 1)})

    queries = stored(usable.where(is_query).mapInPandas(probe, "lists array<int>, query_id long, q array<double>, bar double"))
    queries = queries.select(F.explode("lists").alias("list"), "query_id", "q", "bar")
    asked = {row["list"]: -(-row["count"] // BLOCK_ROWS) for row in queries.groupBy("list").count().collect()}
    parts = np.array([asked.get(i, 0) for i in range(extra + 1)])

    def numbers(counts: np.ndarray):
        """A list's number of blocks as a lookup in a bounded array."""
        return F.element_at(F.lit([int(c) for c in counts]), F.col("list") + 1)

    # Every block of a list meets every block of its queries.
    left = listed.withColumn("block", F.pmod(F.xxhash64("vec_id"), numbers(blocks)).cast("int"))
    left = left.where(numbers(parts) > 0).withColumn("part", F.explode(F.sequence(F.lit(0), numbers(parts) - 1)))
    right = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), numbers(parts)).cast("int"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), numbers(blocks) - 1)))

    def scan(key: tuple, rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, own = rows["vec_id"].to_numpy(), np.array(rows["v"].tolist())
        asked_by, q = asking["query_id"].to_numpy(), np.array(asking["q"].tolist())
        # Shown vectors are compared in all dimensions, so that every query finds k.
        columns = dims if key[0] == extra else COLUMNS
        at, near, scores = adaptive_scan(q, asking["bar"].to_numpy(), ids, own, rotation, k + 1, columns)
        other = near != asked_by[at]
        return pd.DataFrame({"query_id": asked_by[at][other], "vec_id": near[other], "score": scores[other]})

    keys = ["list", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(scan, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_sample(spark, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)
