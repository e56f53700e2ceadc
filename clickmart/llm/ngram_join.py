"""Find near duplicates: documents linked by the Jaccard similarity of their word n-grams.

The join loses no link and never forms all pairs of a large group:

1. Documents with equal n-gram sets fall together to one representative.
2. Two sets within the threshold differ by at most k n-grams. Dealt into more
   than k groups by hash, they agree exactly in one group at least, so only
   documents that share the digest of a group can be linked. A set that fills
   too few groups to be sure of that is dealt again.
3. Where several share one, the sizes of their hash groups are points of an
   R-tree. The overlap of two sets is at most the sum of the smaller counts of
   each group. Subtrees and pairs whose bound is too low are left out, and so
   are pairs that are already connected. Very many documents are compared in
   blocks, every pair of blocks in a task of its own.
4. What the bounds connect is verified on the n-gram sets themselves.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.batches import HASH_CHARS, documents, id_and_text, stored, text_slices
from clickmart.llm.hashing import FACTORS, mixed, word_hashes
from clickmart.operators.graph import connected_components

# Dimensions of a document's point, points per leaf of the tree, and documents whose sets one task compares.
DIMENSIONS, LEAF, BLOCK = 256, 32, 512

# Times that the n-grams of a set are dealt into groups at most, and documents of one digest whose points a task compares.
DEALS, POINT_BLOCK = 4, 4096

# N-grams of the sets in one block (about; two blocks meet in a task), and those that it looks up together.
BLOCK_GRAMS, RANGE_GRAMS = 2**21, 2**20

# Documents whose cell is sent to every task (16 bytes each); more are joined.
BROADCAST_ROWS = 1_000_000

# Counts are stored in a byte; the largest value stands for any count from there on.
FULL = 2**8 - 1

SMALLEST_LEVEL, LEVEL_GROWTH, LARGEST_SET = 5, 1.5, 2**40


def least_overlap(sizes, percent: int):
    """N-grams that two sets of this total size share at least if their similarity reaches ``percent``."""
    return -(-percent * sizes // (100 + percent))


@lru_cache
def levels(percent: int) -> tuple[list[int], list[int]]:
    """Upper set sizes of the levels, and the most n-grams by which linked sets of a level differ."""
    tops = [SMALLEST_LEVEL]
    while tops[-1] < LARGEST_SET:
        tops.append(int(tops[-1] * LEVEL_GROWTH) + 1)
    apart = [max(s - 2 * least_overlap(s, percent) for s in range(max(0, 2 * top - 60), 2 * top + 1)) for top in tops]
    return tops, apart


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's n-grams; a text of fewer words is one n-gram, one without words has none."""
    text, word = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    ends = np.cumsum(counts)
    grams = np.zeros(max(0, len(word) - width + 1), np.uint64)
    for k in range(width):
        grams = mixed(grams + word[k : k + len(grams)] * FACTORS[k % 4] + np.uint64(k))
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= width:
            sets.append(np.unique(grams[end - n : end - width + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for w in word[end - n : end]:
                whole = mixed(whole * FACTORS[1] + w)
            sets.append(whole)
    return sets


def group_digests(grams: np.ndarray, percent: int) -> np.ndarray:
    """Digests of which two linked, different sets share at least one.

    A set that fills more groups than it has n-grams apart from any linked set
    of the level agrees with each of them in a filled group. Until it does, it is
    dealt again. Of two sets, the one that needs fewer deals so meets the other.
    """
    tops, apart = levels(percent)
    found = []
    largest = len(grams) * 100 // percent
    for level in range(bisect_left(tops, len(grams)), bisect_left(tops, largest) + 1):
        differ = (len(grams) + min(largest, tops[level])) * (100 - percent) // (100 + percent)
        if differ == 0:
            continue
        groups = np.uint64(apart[level] + apart[level] // 10 + 4)
        for deal in range(DEALS):
            group = (grams * (FACTORS[2] + np.uint64(2 * deal)) >> np.uint64(32)) % groups
            order = np.argsort(group, kind="stable")
            group = group[order]
            starts = np.flatnonzero(np.diff(group, prepend=np.uint64(2**63)))
            sums = np.add.reduceat(mixed(grams[order]), starts)
            found.append(mixed(sums + group[starts] * FACTORS[3] + np.uint64(level + deal * len(tops))))
            if len(starts) > differ:
                break
        else:
            # The group in agreement may be empty in every deal: all such sets of a level meet.
            found.append(np.array([level], np.uint64))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


class Forest:
    """Connected groups of the numbers 0 to n - 1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect every ``a[i]`` with ``b[i]``."""
        for x, y in zip(self.root[a].tolist(), self.root[b].tolist(), strict=True):
            x, y = self.root[x], self.root[y]
            if x != y:
                self.root[self.root == max(x, y)] = min(x, y)


class CountTree:
    """R-tree of count vectors: every node knows its members' largest counts and smallest set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(points)) if members is None else members
        own = points[self.members]
        self.high, self.least_size = own.max(axis=0), int(sizes[self.members].min())
        self.parts: list[CountTree] = []
        if len(self.members) > LEAF:
            widest = np.argmax(self.high - own.min(axis=0))
            order = self.members[np.argsort(own[:, widest], kind="stable")]
            half = len(order) // 2
            self.parts = [CountTree(points, sizes, order[:half]), CountTree(points, sizes, order[half:])]


def connect_by_bound(points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For every point the least member of its group, where pairs connect if their counts allow a link."""
    forest = Forest(len(points))
    tree = CountTree(points, sizes)
    waiting = [(tree, tree)]
    while waiting:
        a, b = waiting.pop()
        if np.minimum(a.high, b.high).sum() < least_overlap(a.least_size + b.least_size, percent):
            continue
        if a.parts or b.parts:
            if a is b:
                left, right = a.parts
                waiting += [(left, right), (left, left), (right, right)]
            elif len(a.members) >= len(b.members):
                waiting += [(part, b) for part in a.parts]
            else:
                waiting += [(a, part) for part in b.parts]
            continue
        roots = forest.root[a.members], forest.root[b.members]
        if (roots[0] == roots[0][0]).all() and (roots[1] == roots[0][0]).all():
            continue
        bound = np.minimum(points[a.members][:, None], points[b.members][None]).sum(axis=2)
        i, j = np.nonzero(bound >= least_overlap(sizes[a.members][:, None] + sizes[b.members][None], percent))
        forest.connect(a.members[i], b.members[j])
    return forest.root


def add_common(common: np.ndarray, owner: np.ndarray, grams: np.ndarray) -> None:
    """Add to ``common[i, j]`` how many of ``grams`` the sets i and j share; ``owner`` names the set of each."""
    _, gram, uses = np.unique(grams, return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    keep = uses[gram] > 1
    owner, gram = owner[keep], column[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    width = 4096
    for begin in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [begin, begin + width])
        has = np.zeros((len(common), min(width, int(gram[-1]) + 1 - begin)), np.float32)
        has[owner[a:b], gram[a:b] - begin] = 1
        common += has @ has.T


def connect_by_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the least member of its group, where pairs connect if their similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)))
    # Hashes are evenly spread, so that equal ranges of them hold about as many n-grams.
    ranges = max(1, -(-int(sizes.sum()) // RANGE_GRAMS))
    bounds = np.array([2**64 * k // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, bounds), len(s)] for s in sets])
    for begin, end in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        grams = np.concatenate([s[b:e] for s, b, e in zip(sets, begin, end, strict=True)])
        add_common(common, np.repeat(np.arange(len(sets)), end - begin), grams)
    common = common.astype(np.int64)
    i, j = np.nonzero(np.triu((100 + percent) * common >= percent * (sizes[:, None] + sizes[None]), 1))
    forest = Forest(len(sets))
    forest.connect(i, j)
    return forest.root


def set_keys(texts: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key)`` of every ``(doc_id, text)``; the key is null for a text without words."""

    def keys(batches):
        for ids, slice_texts in text_slices(batches, HASH_CHARS):
            sets = shingle_sets(slice_texts, width)
            both = [np.array([mixed(s).sum(), mixed(s * FACTORS[3] + FACTORS[0]).sum()], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([k if len(s) else None for k, s in zip(both, sets, strict=True)], pa.binary()),
                }
            )

    return texts.mapInArrow(keys, "doc_id long, n_shingles long, set_key binary")


def points_and_digests(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, point, digests)`` of every ``(doc_id, text)``."""

    def profile(batches):
        for ids, slice_texts in text_slices(batches, HASH_CHARS):
            sets = shingle_sets(slice_texts, width)
            groups = [(s >> np.uint64(40)).astype(np.int64) % DIMENSIONS for s in sets]
            points = [np.minimum(np.bincount(g, minlength=DIMENSIONS), FULL).astype(np.uint8).tobytes() for g in groups]
            digests = pa.array([group_digests(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(points, pa.binary()), digests],
                names=["doc_id", "n_shingles", "point", "digests"],
            )

    return texts.mapInArrow(profile, "doc_id long, n_shingles long, point binary, digests array<long>")


def runs(batches, key: str):
    """Tables of sorted batches, cut so that rows of one key are never parted, with the starts and lengths of the keys."""
    waiting: list[pa.RecordBatch] = []

    def table(parts: list[pa.RecordBatch]):
        whole = pa.Table.from_batches(parts)
        keys = whole[key].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return whole, starts, np.diff(np.append(starts, len(keys)))

    for batch in batches:
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or waiting and waiting[-1][key][-1].as_py() != keys[-1]:
            if any(len(b) for b in (*waiting, batch.slice(0, cut))):
                yield table([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield table(waiting)


def shared_groups(digests: DataFrame) -> DataFrame:
    """``(group, doc_id, blocks)``: every set of several documents that have a digest in common, listed once.

    ``blocks`` is the number of blocks in which the set is compared.
    """

    def share(batches):
        for table, starts, counts in runs(batches, "digest"):
            ids = table["doc_id"].to_numpy()
            # Copies share most of their digests, and so the same members again and again.
            members = np.add.reduceat(mixed(ids.view(np.uint64)), starts)
            members[counts == 1] = 0
            group, first = np.unique(members, return_index=True)
            first = first[group != 0]
            rows = np.repeat(starts[first] - np.cumsum(counts[first]) + counts[first], counts[first])
            rows += np.arange(len(rows))
            group = np.repeat(group[group != 0], counts[first]).view(np.int64)
            blocks = np.repeat(-(-counts[first] // POINT_BLOCK), counts[first]).astype(np.int32)
            columns = [pa.array(group), pa.array(ids[rows]), pa.array(blocks)]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "doc_id", "blocks"])

    rows = digests.repartition("digest").sortWithinPartitions("digest", "doc_id")
    return rows.mapInArrow(share, "group long, doc_id long, blocks int").distinct()


def in_block_pairs(rows: DataFrame) -> DataFrame:
    """``rows`` with ``a`` and ``b``: every row once for each pair of blocks that its own block is part of."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other"))


def candidate_links(distinct: DataFrame, percent: int) -> DataFrame:
    """``(vertex, link)``: documents with the same link may be near duplicates, all others are not."""
    groups = shared_groups(distinct.select(F.explode("digests").alias("digest"), "doc_id"))
    task = F.when(F.col("blocks") == 1, F.col("group")).otherwise(F.xxhash64("group", "a", "b"))
    groups = in_block_pairs(groups).select(task.alias("group"), "doc_id")
    rows = groups.join(distinct.select("doc_id", "n_shingles", "point"), "doc_id")

    def connect(batches):
        for table, starts, counts in runs(batches, "group"):
            ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
            points = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, DIMENSIONS).astype(np.int64)
            points[points == FULL] = LARGEST_SET
            # Most groups are pairs; their bounds are computed together.
            first = starts[counts == 2]
            bound = np.minimum(points[first], points[first + 1]).sum(axis=1)
            first = first[bound >= least_overlap(sizes[first] + sizes[first + 1], percent)]
            vertices, links = [ids[first], ids[first + 1]], [ids[first], ids[first]]
            for start, n in zip(starts[counts > 2].tolist(), counts[counts > 2].tolist(), strict=True):
                own = ids[start : start + n]
                root = connect_by_bound(points[start : start + n], sizes[start : start + n], percent)
                grouped = np.bincount(root, minlength=n)[root] > 1
                vertices.append(own[grouped])
                links.append(own[root[grouped]])
            edges = pd.DataFrame({"vertex": np.concatenate(vertices), "link": np.concatenate(links)}).drop_duplicates()
            yield pa.RecordBatch.from_pandas(edges, preserve_index=False)

    rows = rows.select("group", "doc_id", "n_shingles", "point").repartition("group").sortWithinPartitions("group", "doc_id")
    return rows.mapInArrow(connect, "vertex long, link long").distinct()


def verified_links(texts: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """``(vertex, link)`` of the documents of ``cells`` (``(doc_id, cell, n_shingles)``) whose n-gram sets are similar enough."""
    parts = F.greatest(F.count("*") / F.lit(BLOCK), F.sum("n_shingles") / F.lit(BLOCK_GRAMS))
    blocks = cells.groupBy("cell").agg(F.ceil(parts).cast("int").alias("blocks"))
    cells = stored(cells.select("doc_id", "cell").join(blocks, "cell"))
    few = cells.count() <= BROADCAST_ROWS
    rows = texts.join(F.broadcast(cells) if few else cells, "doc_id")

    def sets_of(batches):
        for batch in batches:
            done = 0
            for ids, slice_texts in text_slices([batch.select(["doc_id", "text"])], HASH_CHARS):
                sets = pa.array([s.tobytes() for s in shingle_sets(slice_texts, width)], pa.binary())
                rest = batch.slice(done, len(ids))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([rest["doc_id"], rest["cell"], rest["blocks"], sets], names=["doc_id", "cell", "blocks", "grams"])

    sets = rows.select("doc_id", "text", "cell", "blocks").mapInArrow(sets_of, "doc_id long, cell long, blocks int, grams binary")
    # A cell of several blocks is compared block by block, every pair of blocks in a task of its own.
    pairs = in_block_pairs(sets).select("cell", "a", "b", "doc_id", "grams")

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy()
        order = np.argsort(ids)
        root = connect_by_sets([np.frombuffer(rows["grams"].iloc[k], np.uint64) for k in order], percent)
        ids = ids[order]
        return pd.DataFrame({"vertex": ids, "link": ids[root]})

    return pairs.groupBy("cell", "a", "b").applyInPandas(verify, "vertex long, link long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the near-duplicate group of every document.

    Two documents are linked if the sets of their distinct ``width``-word
    n-grams have a Jaccard similarity of at least ``percent`` percent.
    ``component_id`` is the smallest id reachable over links, the document's own
    included. Words are runs of characters other than ASCII white space, A to Z
    in lower case. A text of fewer words is one n-gram. Null, empty and blank
    texts have none and are linked with nothing. Ids are unique; other columns
    are ignored.
    """
    texts = id_and_text(docs, id_col, text_col)
    known = stored(set_keys(texts, width))
    first = stored(known.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")))
    others = known.join(first, "doc_id", "left_anti").select("doc_id")
    distinct = stored(points_and_digests(texts.join(others, "doc_id", "left_anti"), width, percent))
    cells = connected_components(stored(candidate_links(distinct, percent)))
    cells = cells.select(F.col("vertex").alias("doc_id"), F.col("component").alias("cell"))
    links = stored(verified_links(texts, cells.join(distinct.select("doc_id", "n_shingles"), "doc_id"), width, percent))
    linked = connected_components(links.where("vertex != link").union(links.where("vertex != link").select("link", "link")))
    groups = first.join(linked.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
    groups = groups.select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return known.join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_corpus(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word n-grams at a similarity of 0.85."""
    return near_duplicates(documents(spark, data_dir), width=4, percent=85)
