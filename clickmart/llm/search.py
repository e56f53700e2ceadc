"""Rank all documents for each item of a query set by the words they share.

Only the items' own terms matter, so their vocabulary is compact. Documents are
read once and kept as sparse counts of these terms. Scoring multiplies dense
tiles: the impacts of the terms in some documents times the weights of the terms
in the items. All factors are whole numbers, and a tile's sums stay below 2**53,
where doubles are exact, so that equal scores stay equal in any order of adding.
Every task keeps the best documents of each item, ties by id, and Spark ranks
what the tasks kept.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import HASH_CHARS, documents, id_and_text, stored, text_slices
from clickmart.llm.hashing import BLANK, WORDS, word_hashes

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
TERMS = WORDS.copy()
TERMS[[b for b in range(0x80) if not chr(b).isalnum()]] = BLANK

# Items searched in one pass over the documents, and characters of their texts (about).
BLOCK_ITEMS, BLOCK_CHARS = 4096, 4_000_000

# Documents and terms of one tile. An impact stays below 10**6, and no weight of a tile passes LARGEST_WEIGHT.
TILE_DOCS, TILE_TERMS = 1024, 1024
LARGEST_WEIGHT = 2**53 // 10**6 // TILE_TERMS


def term_counts(texts: list[str], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(terms of each text, text, term, count)``: only terms of the sorted ``vocabulary`` are listed, by their places in it."""
    text, term = word_hashes(texts, TERMS)
    place = np.minimum(np.searchsorted(vocabulary, term), max(0, len(vocabulary) - 1))
    known = vocabulary[place] == term if len(vocabulary) else np.zeros(len(term), bool)
    both, counts = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return np.bincount(text, minlength=len(texts)), *np.divmod(both, max(1, len(vocabulary))), counts


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)``: the terms of the vocabulary in each ``(doc_id, text)``, as 32-bit integers."""

    def index(batches):
        for ids, texts in text_slices(batches, HASH_CHARS):
            totals, text, term, count = term_counts(texts, vocabulary)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            spans = list(zip(cuts[:-1], cuts[1:], strict=True))
            columns = [[x[a:b].astype(np.int32).tobytes() for a, b in spans] for x in (term, count)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_terms": pa.array(totals, pa.int64()),
                    "terms": pa.array(columns[0], pa.binary()),
                    "counts": pa.array(columns[1], pa.binary()),
                }
            )

    return docs.mapInArrow(index, "doc_id long, n_terms long, terms binary, counts binary")


def document_frequencies(index: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the ``terms`` occurs."""

    def count(batches):
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.int32), minlength=terms)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["term", "n"])

    sums = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(terms, np.int64)
    frequencies[sums["term"]] = sums["n"]
    return frequencies


def add_scores(scores: np.ndarray, entries: tuple, weights: tuple, terms: int) -> None:
    """Add to ``scores[item, document]`` the products of all impacts and weights of the same term, tile by tile.

    ``entries`` are ``(term, document, impact)`` and ``weights`` ``(term, item, weight)``, both sorted by term.
    """
    for begin in range(0, terms, TILE_TERMS):
        a, b = np.searchsorted(entries[0], [begin, begin + TILE_TERMS])
        c, d = np.searchsorted(weights[0], [begin, begin + TILE_TERMS])
        width = min(TILE_TERMS, terms - begin)
        impacts = np.zeros((width, scores.shape[1]))
        impacts[entries[0][a:b] - begin, entries[1][a:b]] = entries[2][a:b]
        rest = weights[2][c:d]
        while rest.any():
            # Heavier weights are added in several rounds.
            part = np.minimum(rest, LARGEST_WEIGHT)
            tile = np.zeros((scores.shape[0], width))
            tile[weights[1][c:d], weights[0][c:d] - begin] = part
            scores += (tile @ impacts).astype(np.int64)
            rest = rest - part


def best_of(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of every item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < k
    return item[keep], doc[keep], score[keep]


def search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``(item, item_id, doc_id, score)`` of the documents that tasks keep for the given ``(item_id, text)`` rows."""
    text, term = word_hashes([r.text for r in items], TERMS)
    vocabulary, term = np.unique(term, return_inverse=True)
    index = stored(index_documents(docs, vocabulary))
    known, length = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    rarity = [math.floor(1000 * math.log((2 * known + 2) / (2 * df + 1))) for df in document_frequencies(index, len(vocabulary)).tolist()]
    pairs, repeats = np.unique(term * len(items) + text, return_counts=True)
    term, item = np.divmod(pairs, max(1, len(items)))
    weights = term, item, repeats * np.array(rarity, np.int64)[term]
    item_ids = pa.array([r.item_id for r in items], pa.int64())
    sent = docs.sparkSession.sparkContext.broadcast((weights, item_ids))

    def search(batches):
        weights, item_ids = sent.value
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones((len(item_ids), 1), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(begin, TILE_DOCS)
                size = 25 + 75 * tile["n_terms"].to_numpy() * known // max(1, length)
                found = [b"".join(tile[c].to_pylist()) for c in ("terms", "counts")]
                term, count = (np.frombuffer(f, np.int32).astype(np.int64) for f in found)
                doc = np.repeat(np.arange(len(tile)), [len(t.as_buffer()) // 4 for t in tile["terms"]])
                order = np.argsort(term, kind="stable")
                term, count, doc = term[order], count[order], doc[order]
                scores = np.zeros((len(item_ids), len(tile)), np.int64)
                add_scores(scores, (term, doc, 10**9 * count // (1000 * count + 8 * size[doc])), weights, len(vocabulary))
                if len(tile) > k:
                    # A document that ties with the last one kept so far may still come before it.
                    least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k, None])
                item, doc = np.nonzero(scores >= least)
                new = item, tile["doc_id"].to_numpy()[doc], scores[item, doc]
                best = best_of(*(np.concatenate(pair) for pair in zip(best, new, strict=True)), k)
        item, doc, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), item_ids.take(pa.array(item)), pa.array(doc), pa.array(score)], names=["item", "item_id", "doc_id", "score"]
        )

    return index.mapInArrow(search, "item long, item_id long, doc_id long, score long")


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring documents of every item, equal scores by ascending id.

    Terms are runs of letters, digits and characters beyond ASCII, A to Z in
    lower case. With N documents that have terms, L terms in all of them, n in
    this one and df documents holding a term, the term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and the score sums weight times
    ``10**9 * tf // (1000 * tf + 8 * (25 + 75 * n * N // L))`` over the item's
    terms, repeats included. Documents that score 0 are left out. Null and empty
    texts have no terms; rows that repeat an item are ranked one by one, rows
    that repeat a document take a rank each, and other columns are ignored.

    Items are searched in blocks, each in a pass of its own over the documents.
    """
    texts = id_and_text(docs, id_col, text_col)
    asked = id_and_text(items, item_id_col, item_text_col).withColumnRenamed("doc_id", "item_id")
    count, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [
        search_block(texts, asked.where(block == b).collect(), k).withColumn("block", F.lit(b)) for b in range(blocks)
    ]
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by their words, the first to look at for leaked test data."""
    return ranked_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
