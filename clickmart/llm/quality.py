"""Keep the documents that resemble a target by importance resampling.

Two generative models give a document's hashed word n-grams a probability: one
counts a sample of target documents, the other all raw text. The logarithm of
their ratio is the document's importance weight. Adding Gumbel noise to it and
keeping the k largest keys draws k documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.batches import HASH_CHARS, documents, id_and_text, stored, text_slices
from clickmart.llm.hashing import FACTORS, WORDS_AND_SIGNS, mixed, word_hashes
from clickmart.llm.mixing import uniform

BUCKETS = 1 << 16

# Labelled documents used at most: half of them show the target, half of them say where to cut.
MAX_LABELS = 20_000

# Bins of one step of the search for the k-th largest key.
BINS = 1024
SAME_WORD = np.uint64(7)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(text, bucket)`` of all words, signs and pairs of neighbours; a word that repeats itself is a pair of its own kind."""
    text, word = word_hashes(texts, WORDS_AND_SIGNS)
    pair = mixed(word[:-1] * FACTORS[0] + word[1:] * FACTORS[3])
    pair[word[1:] == word[:-1]] = SAME_WORD
    inside = text[1:] == text[:-1]
    grams = np.concatenate([word, pair[inside]]) % np.uint64(BUCKETS)
    return np.concatenate([text, text[1:][inside]]), grams.astype(np.int64)


@dataclass
class GramRatio:
    """Log ratio of target to raw probability for every bucket."""

    log_ratio: np.ndarray

    @classmethod
    def of_counts(cls, raw: np.ndarray, target: np.ndarray) -> GramRatio:
        """Smoothed with one raw-distributed gram per bucket, so that buckets without target text stay finite."""
        share = (raw + 1) / (raw.sum() + BUCKETS)
        return cls(np.log((target + share * BUCKETS) / (target.sum() + BUCKETS) / share))

    def weights(self, texts: list[str]) -> np.ndarray:
        text, gram = gram_buckets(texts)
        return np.bincount(text, self.log_ratio[gram], minlength=len(texts))


def fit_ratio(texts: DataFrame, target_ids: DataFrame) -> GramRatio:
    """Count the grams of all ``(doc_id, text)`` rows and of those whose id is among the bounded ``target_ids``."""

    def count(batches):
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            marked = dict.fromkeys(batch.filter(batch["is_target"])["doc_id"].to_pylist())
            for ids, slice_texts in text_slices([batch], HASH_CHARS):
                text, gram = gram_buckets(slice_texts)
                is_target = np.array([i in marked for i in ids])
                totals[0] += np.bincount(gram, minlength=BUCKETS)
                totals[1] += np.bincount(gram[is_target[text]], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(totals[0, seen]), pa.array(totals[1, seen])], names=["bucket", "raw", "target"]
        )

    marked = texts.join(F.broadcast(target_ids.select("doc_id", F.lit(True).alias("is_target"))), "doc_id", "left")
    marked = marked.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    counts = marked.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket")
    table = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    sums = np.zeros((2, BUCKETS))
    sums[:, table["bucket"]] = table[["raw", "target"]].to_numpy().T
    return GramRatio.of_counts(*sums)


def weigh(texts: DataFrame, ratio: GramRatio, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, gumbel_key)`` for every row; the noise is hashed from the seed and the id."""

    def score(batches):
        for ids, slice_texts in text_slices(batches, HASH_CHARS):
            weights = pa.array(ratio.weights(slice_texts), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), weights], names=["doc_id", "log_weight"])

    chance = uniform(seed, "doc_id") + F.lit(2.0**-54)
    scored = texts.mapInArrow(score, "doc_id long, log_weight double")
    return scored.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(chance)))


def largest(keyed: DataFrame, k: int, key: str = "gumbel_key") -> float:
    """The k-th largest key, found by counting keys in ever finer bins; -inf if there are no more than k."""
    rows, low, high = keyed.agg(F.count("*"), F.min(key), F.max(key)).first()
    if k >= rows:
        return float("-inf")
    if k <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / BINS
        number = F.least(F.floor((F.col(key) - F.lit(low)) / F.lit(width)), F.lit(BINS - 1)) if width else F.lit(0)
        inside = keyed.where(F.col(key).between(low, high)).groupBy(number.alias("bin"))
        bins = inside.agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b["bin"]):
            if k <= b["n"]:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
        if len(bins) == 1 and width < 1e-300:
            break
    return high


def clearest_cut(keys: np.ndarray, good: np.ndarray) -> float:
    """The key from which on keeping documents makes the fewest mistakes on labelled ones, good and bad weighing the same."""
    if good.all() or not good.any():
        return float("-inf") if good.all() else float("inf")
    order = np.argsort(keys)
    keys, good = keys[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    kept = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    best = np.flatnonzero(np.isclose(lost + kept, (lost + kept).min()))[0]
    below = keys[best - 1] if best else float("-inf")
    return float((below + keys[best]) / 2) if best and best < len(keys) else float(below)


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, log_weight, gumbel_key, selected)`` for every document.

    ``labels`` has ``(doc_id, quality)``, 1 for documents like the target. At
    most ``MAX_LABELS`` of them are used, picked by a hash of their id. Half of
    those show the target; the others set k, the number of documents to select,
    so that selected and rejected documents agree best with their labels. Counts
    and scores cover all documents. Without labels every document is selected.
    Null and empty texts weigh 0. Rows that share an id draw the same noise.
    """
    texts = id_and_text(docs, id_col, text_col)
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = known.agg(F.min("quality").alias("quality")).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    known = stored(known.orderBy("draw", "doc_id").limit(MAX_LABELS))
    ratio = fit_ratio(texts, known.where("quality = 1 AND draw % 2 = 0"))
    scored = stored(weigh(texts, ratio, seed))
    held_out = scored.join(F.broadcast(known.where("draw % 2 != 0")), "doc_id").select("gumbel_key", "quality").toPandas()
    if len(held_out):
        cut = clearest_cut(held_out["gumbel_key"].to_numpy(), held_out["quality"].to_numpy() == 1)
        k = scored.where(F.col("gumbel_key") >= F.lit(cut)).count()
    else:
        k = scored.count()
    return scored.withColumn("selected", F.col("gumbel_key") >= F.lit(largest(scored, k)))


def quality_of_corpus(spark, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether it is selected as resembling the good ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return resample_by_quality(documents(spark, data_dir), labels)
