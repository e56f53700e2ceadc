"""Mix sources to target weights by Poisson replication.

A source that holds ``n`` of the corpus's documents and shall make up the share
``w`` of a mix of ``total`` documents repeats each document ``w * total / n``
times on average. Each document draws its own number of copies from a Poisson
distribution with that mean, inverted at a uniform number hashed from the seed
and its id. No counting across tasks is needed, and a retried task draws the
same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.batches import documents, stored

# Bytes of source names and rates that are sent to every task; larger tables of rates are joined by a shuffle.
BROADCAST_BYTES = 8_000_000

# Copies added beyond the mean until the remaining probability is below double precision.
SPREAD, LEAST_TERMS = 12.0, 40


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number in [0, 1) hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def poisson(mean: Column, chance: Column) -> Column:
    """The number of copies of which at most that many have a probability above ``chance``.

    The probabilities of 0, 1, 2, ... copies are summed up to where they reach 1,
    so that the work follows the copies drawn.
    """
    terms = F.ceil(mean + F.lit(SPREAD) * F.sqrt(mean)).cast("int") + F.lit(LEAST_TERMS)

    def state(log_p: Column, sum_before: Column, copies: Column) -> Column:
        reached = sum_before + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), reached.alias("reached"), (copies + (reached <= chance).cast("int")).alias("copies"))

    return F.aggregate(
        F.sequence(F.lit(1), terms),
        state(-mean, F.lit(0.0), F.lit(0)),
        lambda acc, k: state(acc["log_p"] + F.log(mean) - F.log(k.cast("double")), acc["reached"], acc["copies"]),
        lambda acc: acc["copies"],
    )


def tempered_rates(docs: DataFrame, temper: float, source_col: str = "source") -> DataFrame:
    """``(mix_source, rate)``: repetition rates that weight a source by its document count to the power ``temper``.

    1 keeps the corpus as it is, 0 gives every source the same weight. The mix
    has as many documents as the corpus on average.
    """
    counts = docs.groupBy(F.col(f"`{source_col}`").alias("mix_source")).agg(F.count("*").cast("double").alias("n"))
    totals = counts.agg(F.sum("n").alias("total"), F.sum(F.pow("n", F.lit(temper))).alias("weights"))
    return counts.join(F.broadcast(totals)).select(
        "mix_source", (F.pow("n", F.lit(temper)) / F.col("weights") * F.col("total") / F.col("n")).alias("rate")
    )


def weighted_rates(docs: DataFrame, weights: dict[str, float], source_col: str = "source") -> DataFrame:
    """``(mix_source, rate)`` for given target weights; sources without a weight get rate 0."""
    scale = math.fsum(weights.values())
    weight = F.coalesce(*(F.when(F.col("mix_source") == s, w / scale) for s, w in weights.items()), F.lit(0.0))
    counts = docs.groupBy(F.col(f"`{source_col}`").alias("mix_source")).agg(F.count("*").cast("double").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(total)).select("mix_source", (weight * F.col("total") / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Documents repeated to their source's rate and shuffled globally.

    ``rates`` has one row per source: ``(mix_source, rate)``. The result has all
    columns of ``docs``, a row per copy, in an order hashed from seed, id and
    copy that mixes all sources. Documents of a null source form a source of
    their own; documents whose source has no rate or rate 0 do not appear. Rows
    that share an id and source draw the same number of copies.
    """
    known = stored(rates.where(F.col("rate") > 0).select("mix_source", "rate"))
    size = known.agg(F.sum(F.coalesce(F.octet_length("mix_source"), F.lit(0)) + 16)).first()[0] or 0
    # The documents' columns stay inside one, whatever their names.
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.join(F.broadcast(known) if size <= BROADCAST_BYTES else known, F.col(f"doc.`{source_col}`").eqNullSafe(F.col("mix_source")))
    doc_id = F.col(f"doc.`{id_col}`")
    copies = F.sequence(F.lit(0), poisson(F.col("rate"), uniform(seed, doc_id)))
    each = rows.select("doc", F.explode(copies).alias("copy")).where("copy > 0")
    placed = each.withColumn("place", F.xxhash64(F.lit(seed), doc_id, F.col("copy")))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")


def mixed_corpus(spark, data_dir: str) -> DataFrame:
    """The corpus with source weights tempered to the square root of their size, a common choice for uneven sources."""
    docs = documents(spark, data_dir)
    return mix_sources(docs, tempered_rates(docs, temper=0.5))
