"""Skew-safe operators agree with brute-force versions on small inputs built here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmart.operators.cooccurrence import cooccurrence_counts
from clickmart.functions.columns import gib
from clickmart.operators.relational import repeat_rows
from clickmart.plans.audits import row_fingerprint
from clickmart.operators.sequence import with_next, with_previous, with_running_max


def _seq_rows(seed=7):
    rng = random.Random(seed)
    rows = []
    # One hot group holding most rows, a few small ones, and repeated (group, t) values.
    for g, n in [("hot", 400), ("a", 5), ("b", 1), ("c", 30)]:
        for _ in range(n):
            t = rng.randint(0, 50)
            rows.append((g, t, rng.randint(0, 3), rng.choice(["x", "y", None])))
    return rows


def test_repeat_rows_emits_exact_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", None)], "k string, n long")
    got = Counter(r.k for r in repeat_rows(df, "n", chunk=3).collect())
    assert got == Counter({"b": 1, "c": 7})


def test_with_next_and_previous_match_plain_window(spark):
    df = spark.createDataFrame(_seq_rows(), "g string, t long, k long, v string")
    bucket = F.floor(F.col("t") / 7)
    w = Window.partitionBy("g").orderBy("t", "k", "v")
    want_next = df.withColumn("next_v", F.lead("v").over(w)).withColumn("next_t", F.lead("t").over(w))
    got_next = with_next(df, ["g"], ["t", "k", "v"], ["v", "t"], bucket)
    cols = ["g", "t", "k", "v", "next_v", "next_t"]
    assert Counter(map(tuple, got_next.select(cols).collect())) == Counter(map(tuple, want_next.select(cols).collect()))
    want_prev = df.withColumn("prev_t", F.lag("t").over(w))
    got_prev = with_previous(df, ["g"], ["t", "k", "v"], ["t"], bucket)
    cols = ["g", "t", "k", "v", "prev_t"]
    assert Counter(map(tuple, got_prev.select(cols).collect())) == Counter(map(tuple, want_prev.select(cols).collect()))


def test_running_max_matches_plain_window(spark):
    rows = [(g, t, k, (t if k == 0 else None)) for g, t, k, _ in _seq_rows(3)]
    df = spark.createDataFrame(rows, "g string, t long, k long, s long")
    # Ties on (t, k) are frequent here; a range frame makes tied rows see each other's values.
    w = Window.partitionBy("g").orderBy("t", "k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("m", F.max("s").over(w))
    got = with_running_max(df, ["g"], ["t", "k"], "s", F.floor(F.col("t") / 5), "m")
    cols = ["g", "t", "k", "s", "m"]
    assert Counter(map(tuple, got.select(cols).collect())) == Counter(map(tuple, want.select(cols).collect()))


def test_cooccurrence_matches_brute_force(spark):
    rng = random.Random(11)
    items = [f"p{i}" for i in range(40)]
    rows = []
    for t in range(300):
        basket = rng.sample(items, rng.randint(1, 6))
        rows += [(f"t{t}", p) for p in basket]
    rows += [("big", p) for p in items]  # one large basket
    rows += [("t1", None), (None, "p1"), ("t2", rows[0][1])]
    df = spark.createDataFrame(rows, "g string, i string")
    baskets: dict[str, set] = {}
    for g, i in rows:
        if g is not None and i is not None:
            baskets.setdefault(g, set()).add(i)
    want = Counter()
    for b in baskets.values():
        for a, c in combinations(sorted(b), 2):
            want[(a, c)] += 1
    # Small blocks cut most baskets into several pieces.
    for block_items in (2048, 3):
        got = {(r.item_a, r.item_b): r.together for r in cooccurrence_counts(df, "g", "i", block_items).collect()}
        assert got == dict(want)


def test_check_counts_in_one_pass_match_brute_force(spark):
    from clickmart.operators.quality import check_counts_in_one_pass

    rng = random.Random(5)
    # Keys with repeats and nulls, a hot key holding most rows, and nullable measure columns.
    keys = ["hot"] * 60 + ["a", "a", "b", None, None, "c"]
    rows = [(k, rng.choice([1, 2, None]), rng.choice(["x", None]), rng.choice([-1, 0, 5])) for k in keys]
    df = spark.createDataFrame(rows, "k string, n long, s string, v long")
    rule = F.col("v") < 0

    def brute(nulls_match):
        counts = Counter(r[0] for r in rows)
        repeated = sum(1 for k, c in counts.items() if c > 1 and (nulls_match or k is not None))
        return {
            "null_n": sum(r[1] is None for r in rows),
            "null_s": sum(r[2] is None for r in rows),
            "repeated_keys": repeated,
            "broken_rows": sum(r[3] < 0 for r in rows),
            "total": sum(r[3] for r in rows),
        }

    for nulls_match in (True, False):
        got = check_counts_in_one_pass(df, ["n", "s"], ["k"], nulls_match, rule, {"total": F.col("v")}).collect()
        assert len(got) == 1
        assert got[0].asDict() == brute(nulls_match)

    flat = check_counts_in_one_pass(df, ["n", "s"]).collect()[0].asDict()
    assert flat == {"null_n": brute(True)["null_n"], "null_s": brute(True)["null_s"]}

    empty = check_counts_in_one_pass(df.where(F.lit(False)), ["n"], ["k"], False, rule).collect()[0].asDict()
    assert empty == {"null_n": 0, "repeated_keys": 0, "broken_rows": 0}


def test_cooccurrence_with_chunks_that_hold_no_pair(spark):
    # Thousands of one-item groups fill whole chunks without a single pair; a few real baskets follow.
    rows = [("a1", "p"), ("a1", "q"), ("a2", "p"), ("a2", "q"), ("a2", "solo")]
    rows += [(f"b{k:05d}", "solo") for k in range(9000)]
    rows += [("c1", "p"), ("c1", "q")]
    df = spark.createDataFrame(rows, "g string, i string").repartition(1)
    got = {(r.item_a, r.item_b): r.together for r in cooccurrence_counts(df, "g", "i").collect()}
    assert got == {("p", "q"): 3, ("p", "solo"): 1, ("q", "solo"): 1}


def test_pair_stream_never_yields_an_empty_frame():
    import pandas as pd

    from clickmart.operators.cooccurrence import CHUNK_ROWS, _stream_pairs

    groups = [f"b{k:05d}" for k in range(3 * CHUNK_ROWS)]
    batch = pd.DataFrame({"g": ["a1", "a1"] + groups, "i": ["p", "q"] + ["solo"] * len(groups), "own": 0, "a": 0, "b": 0})
    outs = list(_stream_pairs(iter([batch])))
    assert outs and all(len(o) for o in outs)
    assert sum(len(o) for o in outs) == 1


def test_row_fingerprint_tells_where_nulls_are(spark):
    rows = [("x", None, [("a", None)]), (None, "x", [("a", None)]), ("x", None, [(None, "a")]), ("x", None, [("a", None)])]
    df = spark.createDataFrame(rows, "region string, city string, items array<struct<p: string, q: string>>")
    assert df.select(row_fingerprint(df.columns)).distinct().count() == 3


def test_gib_rounds_once(spark):
    df = spark.createDataFrame([(1_079_110_318,), (5 * 2**30 + 2**29,), (None,)], "b long")
    assert [r[0] for r in df.select(gib("b")).collect()] == [1.0, 5.5, None]


def test_cooccurrence_work_follows_baskets_not_the_catalogue(spark):
    # A wide catalogue: every product is in one basket of two. One basket holds 3,000 others.
    pairs = spark.range(60_000).selectExpr("cast(id div 2 as string) g", "concat('p', id) i")
    large = spark.range(3_000).selectExpr("'large' g", "concat('q', id) i")
    counts = cooccurrence_counts(pairs.union(large), "g", "i", 1000)
    assert counts.where("item_a LIKE 'p%'").count() == 30_000
    assert counts.where("item_a LIKE 'q%'").agg(F.count("*"), F.max("together")).first()[:] == (3_000 * 2_999 // 2, 1)
