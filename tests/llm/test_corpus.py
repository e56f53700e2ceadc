from __future__ import annotations

import base64
import hashlib
import itertools
import json
import math
import random
import re
import time
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm import exact_dedup, mixing, nearest, ngram_join, quality, secrets, sharding


def smallest_capacity(sizes, shards):
    """Brute force over all contiguous splits."""
    ends = [0, *itertools.accumulate(sizes)]
    cuts = itertools.combinations_with_replacement(range(len(ends)), shards - 1)
    return min(max(ends[b] - ends[a] for a, b in itertools.pairwise([0, *c, len(sizes)])) for c in cuts)


def test_shards_are_minimax_and_keep_equal_texts_together(corpus):
    texts = ["x" * n for n in (1, 5, 9, 2, 40, 7, 7, 7, 3, 30, 12)] + [None, ""]
    rows = sharding.shard_documents(corpus(texts), shards=3).collect()
    groups, bytes_of, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in rows:
        groups[texts[r.doc_id] or ""].add(r.shard)
        bytes_of[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    totals = defaultdict(int)
    for t in texts:
        totals[hashlib.sha256((t or "").encode()).hexdigest()] += len(t or "") + 1
    assert max(bytes_of.values()) == smallest_capacity([totals[k] for k in sorted(totals)], 3)
    assert sharding.shard_documents(corpus([])).count() == 0


def test_near_duplicates_equal_brute_force(corpus):
    rng = random.Random(5)
    texts = [None, "", "  ", "one two", "ONE two", "one"]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 300]))]
        for edits in (0, 0, 1, 1, 2, 4, 9):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k : k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()})
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in ngram_join.near_duplicates(corpus(texts), width=4, percent=85).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == root


def test_linked_sets_share_a_digest_that_others_lack():
    rng = np.random.default_rng(3)
    for size in [*range(4, 60), *range(60, 700, 16)] * 5:
        grams = rng.integers(0, 2**64, size, dtype=np.uint64)
        shorter, other = grams[: -(-size * 80 // 100)], rng.integers(0, 2**64, size, dtype=np.uint64)
        digests = ngram_join.group_digests(grams, 80)
        assert np.isin(digests, ngram_join.group_digests(shorter, 80)).any()
        assert not np.isin(digests, ngram_join.group_digests(other, 80)).any()


def test_large_groups_are_compared_in_blocks(corpus, monkeypatch):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join([*words, f"e{k}"]) for k in range(30)] + ["nothing like the others at all", "one more text of its own"]
    monkeypatch.setattr(ngram_join, "POINT_BLOCK", 4)
    distinct = ngram_join.points_and_digests(corpus(texts).select("doc_id", "text"), 5, 80)
    groups = ngram_join.shared_groups(distinct.select(F.explode("digests").alias("digest"), "doc_id"))
    pairs = ngram_join.in_block_pairs(groups.where("blocks = 8"))
    assert 0 < pairs.groupBy("group", "a", "b").count().agg(F.max("count")).first()[0] < 30
    found = ngram_join.near_duplicates(corpus(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [0] * 30 + [30, 31]


def test_sets_compare_alike_in_many_hash_ranges(monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**64, 900, dtype=np.uint64)
    sets = [np.unique(base[rng.random(900) < share]) for share in (0.99, 0.97, 0.9, 0.8, 0.5) for _ in range(6)]
    whole = ngram_join.connect_by_sets(sets, 85)
    monkeypatch.setattr(ngram_join, "RANGE_GRAMS", 1000)
    assert (ngram_join.connect_by_sets(sets, 85) == whole).all() and 1 < len(set(whole)) < len(sets)


def test_tree_connects_what_the_bound_allows():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.poisson(3, (30, 16)), 8, axis=0) + (rng.random((240, 16)) < 0.03)
    sizes = points.sum(axis=1)
    found = ngram_join.connect_by_bound(points, sizes, 85)
    forest = ngram_join.Forest(len(points))
    bound = np.minimum(points[:, None], points[None]).sum(axis=2)
    forest.connect(*np.nonzero(bound >= ngram_join.least_overlap(sizes[:, None] + sizes[None], 85)))
    assert (found == forest.root).all()


def test_exact_duplicates(corpus):
    texts = ["Same Text", "same text", None, "", "other", "same text "]
    expected = {0: 1, 1: 1, 2: 3, 3: 3, 4: 4, 5: 5}
    rows = exact_dedup.mark_duplicates(corpus(texts)).collect()
    assert {r.doc_id: r.keep_id for r in rows} == expected
    assert {r.doc_id for r in rows if r.kept} == set(expected.values())
    weak = exact_dedup.mark_duplicates(corpus(texts), digest=lambda text: F.substring(text, 1, 1)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in weak) == sorted((r.doc_id, r.keep_id, r.group_size) for r in rows)


def test_mix_meets_its_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "b").when(F.col("id") % 10 < 9, "a").alias("source"))
    mixed = mixing.mix_sources(rows, mixing.weighted_rates(rows, {"a": 1.0, "b": 3.0}), seed=4)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", "b"}
    assert abs(counts["a"] - 5_000) < 350 and abs(counts["b"] - 15_000) < 600
    assert mixed.columns == rows.columns


def test_quality_agrees_with_held_out_labels(corpus, spark):
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "rivers", "stones"]
    texts = [" ".join(rng.choices(words, k=60)) + (" ### $$$" * 12 if k % 5 == 0 else ".") for k in range(800)] + [None, ""]
    labels = spark.createDataFrame([(k, int(k % 5 != 0)) for k in range(400)], "doc_id long, quality int")
    rows = quality.resample_by_quality(corpus(texts), labels).collect()
    right = sum(r.selected == (r.doc_id % 5 != 0) for r in rows if 400 <= r.doc_id < 800)
    assert len(rows) == len(texts) and right >= 392
    none = labels.where("doc_id < 0")
    assert all(r.selected for r in quality.resample_by_quality(corpus(texts[:5]), none).collect())


def test_kth_largest_key(spark):
    keyed = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 3, 3, 9, -2]], "gumbel_key double")
    assert [quality.largest(keyed, k) for k in (1, 2, 3, 4, 5, 6)] == [9, 5, 3, 3, 3, 1]


def test_secrets_are_confirmed_by_structure():
    # All credentials here are made up for the test.
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    fake = f"{part({'alg': 'HS256'})}.bm90IGpzb24.c2lnbmF0dXJl"
    inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2b\x65\x70" + b"\x04\x22\x04\x20" + b"7" * 32
    key = b"\x30" + bytes([len(inner)]) + inner
    kinds = lambda text: [k for _, _, k in secrets.find_secrets(text)]
    assert kinds(token) == ["jwt"] and kinds(fake) == []
    assert kinds(base64.b64encode(key).decode()) == ["der_key"] and kinds(key.hex()) == ["hex", "hex_key"]
    assert kinds(base64.b64encode(key[:-3]).decode()) == []
    assert kinds("Password: 'short' secret = abcdefghijkl AKIA" + "A1" * 8) == ["assign", "access"]
    assert kinds("password = secret : abcdefghijklmn") == []


def test_keys_end_where_their_lengths_say():
    # All keys here are made up for the test.
    field = lambda value: len(value).to_bytes(4, "big") + value
    inner = b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2b\x65\x70" + b"\x04\x22\x04\x20" + b"7" * 32
    small = b"\x30" + bytes([len(inner)]) + inner
    numbers = b"".join(b"\x02\x40" + bytes([k]) * 64 for k in range(1, 10))
    large = b"\x30\x82" + len(numbers).to_bytes(2, "big") + numbers
    public = field(b"ssh-ed25519") + field(b"8" * 32)
    rsa = field(b"ssh-rsa") + field(b"\x01\x00\x01") + field(b"9" * 257)
    private = secrets.SSH_PRIVATE + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(public) + field(b"6" * 136)
    for key, kind in ((small, "der_key"), (large, "der_key"), (public, "ssh_key"), (rsa, "ssh_key"), (private, "ssh_key")):
        code = base64.b64encode(key).decode()
        lines = [code[k : k + 64] for k in range(0, len(code), 64)]
        for gap in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n", '\\n" +\n    "', '"\n  "'):
            body = gap.join(lines)
            for before, after in (("", ""), ("key:" + gap, gap + "Then more"), ("", gap + "-----END"), ("MAP" + gap, gap + body)):
                found = [s for s in secrets.find_secrets(before + body + after) if s[2] in ("der_key", "ssh_key")]
                start = len(before)
                again = [(start + len(body + gap), start + 2 * len(body) + len(gap), kind)] if after.endswith(body) else []
                assert found == [(start, start + len(body), kind), *again], (kind, gap, before, after)
    for digits in (small.hex(), small.hex().upper(), large.hex().upper()):
        assert ("hex_key", 4, 4 + len(digits)) in [(k, a, b) for a, b, k in secrets.find_secrets(f"key {digits} end")]


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 8))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert set(got) == set(range(0, 300, 20))
    hits = 0
    for q, found in got.items():
        order = np.lexsort((np.arange(300), -(vectors * vectors[q]).sum(axis=1)))
        hits += len(set(order[order != q][:5].tolist()) & set(found))
    assert hits >= 0.9 * 75


def test_neighbours_across_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 200)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 128)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        assert r.rank == len(got[r.query_id]) + 1 and r.score == (vectors[r.vec_id] * vectors[r.query_id]).sum()
        got[r.query_id].append(r.vec_id)
    assert set(got) == set(range(0, 3000, 20)) and {len(set(found) - {q}) for q, found in got.items()} == {10}
    hits = 0
    for q, found in got.items():
        order = np.argsort(-(vectors @ vectors[q]))
        hits += len(set(order[order != q][:10].tolist()) & set(found))
    assert hits >= 0.9 * 1500


def test_neighbour_scan_scores_few_candidates_of_a_list(monkeypatch):
    scored = []
    exact = nearest.exact_scores
    monkeypatch.setattr(nearest, "exact_scores", lambda vectors, queries: scored.append(len(vectors)) or exact(vectors, queries))
    rng = np.random.default_rng(2)
    vectors, queries = rng.normal(size=(4000, 96)), rng.normal(size=(150, 96))
    rotation = np.linalg.qr(rng.normal(size=(96, 96)))[0]
    bars = nearest.first_bars(queries, vectors[:1000], 5)
    at, ids, scores = nearest.adaptive_scan(queries, bars, np.arange(4000), vectors, rotation, 5)
    assert sum(scored) < 0.01 * 150 * 4000 and len(scored) < 150
    true = np.argsort(-queries @ vectors.T, axis=1)[:, :5]
    assert len(set(zip(at.tolist(), ids.tolist(), strict=True)) & {(q, x) for q in range(150) for x in true[q].tolist()}) >= 0.97 * 750
    assert np.allclose(scores, (queries[at] * vectors[ids]).sum(axis=1))


def test_mixing_keeps_columns_of_any_name(spark):
    names = "doc_id long, source string, doc string, copy int, place long, rate double, mix_source string, copies int"
    rows = spark.createDataFrame([(k, "a", "d", k, -k, 0.5, "m", 7) for k in range(40)], names)
    mixed = mixing.mix_sources(rows, mixing.weighted_rates(rows, {"a": 1.0}))
    assert mixed.columns == rows.columns and set(mixed.collect()) <= set(rows.collect()) and mixed.count() > 10
    twice = exact_dedup.drop_duplicates(rows.withColumns({"text": F.lit("same"), "dropped": F.lit(1), "dropped_id": F.lit(2)}))
    assert [r.doc_id for r in twice.collect()] == [39]


def test_copies_follow_a_poisson_distribution(spark):
    def by_hand(mean, chance):
        p, total, n = math.exp(-mean), 0.0, 0
        while total + p <= chance and n < mean + 12 * mean**0.5 + 40:
            total, n = total + p, n + 1
            p *= mean / n
        return n

    chances = [k / 997 for k in range(997)]
    for mean in (0.01, 0.5, 3.0, 40.0):
        rows = spark.createDataFrame([(c,) for c in chances], "chance double").select("chance", mixing.poisson(F.lit(mean), F.col("chance")).alias("n"))
        assert {r.chance: r.n for r in rows.collect()} == {c: by_hand(mean, c) for c in chances}
    # One rare source beside a large one takes half of the mix.
    rows = spark.range(4001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 0, "rare").otherwise("large").alias("source"))
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(rows, mixing.weighted_rates(rows, {"rare": 1, "large": 1})).groupBy("source").count().collect()}
    assert abs(counts["rare"] - 2000) < 250 and abs(counts["large"] - 2000) < 250


def test_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    texts = [rng.choice(["A", "a", "b", "B ", "é", "É", "", None, "hot", "Hot", "hot", "HOT"]) for _ in range(400)]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(k)
    want = {k: (max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for k in ids}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for fraction in (exact_dedup.LARGEST_GROUPS, 3):
        monkeypatch.setattr(exact_dedup, "LARGEST_GROUPS", fraction)
        got = exact_dedup.mark_duplicates(table).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want and len(got) == 400
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_scanned_documents_hold_what_the_patterns_find(corpus):
    # All credentials here are made up for the test.
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = [("assign", assign, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 18), ("hex", re.compile("[0-9a-f]+"), 16)]
    rng = random.Random(6)
    parts = ["password", "API_KEY", "apikey", "toKen", '"', " ", ": ", "=", "AKIA", "Z9" * 8, "0af3" * 4, "é", "x", "\n", "abcDEF123456", "<"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    got = {r.doc_id: r for r in secrets.scan_secrets(corpus(texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        spans = []
        for order, (kind, pattern, least) in enumerate(kinds):
            for m in pattern.finditer(text or ""):
                if len(m[m.lastindex or 0]) >= least:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        base = ",".join(s for *_, s in sorted(spans))
        counts = [sum(o == n for _, o, _ in spans) for n in range(3)]
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == counts
        assert got[k].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(got[k].spans.split(","))


def test_repeated_token_beginnings_take_linear_time():
    # Made-up text without a token in it.
    begin = time.process_time()
    assert list(secrets.find_secrets("eyJ" * 133_000)) == []
    assert time.process_time() - begin < 1
