from __future__ import annotations

import hashlib
import random
import tempfile
from collections import Counter

import numpy as np
import tiktoken

import corpus_pipeline
from clickmart.llm import byte_bpe
from clickmart.llm.pieces import read_vocabulary


def test_pipeline_keeps_one_of_each_good_text_and_encodes_it(spark, tokenizer_dir):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("riv", "sto", "lan", "mer") for b in ("er", "ne", "tern", "cury", "ing")]
    prose = lambda: " ".join(rng.choices(words, k=80))
    junk = lambda: " ".join(rng.choices(["$$$", "###", "buy!!!", "now", "free"], k=80))
    # Made-up texts: good ones, exact copies in other letter case, near copies, and junk.
    good = [prose() for _ in range(300)]
    copies = [good[k].upper() for k in range(60)]
    near = [good[k] + " end" for k in range(100, 160)]
    texts = [*good, *copies, *near, *(junk() for _ in range(150)), None, ""]
    labels = [(k, int(k < 420)) for k in range(570) if k % 3]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(k, t, "web", "dropped_id", 1) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, dropped string, mix_copy int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    got = corpus_pipeline.run(spark, folder).collect()

    ranks = byte_bpe.read_ranks(read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in got:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    times = Counter(r.doc_id for r in got)
    # Of exact copies the last one stays, of near copies the first. One source repeats each text once on average.
    expected = {*range(60, 300), *range(300, 360)}
    assert len(times.keys() - expected) <= 3, "copies or junk stayed"
    assert abs(len(got) - len(expected)) < 5 * len(expected) ** 0.5 and max(times.values()) < 9
    assert len(times) > 0.5 * len(expected)
