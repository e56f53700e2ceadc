from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from clickmart.llm import byte_bpe, token_counts, token_files
from clickmart.llm.pieces import read_vocabulary


def test_counts_equal_the_library(corpus, odd_texts, tokenizer_dir):
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    library = Tokenizer.from_str(definition)
    got = {r.doc_id: r for r in token_counts.count_tokens(corpus(odd_texts), definition, chunk=1000).collect()}
    for k, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (got[k].n_tokens, got[k].over_limit, got[k].n_bytes) == (n, n > 512, len((text or "").encode()))


def test_chunks_splice_exactly(tokenizer_dir):
    library = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode())
    rng = random.Random(3)
    parts = ["word", " ", "  ", "\n", "<|endoftext|>", ".", " é", "'re", "x" * 90, "123"]
    for _ in range(60):
        text = "".join(rng.choices(parts, k=400))
        assert token_counts.count_in_chunks(library, text, chunk=120, overlap=20) == len(library.encode(text))


def test_bpe_equals_the_library_and_decodes(corpus, odd_texts, tokenizer_dir):
    content = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={}
    )
    got = {r.doc_id: r for r in byte_bpe.encode_documents(corpus(odd_texts), content).collect()}
    assert len(got) == len(odd_texts)
    for k, text in enumerate(odd_texts):
        assert np.frombuffer(bytes(got[k].ids), "<u4").tolist() == library.encode_ordinary(text or "")
        assert got[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_files_round_trip(corpus, odd_texts, tokenizer_dir, tmp_path, monkeypatch):
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    library = Tokenizer.from_str(definition)
    shards = token_files.write_token_files(corpus(odd_texts), definition, f"file://{tmp_path}", end_id=2, length=8)
    got = {r.doc_id: r for r in token_files.read_token_files(shards).collect()}
    start = 0
    for k, text in enumerate(odd_texts):
        ids = np.array([*library.encode(text or "").ids, 2], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = min(shards.collect(), key=lambda r: r.first_id)
    ids, mask = token_files.SequenceFile(first.ids_file).sequence(0)
    assert len(ids) == len(mask) == 8


def test_empty_corpus(corpus, tokenizer_dir, tmp_path):
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    assert token_counts.count_tokens(corpus([]), definition).count() == 0
    shards = token_files.write_token_files(corpus([]), definition, f"file://{tmp_path}", end_id=2)
    assert token_files.read_token_files(shards).count() == 0


def test_bpe_merges_words_around_the_longest_short_one(tokenizer_dir):
    content = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    ranks = byte_bpe.read_ranks(content)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, size = random.Random(5), byte_bpe.SHORT_BYTES
    words = ["".join(rng.choices("aabetins", k=n)) for n in [1, 2, *range(3, 30), size - 1, size, size + 1, 300] for _ in range(5)]
    words += ["a" * size, "é" * (size // 2), "é" * (size // 2 + 1), "ab" * size]
    encoded = byte_bpe.opened(content).encode_words(words)
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [library.encode_ordinary(w) for w in words]
