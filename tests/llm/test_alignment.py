from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from clickmart.llm import alignment
from clickmart.llm.pieces import read_vocabulary


@pytest.fixture(scope="module")
def vocabularies(tokenizer_dir):
    return read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode(), read_vocabulary("piece_bpe_32k.model", tokenizer_dir)


def by_hand(text, first, second):
    """``(a ids, b ids, groups, links)`` of one text, both tokenizers run over the whole of it."""
    a = first.runs.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = second.model.encode(text)
    spell = lambda ids, of: [of[k].as_py() for k in ids]
    runs = spell(a, first.token_bytes), spell(b, second.token_bytes)
    if not text or any(b"".join(r) != (" " + text).encode() for r in runs):
        return [], [], "", []
    spans = []
    for ids, run in zip((a, b), runs, strict=True):
        end, own = 0, []
        for k, part in zip(ids, run, strict=True):
            own.append((k, end, end + len(part)))
            end += len(part)
        spans.append(own)
    links = [(x, y) for x, p, q in spans[0] for y, r, s in spans[1] if p < s and r < q]
    ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups, begin = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(k) for k, p, _ in own if begin <= p < end) for own in spans))
        begin = end
    return a, b, ";".join(groups), links


def odd_texts():
    """Texts made up for the test: odd spaces, special strings, marks that a tokenizer changes, scripts and long words."""
    rng = random.Random(7)
    parts = ["the", "Rivers", " ", "  ", "   ", "\n", " \n", "\t", "日", "é", "▁", "<|endoftext|>", "<s>", "12", ".", "'s", "\xa0", "\x1f", "ab" * 9, "🙂"]
    texts = ["".join(rng.choices(parts, [4, 4, 9, 1, 1, 1, 1, 1, 1, 1, 0.1, 1, 1, 1, 1, 1, 1, 1, 1, 1], k=rng.randrange(25))) for _ in range(400)]
    return [None, "", " ", "  ", "a", " a", "a ", "a  日 b", "same words here", "same words here", *texts]


@pytest.mark.parametrize("broadcast", [alignment.BROADCAST_LINKS, 1])
def test_alignment_equals_brute_force(corpus, vocabularies, monkeypatch, broadcast):
    first, second = alignment.tokenizers_of(*vocabularies)
    texts = odd_texts()
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", broadcast)
    aligned = alignment.align_documents(corpus(texts), *vocabularies)
    got = {r.doc_id: r for r in alignment.rate_documents(aligned, alignment.count_links(aligned)).collect()}
    want = [by_hand(t or "", first, second) for t in texts]
    counts = Counter(link for *_, links in want for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(got) == len(texts) and sum(bool(w[0]) for w in want) > 200
    for k, (a, b, groups, links) in enumerate(want):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups) == (len(a), len(b), groups.count(";") + bool(groups)), texts[k]
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert Counter((x >> 15, x & 0x7FFF) for x in r.links) == Counter(links)
        n_best = sum(counts[link] == best[link[1]] for link in links)
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), n_best, sum(counts[link] for link in links))


def test_no_documents_have_no_links(corpus, vocabularies):
    aligned = alignment.align_documents(corpus([]), *vocabularies)
    assert alignment.rate_documents(aligned, alignment.count_links(aligned)).count() == 0
