from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from clickmart.llm import chats

# All messages are made up for the tests. Some hold marks, escapes and parts of them.
ODD = [None, "", " ", "plain words", "<|end|>", "\\", "\\<|turn|>x<|text|>", "<", "|", "a<|", "\\\\|<\\|", "line\nbreak", "日本<|end|>é"]


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "<|text|>", None]), rng.choice(ODD)) for c in range(60) for t in range(rng.choice([1, 2, 5, 17]))]
    rows += [(60, t, "assistant", f"turn {t}") for t in range(300)] + [(None, 2, "user", "b"), (None, 1, "assistant", "a")]
    rows += [(61, 1, "user", "again"), (61, 1, "user", "again"), (61, 2, "assistant", "same"), (61, None, "user", "first")]
    shuffled = rng.sample(rows, len(rows))
    table = spark.createDataFrame([(*r, "x") for r in shuffled], "conv_id long, turn long, role string, text string, place string")
    want = defaultdict(list)
    for c, _, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1)):
        want[c].append((role or "", text or ""))
    formatted = chats.format_conversations(table)
    assert {r.conv_id: chats.parse_conversation(r.text) for r in formatted.collect()} == want
    got = {r.conv_id: r for r in chats.summarise_conversations(formatted).collect()}
    assert len(got) == len(want)
    for c, turns in want.items():
        learned = "".join(t for role, t in turns if role == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (len(turns), digests[0], len(learned), digests[1])


def test_best_paths_of_reply_trees(spark):
    rng = random.Random(4)
    parents, scores = {}, {}
    for tree in range(12):
        for m in range(rng.choice([1, 3, 40])):
            parents[tree, m] = rng.randrange(max(0, m - 6), m) if m else None
            scores[tree, m] = float(rng.randrange(4))
    # An answer to a missing message is a root; two that answer each other, and an answer to them, are on no path.
    parents |= {(20, 1): 99, (20, 2): 1, (21, 1): 2, (21, 2): 1, (21, 3): 1}
    want = []
    for tree in {t for t, _ in parents} - {21}:
        own = {m: p for (t, m), p in parents.items() if t == tree}
        paths = []
        for leaf in own.keys() - set(own.values()):
            path = [leaf]
            while own.get(path[-1]) in own:
                path.append(own[path[-1]])
            paths.append((-sum(scores.get((tree, m), 1.0) for m in path), leaf, path[::-1]))
        for rank, (_, leaf, path) in enumerate(sorted(paths)[:3], 1):
            want += [(tree, leaf, rank, place, m) for place, m in enumerate(path, 1)]
    rows = [(t, m, p, scores.get((t, m), 1.0)) for (t, m), p in parents.items()]
    replies = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double")
    paths = chats.ranked_paths(replies.union(replies), keep=3)
    # The ancestor that a root names but that doesn't exist takes a place without a message.
    got = [tuple(r) for r in paths.collect() if (r.tree_id, r.message_id) in parents]
    assert sorted(got) == sorted(want)
    said = replies.selectExpr("tree_id", "message_id", "'user' AS role", "concat('m', message_id) AS text")
    texts = {(r.tree_id, r.leaf_id): [t for _, t in chats.parse_conversation(r.text)] for r in chats.format_paths(said, paths).collect()}
    expected = defaultdict(list)
    for tree, leaf, _, _, m in sorted(want):
        expected[tree, leaf].append(f"m{m}")
    assert texts == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chats.summarise_conversations(chats.format_conversations(none)).count() == 0
