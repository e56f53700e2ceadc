"""Byte-level BPE encoding and decoding as queries of a small in-task database.

Every task opens a DuckDB database that holds the merge table. Words are rows,
one per token and place. A recursive query joins neighbouring tokens with the
merge table and contracts each word's pair of lowest rank, the leftmost first,
until no pair is left. Decoding joins ids with the vocabulary and
aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickmart.llm.batches import documents, id_and_text, text_slices
from clickmart.llm.pieces import PieceEncoder, read_vocabulary

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words contracted by one query, and the longest word (in bytes) contracted together with others.
WORDS_PER_QUERY, SHORT_BYTES = 20_000, 64

# Contraction steps of a longer word before its query hands over to the next, so that few old states are held.
STEPS_PER_QUERY = 48

# Words that don't begin with a space and whose ids a worker remembers (a few MB).
MAX_OTHER_WORDS = 30_000

# Short words: ``pos`` is 64 times the number of the word plus the token's place in it. Each step joins neighbours
# with the merge table and finds every word's pair of lowest rank, the leftmost first: rank, place and next place in
# one number, so that its least value decides. The first token of that pair takes the merged id, the second becomes -1.
# Words without a pair drop out and keep their last tokens, since rows replace earlier ones of their ``pos``.
CONTRACT_SHORT = """
WITH RECURSIVE state(pos, id) USING KEY (pos) AS (
    SELECT pos, id FROM tokens
    UNION ALL
    SELECT pos, CASE pos & 63 WHEN (best >> 6) & 63 THEN best >> 12 WHEN best & 63 THEN -1 ELSE id END::INTEGER
    FROM state JOIN (
        SELECT pos >> 6 AS word, min((merged::BIGINT << 12) | ((pos & 63) << 6) | (next_pos & 63)) AS best
        FROM (
            SELECT pos, id, lead(pos) OVER by_pos AS next_pos, lead(id) OVER by_pos AS next_id
            FROM state WHERE id >= 0 WINDOW by_pos AS (ORDER BY pos)
        ) JOIN merges ON left_id = id AND right_id = next_id
        WHERE pos >> 6 = next_pos >> 6
        GROUP BY word
    ) ON pos >> 6 = word
    WHERE id >= 0
)
SELECT pos >> 6 AS word, id FROM state WHERE id >= 0 ORDER BY pos
"""

# One long word: the leftmost pair of lowest rank is contracted. Where that can't open a pair of lower rank, all
# pairs of the lowest rank are contracted at once, every second one of those that overlap in an unbroken run.
CONTRACT_LONG = f"""
WITH RECURSIVE state(place, id, step) AS (
    SELECT place, id, 0 FROM tokens
    UNION ALL
    SELECT place, CASE WHEN taken THEN best ELSE id END, step + 1
    FROM (
        SELECT *, lag(taken, 1, false) OVER (ORDER BY place) AS swallowed
        FROM (
            SELECT *, hit AND CASE WHEN independent THEN row_number() OVER (PARTITION BY hit, run ORDER BY place) % 2 = 1
                                   ELSE place = min(place) FILTER (hit) OVER () END AS taken
            FROM (
                SELECT *, nth - row_number() OVER (PARTITION BY hit ORDER BY place) AS run
                FROM (
                    SELECT *, coalesce(merged = best, false) AS hit, row_number() OVER (ORDER BY place) AS nth
                    FROM (
                        SELECT *, min(merged) OVER () AS best
                        FROM (SELECT *, lead(id) OVER (ORDER BY place) AS next_id FROM state WHERE step < {STEPS_PER_QUERY})
                        LEFT JOIN merges ON left_id = id AND right_id = next_id
                    ) WHERE best IS NOT NULL
                )
            )
        )
    )
    WHERE NOT swallowed
)
SELECT id, step FROM state WHERE step = (SELECT max(step) FROM state) ORDER BY place
"""

# The database has one thread, so that the tokens of a text are joined in the order of the sorted rows. Sorting all of
# them at once takes a third of the time of an ordering inside the aggregate, which sorts every text by itself.
DECODE = """
SELECT text, string_agg(token, '') AS bytes
FROM (SELECT text, token FROM ids JOIN vocabulary USING (id) ORDER BY place) GROUP BY text
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_rows(ranks: dict[bytes, int]) -> pa.Table:
    """``(left_id, right_id, merged, independent)`` for every way to make a token from two others.

    ``independent`` is true if no token made from the merged one has a lower rank than it.
    """
    rows = np.array(
        [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ],
        np.int32,
    ).reshape(-1, 3)
    lowest = np.full(max(ranks.values(), default=0) + 1, np.iinfo(np.int32).max)
    for side in (0, 1):
        np.minimum.at(lowest, rows[:, side], rows[:, 2])
    independent = lowest[rows[:, 2]] > rows[:, 2]
    return pa.table({"left_id": rows[:, 0], "right_id": rows[:, 1], "merged": rows[:, 2], "independent": independent})


def is_one_word(piece: str) -> bool:
    """Whether the pattern surely matches the whole piece at once: ASCII letters after a letter or space."""
    return piece.isascii() and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())


class ByteBpe:
    """Encodes and decodes through DuckDB tables made from a rank file."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.db.register("merge_rows", merge_rows(ranks))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        # Bytes are kept as the characters of the same numbers, since they need not be valid text on their own.
        tokens = {"id": pa.array(ranks.values(), pa.int32()), "token": [t.decode("latin-1") for t in ranks]}
        self.db.register("vocabulary_rows", pa.table(tokens))
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_rows")
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.other_words: dict[str, bytes] = {}
        self.pieces = PieceEncoder(self.encode_pieces, lambda pieces: self.encode_pieces([" " + p for p in pieces]))

    def contract_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word as little-endian unsigned 32-bit integers; no word is longer than ``SHORT_BYTES``."""
        lengths = np.array([len(w) for w in words], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        pos = np.repeat(np.arange(len(words)), lengths) * SHORT_BYTES + place
        self.db.register("tokens", pa.table({"pos": pos, "id": ids}))
        found = self.db.execute(CONTRACT_SHORT).fetchnumpy()
        ids = np.asarray(found["id"]).astype("<u4")
        cuts = np.searchsorted(np.asarray(found["word"]), np.arange(len(words) + 1)).tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def contract_long(self, word: bytes) -> bytes:
        """Ids of one word of any length as little-endian unsigned 32-bit integers."""
        ids, steps = self.byte_ids[np.frombuffer(word, np.uint8)], STEPS_PER_QUERY
        while steps == STEPS_PER_QUERY:
            self.db.register("tokens", pa.table({"place": np.arange(len(ids)), "id": ids}))
            state = self.db.execute(CONTRACT_LONG).fetchnumpy()
            ids, steps = np.asarray(state["id"]), int(state["step"][0])
        return ids.astype("<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Contract distinct words, short ones together and long ones each alone."""
        as_bytes = [w.encode() for w in words]
        ids = [b"" if len(w) <= SHORT_BYTES else self.contract_long(w) for w in as_bytes]
        short = [k for k, w in enumerate(as_bytes) if len(w) <= SHORT_BYTES]
        for begin in range(0, len(short), WORDS_PER_QUERY):
            part = short[begin : begin + WORDS_PER_QUERY]
            for k, found in zip(part, self.contract_short([as_bytes[k] for k in part]), strict=True):
                ids[k] = found
        return ids

    def remembered(self, word: str) -> bytes | None:
        """Ids of a word met before. Those that begin with a space are pieces too."""
        return self.pieces.known.get(word[1:]) if word[0] == " " else self.other_words.get(word)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Split pieces into words, contract those not met before and join their ids again."""
        split = {p: self.split.findall(p) for p in pieces if not is_one_word(p)}
        ids = dict.fromkeys(p for p in pieces if p not in split)
        ids |= {w: self.remembered(w) for words in split.values() for w in words}
        new = [w for w, found in ids.items() if found is None]
        ids.update(zip(new, self.encode_words(new), strict=True))
        if len(self.other_words) > MAX_OTHER_WORDS:
            self.other_words.clear()
        self.other_words.update((w, ids[w]) for w in new if w[0] != " " and len(w) <= SHORT_BYTES)
        return [b"".join([ids[w] for w in split[p]]) if p in split else ids[p] for p in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        return self.pieces.encode(texts)

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that every run of ids stands for."""
        lengths = np.array([len(e) // 4 for e in encoded])
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        text = np.repeat(np.arange(len(encoded), dtype=np.int32), lengths)
        self.db.register("ids", pa.table({"text": text, "place": np.arange(len(ids), dtype=np.int32), "id": ids}))
        out = [b""] * len(encoded)
        for k, token_bytes in self.db.execute(DECODE).fetchall():
            out[k] = token_bytes.encode("latin-1")
        return out


_OPENED: dict[int, ByteBpe] = {}


def opened(content: bytes) -> ByteBpe:
    """The encoder of a rank file, set up once per worker."""
    key = hash(content)
    if key not in _OPENED:
        _OPENED[key] = ByteBpe(content)
    return _OPENED[key]


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of tokens, and digests of its ids and of the bytes decoded from them.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256``, and ``ids``,
    those integers themselves as binary. ``ranks`` is the content of a rank
    file. Null and empty texts have no ids; strings that look like special
    tokens are ordinary text. Repeated rows are encoded one by one and other
    columns are ignored.
    """

    def encode(batches):
        bpe = opened(ranks)
        for ids, texts in text_slices(batches):
            encoded = bpe.encode(texts)
            decoded = bpe.decode(encoded)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                    "ids_sha256": [hashlib.sha256(e).hexdigest() for e in encoded],
                    "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in decoded],
                    "ids": pa.array(encoded, pa.binary()),
                }
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema)


def encoded_corpus(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded with the 50k multilingual vocabulary, decoded again and summed up in digests."""
    ranks = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_documents(documents(spark, data_dir), ranks).drop("ids")
