"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both token runs of a text cover the same bytes. A place where a token of either
run ends closes one link: the pair of tokens, one of each run, that overlap
there. A place where both runs end a token closes a group of tokens that
translate as a whole.

The work runs on Arrow arrays. Neither tokenizer lets a token run over a single
space before a visible character, except as its first character, so that texts
are cut there and only the distinct pieces of a slice are encoded and aligned.
Token ends are cumulative byte sizes within each piece, and a hash join on piece
and end brings the two runs together. Texts take the results of their pieces.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import documents, id_and_text, stored, text_slices
from clickmart.llm.pieces import RunEncoder, load_tokenizer, read_vocabulary

CUT = re.compile(r"(?<=[^ ]) (?=\S)")
OTHER_SPACE = re.compile(r"\A | (?:\s|\Z)")

# A link is one number: the id of the first tokenizer, then 15 bits for the id of the second.
SECOND_BITS = 15

# Different links whose counts are sent to every task (about 17 bytes each); more are joined.
BROADCAST_LINKS = 4_000_000

# Characters of text that one round of Arrow work covers.
SLICE_CHARS = 3_000_000


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class FirstTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library; strings of special tokens are plain text."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition, special_strings=False)
        of = byte_characters()
        names = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
        self.token_bytes = pa.array([bytes(of[c] for c in n) if set(n) <= of.keys() else n.encode() for n in names], pa.binary())
        self.runs = RunEncoder(tokenizer)

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """Ids of every piece after a space."""
        counts, ids = self.runs.encode(pieces)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))


class SecondTokenizer:
    """A sentencepiece model that puts a space before every text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        if len(ids) > 1 << SECOND_BITS:
            raise ValueError(f"The second tokenizer has more than {1 << SECOND_BITS} ids")
        names = [self.model.id_to_piece(k) for k in ids]
        self.token_bytes = pa.array(
            [bytes([int(n[3:5], 16)]) if self.model.is_byte(k) else n.replace("▁", " ").encode() for k, n in zip(ids, names, strict=True)],
            pa.binary(),
        )

    def encode(self, pieces: list[str]) -> pa.ListArray:
        return pa.array(self.model.encode(pieces, num_threads=1), pa.list_(pa.int32()))


def list_of(ends: pa.Array, values: pa.Array) -> pa.ListArray:
    """Consecutive lists of ``values``, each up to its own end."""
    return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())]), values)


def spelled(tokens: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """The bytes that every list of ids stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, token_bytes.take(tokens.values)), b"")


def token_ends(tokens: pa.ListArray, token_bytes: pa.Array, name: str) -> pa.Table:
    """``(piece, end, name)``: where in its piece every token ends, in bytes."""
    size = pc.binary_length(token_bytes).cast(pa.int64()).take(tokens.values)
    end = pc.cumulative_sum(size)
    piece = pc.list_parent_indices(tokens)
    before = pc.subtract(end, size).take(tokens.offsets[:-1].take(piece))
    return pa.table({"piece": piece, "end": pc.subtract(end, before), name: tokens.values})


def align_pieces(a: pa.ListArray, a_bytes: pa.Array, b: pa.ListArray, b_bytes: pa.Array) -> pa.Table:
    """``(n_a, n_b, n_groups, links, groups)`` of every piece; both lists of a piece spell the same bytes, one at least.

    ``groups`` writes the ids of each group as ``a1,a2|b1`` and parts groups by ``;``.
    """
    ends = token_ends(a, a_bytes, "a").join(token_ends(b, b_bytes, "b"), ["piece", "end"], join_type="full outer")
    ends = ends.sort_by([("piece", "ascending"), ("end", "ascending")]).combine_chunks()
    piece, id_a, id_b = (ends[c].combine_chunks() if isinstance(ends[c], pa.ChunkedArray) else ends[c] for c in ("piece", "a", "b"))
    # The next token of either run that ends covers this place too; both runs end with their piece.
    first, second = pc.fill_null_backward(id_a), pc.fill_null_backward(id_b)
    links = pc.bit_wise_or(pc.shift_left(first, pa.scalar(SECOND_BITS, pa.int32())), second)
    both = pc.and_(pc.is_valid(id_a), pc.is_valid(id_b))
    last = pa.array(np.flatnonzero(np.diff(piece.to_numpy(), append=-1)))

    def joined_ids(ids: pa.Array) -> pa.Array:
        until = pc.cumulative_sum(pc.is_valid(ids).cast(pa.int32())).filter(both)
        return pc.binary_join(list_of(until, ids.drop_null().cast(pa.string())), ",")

    groups = pc.binary_join_element_wise(joined_ids(id_a), joined_ids(id_b), "|")
    until = pc.cumulative_sum(both.cast(pa.int32())).take(last)
    return pa.table(
        {
            "n_a": pc.list_value_length(a),
            "n_b": pc.list_value_length(b),
            "n_groups": pc.list_value_length(list_of(until, groups)),
            "links": list_of(pc.add(last, 1), links),
            "groups": pc.binary_join(list_of(until, groups), ";"),
        }
    )


def split_text(text: str) -> list[str]:
    """The text's pieces without the single spaces between them."""
    return CUT.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def align_texts(texts: list[str], first: FirstTokenizer, second: SecondTokenizer) -> pa.Table:
    """The columns of ``align_pieces`` for whole texts. A text that is empty or that a tokenizer changes has no tokens."""
    split = [split_text(t) if t else [] for t in texts]
    found = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
    pieces = found.dictionary.to_pylist()
    a, b = first.encode(pieces), second.encode(pieces)
    spaced = pc.binary_join_element_wise(" ", found.dictionary, "").cast(pa.binary())
    same = pc.and_(pc.equal(spelled(a, first.token_bytes), spaced), pc.equal(spelled(b, second.token_bytes), spaced))
    place = pc.subtract(pc.cumulative_sum(same.cast(pa.int32())), 1)
    used = found.indices
    ends = np.cumsum([len(s) for s in split])
    begins = np.append(0, ends[:-1])

    # Pieces of a text with a changed piece are left out with it.
    changed = np.append(0, np.cumsum(pc.invert(same).take(used).to_numpy(zero_copy_only=False)))
    whole = changed[ends] == changed[begins]
    keep = np.repeat(whole, ends - begins)
    rows = place.take(used.filter(pa.array(keep)))
    ends = np.cumsum(np.where(whole, ends - begins, 0))
    begins = np.append(0, ends[:-1])
    aligned = align_pieces(a.filter(same), first.token_bytes, b.filter(same), second.token_bytes)

    def total(column: str) -> pa.Array:
        sums = np.append(0, np.cumsum(aligned[column].combine_chunks().take(rows).to_numpy(), dtype=np.int64))
        return pa.array(sums[ends] - sums[begins])

    links = aligned["links"].combine_chunks().take(rows)
    link_ends = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy(), dtype=np.int64))[ends]
    groups = aligned["groups"].combine_chunks().take(rows)
    return pa.table(
        {
            "n_a": total("n_a"),
            "n_b": total("n_b"),
            "n_groups": total("n_groups"),
            "links": list_of(pa.array(link_ends), links.flatten()),
            "groups": pc.binary_join(list_of(pa.array(ends), groups), ";"),
        }
    )


@lru_cache(maxsize=1)
def tokenizers_of(definition: str, model: bytes) -> tuple[FirstTokenizer, SecondTokenizer]:
    """Both tokenizers, set up once per worker."""
    return FirstTokenizer(definition), SecondTokenizer(model)


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, n_a, n_b, n_groups, groups_sha256, links)``.

    ``definition`` is the JSON of a byte-level tokenizer, which encodes a space
    and the text, and ``model`` a sentencepiece model, which puts that space
    there itself. ``links`` holds every pair of overlapping tokens in order, as
    ``a << 15 | b``. The digest is that of the groups written as ``a1,a2|b1;a3|b2``.
    Texts that are null, empty or changed by a tokenizer have no tokens: zeros,
    an empty digest and no links. Repeated rows are aligned one by one and other
    columns are ignored.
    """

    def align(batches):
        first, second = tokenizers_of(definition, model)
        for ids, texts in text_slices(batches, SLICE_CHARS):
            found = align_texts(texts, first, second)
            digests = [hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer() or b"") else "" for g in found["groups"].combine_chunks()]
            columns = {"doc_id": pa.array(ids, pa.int64())} | {c: found[c] for c in ("n_a", "n_b", "n_groups")}
            yield from pa.table({**columns, "groups_sha256": digests, "links": found["links"]}).combine_chunks().to_batches()

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    return id_and_text(docs, id_col, text_col).mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``(link, a_id, b_id, links, is_best)``: how often each pair of ids is linked, and whether no id links ``b_id`` more often."""

    def count(batches):
        counts = None
        for batch in batches:
            part = pa.table({"link": batch["links"].flatten()}).group_by("link").aggregate([([], "count_all")])
            part = part.rename_columns(["link", "n"])
            both = pa.concat_tables([counts, part]) if counts else part
            counts = both.group_by("link").aggregate([("n", "sum")]).rename_columns(["link", "n"]).combine_chunks()
            if len(counts) > BROADCAST_LINKS:
                yield from counts.to_batches()
                counts = None
        if counts:
            yield from counts.to_batches()

    sums = aligned.select("links").mapInArrow(count, "link int, n long").groupBy("link").agg(F.sum("n").alias("links"))
    ids = sums.withColumn("a_id", F.shiftrightunsigned("link", SECOND_BITS)).withColumn("b_id", F.col("link").bitwiseAND(F.lit((1 << SECOND_BITS) - 1)))
    most = F.max("links").over(Window.partitionBy("b_id"))
    return ids.select("link", "a_id", "b_id", "links", (F.col("links") == most).alias("is_best"))


def rate_documents(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are their second id's most frequent one) and ``count_sum``.

    ``counts`` comes from ``count_links`` over the same or a larger corpus, so
    that a low ``n_best`` tells a text whose tokens translate unusually.
    """
    counts = counts.select("link", "links", "is_best")
    if counts.count() > BROADCAST_LINKS:
        rows = aligned.withColumn("n_links", F.size("links")).withColumn("row", F.monotonically_increasing_id())
        rows = stored(rows)
        each = rows.select("row", F.explode("links").alias("link")).join(counts, "link")
        sums = each.groupBy("row").agg(F.count_if("is_best").alias("n_best"), F.sum(counts["links"]).alias("count_sum"))
        return rows.join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
    table = counts.orderBy("link").toArrow().combine_chunks()
    known = table["link"].to_numpy(), table["links"].to_numpy(), table["is_best"].to_numpy()
    sent = aligned.sparkSession.sparkContext.broadcast(known)
    names = [f.name for f in aligned.schema]

    def rate(batches):
        link, times, best = sent.value
        for batch in batches:
            lists = batch["links"]
            ends = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64))
            at = np.searchsorted(link, lists.flatten().to_numpy())
            sums = [np.append(0, np.cumsum(x[at], dtype=np.int64))[ends] for x in (best, times)]
            more = [pa.array(np.diff(x)) for x in (ends, *sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*names, "n_links", "n_best", "count_sum"])

    schema = aligned.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return aligned.mapInArrow(rate, f"{schema},n_links:bigint,n_best:bigint,count_sum:bigint")


def aligned_corpus(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the 50k byte-level and the 32k sentencepiece vocabulary translate into each other in every document."""
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    aligned = stored(align_documents(documents(spark, data_dir), definition, read_vocabulary("piece_bpe_32k.model", tokenizer_dir)))
    return rate_documents(aligned, stored(count_links(aligned))).drop("links")
