"""Encode texts piece by piece, remembering the pieces.

Pre-tokenizers of the byte-level BPE family never let a match run over the
place before a space that a visible character follows: no match contains such a
space except as its first character, and matching starts afresh there. A text
may therefore be cut before every such space, each piece encoded alone and the
ids joined. Pieces repeat far more often than texts, so most cost a dictionary
lookup.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np

CUT = re.compile(r" (?=\S)")
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")

# Pieces remembered by one worker (about 75 MB), and the longest one worth remembering.
MAX_PIECES, MAX_PIECE_CHARS = 500_000, 64

# How byte-level vocabularies write a space, and the words encoded together.
SPACE_CHARACTER, WORDS_PER_RUN = "\u0120", 256


def split_pieces(text: str) -> list[str]:
    """The first piece, then the others without their leading space."""
    return CUT.split(text) if SPACE_BEFORE_SPACE.search(text) else text.split(" ")


class PieceEncoder:
    """Encodes texts piece by piece. Ids are little-endian unsigned 32-bit integers.

    ``encode_many`` maps strings to their ids, ``encode_spaced`` does so as if a
    space stood before each.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], encode_spaced: Callable[[list[str]], Iterable[bytes]]):
        self.encode_many, self.encode_spaced = encode_many, encode_spaced
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        split = [split_pieces(t) for t in texts]
        firsts = list(dict.fromkeys(p[0] for p in split))
        heads = dict(zip(firsts, self.encode_many(firsts), strict=True))
        if len(self.known) > MAX_PIECES:
            self.known.clear()
        fresh: set[str] = set()
        for pieces in split:
            fresh.update(pieces[1:])
        fresh.difference_update(self.known)
        new = list(fresh)
        known = self.known
        encoded = dict(zip(new, self.encode_spaced(new), strict=True))
        known.update(encoded)
        out = [heads[p[0]] + b"".join(map(known.__getitem__, p[1:])) for p in split]
        for p in new:
            if len(p) > MAX_PIECE_CHARS:
                del known[p]
        return out


_LOADED: dict[int, object] = {}


def load_tokenizer(definition: str, special_strings: bool = True):
    """The tokenizer a JSON definition describes, parsed once per worker.

    Strings of its special tokens are read as these unless ``special_strings`` is false.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    key = hash((definition, special_strings))
    if key not in _LOADED:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = not special_strings
        _LOADED[key] = tokenizer
    return _LOADED[key]


class RunEncoder:
    """Encodes many words by a byte-level tokenizer of the ``tokenizers`` library, each as if a space stood before it.

    A call costs more than a short word, so words without spaces are joined and
    encoded together. The tokens that begin with a space tell them apart again.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        names = (tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size()))
        self.opens = np.array([n.startswith(SPACE_CHARACTER) for n in names])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(number of ids of each word, all ids)``."""
        plain = np.array([" " not in w and not w[:1].isspace() and w != "" for w in words], bool)
        order = np.flatnonzero(plain).tolist()
        runs = [order[k : k + WORDS_PER_RUN] for k in range(0, len(order), WORDS_PER_RUN)]
        runs += [[k] for k in np.flatnonzero(~plain).tolist()]
        counts, parts = np.zeros(len(words), np.int64), []
        texts = [" " + " ".join([words[k] for k in run]) for run in runs]
        for run, encoding in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, np.int32)
            starts = np.flatnonzero(self.opens[ids]) if len(run) > 1 else np.zeros(1, np.int64)
            if len(starts) != len(run):
                raise ValueError("The tokenizer joins words over spaces")
            counts[run] = np.diff(starts, append=len(ids))
            parts.append(ids)
        ids = np.concatenate([np.empty(0, np.int32), *parts])
        if plain.all():
            return counts, ids
        # Back from the order of the runs to that of the words.
        order = np.concatenate(runs)
        place = np.cumsum(counts[order]) - counts[order]
        begins = np.empty(len(words), np.int64)
        begins[order] = place
        return counts, ids[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(len(ids))]


def tokenizer_encoder(definition: str) -> PieceEncoder:
    """A piece encoder over the ``tokenizers`` library, kept by the worker between tasks."""
    key = hash(("pieces", definition))
    if key not in _LOADED:
        tokenizer = load_tokenizer(definition)

        def encode_many(texts: list[str]) -> list[bytes]:
            return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        runs = RunEncoder(tokenizer)

        def encode_spaced(words: list[str]) -> list[bytes]:
            counts, ids = runs.encode(words)
            ends = np.append(0, np.cumsum(4 * counts)).tolist()
            data = ids.astype("<u4").tobytes()
            return [data[a:b] for a, b in pairwise(ends)]

        _LOADED[key] = PieceEncoder(encode_many, encode_spaced)
    return _LOADED[key]


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read on the driver and shipped with the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
