"""Count tokens of documents of any length in bounded memory.

Ordinary texts are encoded whole. A huge text is encoded in overlapping chunks
with token offsets, and neighbouring chunks are spliced where both encodings
start a token at a boundary that no tokenization can cross: a space followed by
a visible character. From there on a chunk's tokens are those of the whole
text. Boundaries close enough to a chunk's end to sit before a cut-off special
token don't count. If an overlap holds no usable boundary (one endless word), it
is doubled until it does; in the extreme the chunk itself grows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clickmart.llm.batches import documents, id_and_text, text_slices
from clickmart.llm.pieces import load_tokenizer, read_vocabulary, tokenizer_encoder

CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256

# Longest context training keeps of one document.
TOKEN_LIMIT = 512


def stable_starts(tokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode ``text[begin:end]``: stable boundaries, the number of tokens before each, and the number of all tokens.

    A boundary is the position of a space followed by a visible character. The
    library trims that space from the offset of the token that it opens.
    """
    part = text[begin:end]
    encoding = tokenizer.encode(part, add_special_tokens=False)
    starts = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding))
    fresh = np.flatnonzero(np.diff(starts, prepend=-1) > 0)
    keep = [k for k in fresh.tolist() if (s := int(starts[k])) > 0 and part[s - 1] == " " and not part[s].isspace()]
    return starts[keep] - 1 + begin, np.asarray(keep, np.int64), len(encoding)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoded in overlapping chunks of about ``chunk`` characters."""
    special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, begin, end = 0, 0, min(chunk, len(text))
    places, before, size = stable_starts(tokenizer, text, begin, end)
    skip = 0
    while end < len(text):
        width = overlap
        while True:
            next_begin = max(begin, end - width)
            next_end = min(len(text), end + (max(chunk, end - begin) if next_begin == begin else chunk))
            if next_begin == begin:
                next_places, next_before, next_size = stable_starts(tokenizer, text, begin, next_end)
                total_here, next_skip = 0, skip
                break
            next_places, next_before, next_size = stable_starts(tokenizer, text, next_begin, next_end)
            common, mine, theirs = np.intersect1d(places, next_places, assume_unique=True, return_indices=True)
            usable = (before[mine] >= skip) & (common < end - special - 2)
            if usable.any():
                k = int(np.flatnonzero(usable)[0])
                total_here, next_skip = int(before[mine[k]]) - skip, int(next_before[theirs[k]])
                break
            width *= 2
        total += total_here
        places, before, size, skip, begin, end = next_places, next_before, next_size, next_skip, next_begin, next_end
    return total + size - skip


def count_tokens(
    docs: DataFrame,
    definition: str,
    limit: int = TOKEN_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK_CHARS,
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Strings of its
    special tokens inside a text count as those tokens; none are added. Null
    and empty texts have no tokens; repeated rows are counted one by one and
    other columns are ignored.
    """

    def count(batches):
        import pyarrow as pa

        tokenizer, encoder = load_tokenizer(definition), tokenizer_encoder(definition)
        for ids, texts in text_slices(batches):
            short = [t if len(t) <= chunk else "" for t in texts]
            counts = [len(e) // 4 for e in encoder.encode(short)]
            for k, t in enumerate(texts):
                if len(t) > chunk:
                    counts[k] = count_in_chunks(tokenizer, t, chunk)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "over_limit": pa.array([n > limit for n in counts], pa.bool_()),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return id_and_text(docs, id_col, text_col).mapInArrow(count, schema)


def corpus_token_counts(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    return count_tokens(documents(spark, data_dir), definition)
