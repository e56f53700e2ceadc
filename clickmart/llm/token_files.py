"""Store token ids as Arrow files of equal-length sequences with random access.

Documents are laid end to end in ascending id order and cut into sequences of a
fixed length. Every shard is an Arrow IPC file whose batches hold two
fixed-size lists, ``ids`` and ``mask`` (false on the padding that fills up the
last sequence), so any sequence is a zero-copy slice of a memory-mapped file. A
small index file beside it says where each document lies.

A task writes to names of its own and reports them. Only reported files are
read, so a task that is lost or runs twice leaves at most unused files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import documents, id_and_text, stored, text_slices
from clickmart.llm.pieces import read_vocabulary, tokenizer_encoder
from clickmart.sources.io import checkpoint_root

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("begin", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, wide: bool) -> pa.Schema:
    kind = pa.uint32() if wide else pa.uint16()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Packs runs of ids into fixed-length sequences and writes them batch by batch."""

    def __init__(self, filesystem: fs.FileSystem, path: str, length: int, wide: bool):
        self.length, self.schema = length, sequence_schema(length, wide)
        self.kind = np.uint32 if wide else np.uint16
        self.out = filesystem.open_output_stream(path)
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        self.written += len(ids)
        full = self.length * SEQUENCES_PER_BATCH
        if self.held >= full:
            self.flush(self.held // full * full)

    def flush(self, count: int) -> None:
        """Write the first ``count`` waiting ids, padding the last sequence if they don't fill it."""
        run = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.kind)
        head, rest = run[:count], run[count:]
        self.waiting, self.held = [rest], len(rest)
        for begin in range(0, len(head), self.length * SEQUENCES_PER_BATCH):
            part = head[begin : begin + self.length * SEQUENCES_PER_BATCH]
            padding = -len(part) % self.length
            ids = pa.array(np.concatenate([part, np.zeros(padding, self.kind)]))
            mask = pa.array(np.arange(len(ids)) < len(part))
            lists = [pa.FixedSizeListArray.from_arrays(column, self.length) for column in (ids, mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        self.flush(self.held)
        self.file.close()
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one shard."""

    def __init__(self, location: str):
        filesystem, path = fs.FileSystem.from_uri(location)
        local = isinstance(filesystem, fs.LocalFileSystem)
        self.source = pa.memory_map(path) if local else filesystem.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    def batch(self, number: int) -> np.ndarray:
        """All ids of a batch as one flat array, without copying them."""
        column = self.file.get_batch(number).column("ids")
        return column.values.to_numpy(zero_copy_only=True)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        mask = self.file.get_batch(batch).column("mask")[row].values.to_numpy(zero_copy_only=False)
        return self.batch(batch)[row * self.length : (row + 1) * self.length], mask

    def tokens(self, begin: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``begin`` on, as slices of at most one batch."""
        size = self.length * SEQUENCES_PER_BATCH
        while count > 0:
            number, offset = divmod(begin, size)
            part = self.batch(number)[offset : offset + count]
            yield part
            begin, count = begin + len(part), count - len(part)


def write_token_files(
    docs: DataFrame,
    definition: str,
    folder: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the corpus under ``folder`` and return one row per shard: ``(first_id, ids_file, index_file, n_tokens)``.

    ``folder`` is a URI that driver and executors share. Each document's ids are
    followed by ``end_id``. Null and empty texts hold that id alone. Shards
    cover ascending ranges of document ids; rows that share an id lie next to
    each other. An empty corpus has no shards.
    """
    from clickmart.llm.pieces import load_tokenizer

    wide = max(load_tokenizer(definition).get_vocab_size(), end_id + 1) > 2**16

    def write(batches):
        filesystem, root = fs.FileSystem.from_uri(folder)
        writer = first = None
        for ids, texts in text_slices(batches):
            if writer is None:
                name, first = f"{root}/{uuid.uuid4().hex}", ids[0]
                filesystem.create_dir(root, recursive=True)
                writer = SequenceWriter(filesystem, f"{name}.ids.arrow", length, wide)
                index_out = filesystem.open_output_stream(f"{name}.index.arrow")
                index = pa.ipc.new_file(index_out, INDEX)
            begins, counts = [], []
            for encoded in tokenizer_encoder(definition).encode(texts):
                run = np.append(np.frombuffer(encoded, "<u4"), np.uint32(end_id))
                begins.append(writer.written)
                counts.append(len(run))
                writer.add(run)
            index.write_batch(pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, begins, counts)], schema=INDEX))
        if writer is not None:
            writer.close()
            index.close()
            index_out.close()
            base = folder.rstrip("/") + "/" + name.rsplit("/", 1)[1]
            yield pa.RecordBatch.from_pydict(
                {
                    "first_id": pa.array([first], pa.int64()),
                    "ids_file": [f"{base}.ids.arrow"],
                    "index_file": [f"{base}.index.arrow"],
                    "n_tokens": pa.array([writer.written], pa.int64()),
                }
            )

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "first_id long, ids_file string, index_file string, n_tokens long"))


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per stored document: ``(doc_id, start, n_tokens, ids_crc32)``.

    ``start`` counts the ids of all documents before it in the whole corpus.
    ``ids_crc32`` is the unsigned CRC-32 of its ids as little-endian unsigned
    32-bit integers.
    """
    earlier = Window.orderBy("first_id", "ids_file").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                ids = SequenceFile(shard["ids_file"])
                filesystem, path = fs.FileSystem.from_uri(shard["index_file"])
                with filesystem.open_input_file(path) as source:
                    index = pa.ipc.open_file(source)
                    for k in range(index.num_record_batches):
                        rows = index.get_batch(k)
                        sums = []
                        for begin, count in zip(rows["begin"].to_pylist(), rows["n_tokens"].to_pylist(), strict=True):
                            crc = 0
                            for part in ids.tokens(begin, count):
                                crc = zlib.crc32(part.astype("<u4"), crc)
                            sums.append(crc)
                        start = pa.array(rows["begin"].to_numpy() + shard["shard_start"], pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [rows["doc_id"], start, rows["n_tokens"], pa.array(sums, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    # A fixed number of partitions keeps adaptive execution from gathering these short rows in one task.
    spread = placed.select("ids_file", "index_file", "shard_start").repartition(max(1, shards.count()), "ids_file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_corpus_tokens(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The corpus written as token files in the shared checkpoint folder, and every document read back from them."""
    definition = read_vocabulary("byte_bpe_50k.json", tokenizer_dir).decode()
    folder = f"{checkpoint_root(spark)}/token_files/{uuid.uuid4().hex}"
    return read_token_files(write_token_files(documents(spark, data_dir), definition, folder, end_id=2))
