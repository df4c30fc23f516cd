"""Token ids of a corpus as Arrow files of equal-length sequences, and their reader.

A folder holds, per shard, ``<name>.tokens.arrow`` with one row per sequence:
``ids``, a fixed-size list of token ids, and ``mask``, a fixed-size list that is
true where an id is real and false behind a shard's last. Rows have one width, so
row n of a memory-mapped file is found by arithmetic and read without a copy.
``<name>.documents.arrow`` lists the shard's documents and their lengths. The
Parquet table ``manifest`` names the files that count: a task that was repeated
leaves a file that no manifest row names.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.arrays import slices
from clickwise.llm.staging import scratch_folder
from clickwise.llm.tokens import encoder, tokenizer_file
from clickwise.session import table_path

SEQUENCE = 1024
SEQUENCES_A_BATCH = 1024
END_ID = 1

MANIFEST = "shard long, name string, n_documents long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class _SequenceWriter:
    """Writes a run of ids as batches of equal-length sequences with masks."""

    def __init__(self, sink, length: int, id_type: pa.DataType) -> None:
        self.length, self.id_type = length, id_type
        self.held: list[np.ndarray] = []
        self.n_held = 0
        schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        size = self.length * SEQUENCES_A_BATCH
        if self.n_held >= size:
            ids = np.concatenate(self.held)
            whole = len(ids) - len(ids) % size
            for at in range(0, whole, size):
                self._write(ids[at : at + size])
            self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.n_held:
            self._write(np.concatenate(self.held))
        self.file.close()

    def _write(self, ids: np.ndarray) -> None:
        real = np.ones(len(ids), bool)
        padding = -len(ids) % self.length
        values = pa.array(np.pad(ids, (0, padding)), self.id_type)
        mask = pa.array(np.pad(real, (0, padding)))
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (values, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, ["ids", "mask"]))


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    sequence: int = SEQUENCE,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, in ascending id order, into token files in ``folder``.

    Documents are dealt to shards by ranges of their ids, so the shards in order
    hold the corpus in order. Each document ends with ``end_id``; a null or empty
    text is that id alone, a null document id comes first, and an empty table
    gives a manifest without rows. Ids take two bytes where the vocabulary allows.
    ``folder`` must be new and on storage that all executors share.
    """
    with open(tokenizer, "rb") as f:
        model = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches)
        part = next(parts, None)
        if part is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        store, at = _open(folder)
        store.create_dir(at, recursive=True)
        encode = encoder(shared.value, tokenizer)
        id_type = pa.uint16() if encode.vocabulary <= 1 << 16 else pa.uint32()
        n_documents = n_tokens = 0
        listing = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
        with store.open_output_stream(f"{at}/{name}.tokens.arrow") as a, store.open_output_stream(
            f"{at}/{name}.documents.arrow"
        ) as b:
            sequences, index = _SequenceWriter(a, sequence, id_type), pa.ipc.new_file(b, listing)
            while part is not None:
                ids, offsets = encode.encode(part.column("text"))
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], end_id).astype(id_type.to_pandas_dtype())
                sequences.add(ids)
                index.write_batch(pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes)], schema=listing))
                n_documents, n_tokens = n_documents + len(sizes), n_tokens + len(ids)
                part = next(parts, None)
            sequences.close()
            index.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "name": name, "n_documents": n_documents, "n_tokens": n_tokens}],
            pa.schema({"shard": pa.int64(), "name": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}),
        )

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = chosen.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def open_sequences(folder: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """Open one shard's sequences; local files are memory-mapped, so rows are views of the file."""
    store, at = _open(folder)
    path = f"{at}/{name}.tokens.arrow"
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def sequence_at(shard: pa.ipc.RecordBatchFileReader, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a shard, by its number in the file."""
    batch = shard.get_batch(row // SEQUENCES_A_BATCH)
    ids, mask = (batch.column(c)[row % SEQUENCES_A_BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _real_ids(shard: pa.ipc.RecordBatchFileReader) -> Iterator[np.ndarray]:
    for i in range(shard.num_record_batches):
        batch = shard.get_batch(i)
        ids = batch.column("ids").flatten().to_numpy()
        yield ids[: batch.column("mask").flatten().true_count]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back: per document its place in the corpus, its length and a checksum of its ids.

    Shards are read in parallel. Only the manifest, one row per file, is put in
    order to find at which id of the corpus each shard starts.
    """
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    starts = shards.select("name", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _open(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("name", "start"))):
                with store.open_input_file(f"{at}/{name}.documents.arrow") as f:
                    listed = pa.ipc.open_file(f).read_all()
                sizes = listed["n_tokens"].to_numpy()
                sums = _checksums(_real_ids(open_sequences(folder, name)), sizes)
                columns = [listed["doc_id"].combine_chunks(), start + np.cumsum(sizes) - sizes, sizes, sums]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return starts.repartition(spark.sparkContext.defaultParallelism * 4, "name").mapInArrow(read, DOCUMENTS)


def _checksums(parts: Iterator[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each document's ids as little-endian 4-byte numbers; documents may span parts."""
    sums = np.zeros(len(sizes), np.int64)
    part = np.zeros(0, "<u4")
    at = 0
    for i, left in enumerate(sizes.tolist()):
        crc = 0
        while left:
            if at == len(part):
                part, at = next(parts).astype("<u4"), 0
            taken = min(left, len(part) - at)
            crc = zlib.crc32(part[at : at + taken], crc)
            at, left = at + taken, left - taken
        sums[i] = crc
    return sums


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and report what each document holds there."""
    folder = scratch_folder(spark, "token-files")
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    write_token_files(documents, folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, folder)
