"""Pack tokenised documents into training windows of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.arrays import slices
from clickwise.llm.tokens import encoder, tokenizer_file
from clickwise.session import table_path

WINDOW = 1024
END_ID = 0

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class LevelPacker:
    """Sum-of-squares online packing of pieces no longer than a window.

    ``levels[h]`` counts the open windows filled up to h. A piece goes to the
    level where it leaves the sum of squared counts least, ties to the fullest;
    a new window counts as level 0. Windows are handed out once they are full.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def add(self, piece, size: int) -> list | None:
        """Place a piece; returns the pieces of its window if that is now full."""
        room = self.window - size
        before = self.levels[: room + 1]
        after = self.levels[size:].copy()
        after[room] = 0  # a full window is no longer open
        change = 2 * (after - before) + 2
        change[room] -= 1
        change[0] = 2 * after[0] + 1 if room else 0
        allowed = before > 0
        allowed[0] = True
        best = room - int(np.argmin(np.where(allowed, change, np.iinfo(np.int64).max)[::-1]))
        pieces = self.open[best].pop() if best else []
        pieces.append(piece)
        if best:
            self.levels[best] -= 1
        if best == room:
            return pieces
        self.levels[best + size] += 1
        self.open.setdefault(best + size, []).append(pieces)
        return None

    def rest(self) -> list:
        """Pieces of all windows still open, fullest first."""
        return [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut documents into pieces and place every piece in a window.

    Each input partition is packed by itself, so no row moves. A document longer
    than a window fills whole windows; what remains of it, and shorter documents,
    are placed by :class:`LevelPacker`. At the end of a partition the windows
    still open are filled up by cutting pieces, and the last tokens form
    sequences whose lengths are powers of two, so nothing needs padding.

    One row per piece: where it starts in its document's ids, its length, its ids
    (little-endian, 4 bytes each), the document's number of ids with ``end_id``,
    and the sequence and offset at which it stands. A null or empty text is its
    end id alone; repeated documents and null ids are packed like any other; an
    empty table gives no rows. Columns beyond the two named are ignored.
    """
    with open(tokenizer, "rb") as f:
        model = f.read()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, number = TaskContext.get().partitionId() << 33, 0
        encode = encoder(shared.value, tokenizer).encode
        packer = LevelPacker(window)
        for batch in slices(batches):
            ids, offsets = encode(batch.column("text"))
            done: list[list] = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                total = b - a + 1
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                full = total - total % window
                done += [[(doc, at, own[at : at + window], total)] for at in range(0, full, window)]
                if total > full:
                    filled = packer.add((doc, full, own[full:].copy(), total), total - full)
                    if filled:
                        done.append(filled)
            yield _rows(done, base + number)
            number += len(done)
        yield _rows(_refilled(packer.rest(), window), base + number)

    chosen = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(pack, PIECES)


def _refilled(pieces: list, window: int) -> list[list]:
    """Fill windows in order, cutting pieces; the rest in lengths that are powers of two."""
    left = sum(len(p[2]) for p in pieces)
    done: list[list] = []
    room = 0
    for doc, start, ids, total in pieces:
        while len(ids):
            if not room:
                room = window if left >= window else 1 << (left.bit_length() - 1)
                left -= room
                done.append([])
            done[-1].append((doc, start, ids[:room], total))
            start, ids, room = start + len(ids[:room]), ids[room:], room - len(ids[:room])
    return done


def _rows(windows: list[list], first: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(7)]
    for number, pieces in enumerate(windows, first):
        offset = 0
        for doc, start, ids, total in pieces:
            for column, value in zip(columns, (doc, start, len(ids), ids.tobytes(), total, number, offset)):
                column.append(value)
            offset += len(ids)
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the packed windows, with a checksum of each piece."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    pieces = pack_documents(documents, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
