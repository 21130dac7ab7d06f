"""Packs tokenised documents into training sequences of a fixed capacity.

Every task packs its own documents, so no row is shuffled.  Documents longer
than a sequence first give whole sequences.  What is left of a document falls
into the class of ``capacity / k``: the class whose sequences hold k such
documents.  The room that k documents leave is filled with the beginning of
the class's next document, whose rest goes on to the class of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.subwords import subword_encoder
from trailvec.llm.text_batches import slices_by_bytes

ID_BYTES = 4


class Packer:
    """Fills sequences from documents given one by one; ``rows`` holds the pieces of finished sequences.

    A document is a tuple (row number, first token, ids as little-endian
    unsigned 32-bit bytes).  Rooms of at most ``max_padding`` tokens stay empty
    rather than cut a document.
    """

    def __init__(self, capacity: int, classes: int, max_padding: int, first_sequence: int):
        self.capacity, self.max_padding, self.sequence = capacity, max_padding, first_sequence
        self.open: list[list[tuple]] = [[] for _ in range(classes)]  # by documents for each sequence, less one
        self.filled = [0] * classes
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids in pieces:
            self.rows.append((key, start, ids, self.sequence, offset))
            offset += len(ids) // ID_BYTES
        self.sequence += 1

    def add(self, key: tuple, start: int, ids: bytes) -> None:
        whole = self.capacity * ID_BYTES
        while len(ids) >= whole:
            self._close([(key, start, ids[:whole])])
            start, ids = start + self.capacity, ids[whole:]
        while ids:
            n = len(ids) // ID_BYTES
            k = min(self.capacity // n, len(self.open)) - 1
            room = self.capacity - self.filled[k]
            if len(self.open[k]) <= k and n <= room or n <= room - self.max_padding:
                self.open[k].append((key, start, ids))
                self.filled[k] += n
                return
            if room > self.max_padding:
                self.open[k].append((key, start, ids[:room * ID_BYTES]))
                start, ids = start + room, ids[room * ID_BYTES:]
            self._close(self.open[k])
            self.open[k], self.filled[k] = [], 0

    def finish(self) -> None:
        """Packs what the open sequences hold; the last few have lengths of powers of two, which need no padding."""
        left = [piece for pieces in self.open for piece in pieces]
        total = sum(self.filled)
        self.open = [[] for _ in self.open]
        self.filled = [0] * len(self.open)
        at = 0
        while total:
            size = min(self.capacity, 1 << (total.bit_length() - 1))
            pieces, room = [], size
            while room:
                key, start, ids = left[at]
                taken = min(room, len(ids) // ID_BYTES)
                pieces.append((key, start, ids[:taken * ID_BYTES]))
                left[at] = (key, start + taken, ids[taken * ID_BYTES:])
                at += taken * ID_BYTES == len(ids)
                room -= taken
            self._close(pieces)
            total -= size


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, classes: int = 8,
                   max_padding: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents, laid into sequences of at most ``capacity`` tokens.

    One row for each piece: the document's id, ``start`` (tokens of the document
    before the piece), ``length``, ``token_bytes`` (its ids, little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` within the
    sequence.  ``capacity`` must be a power of two.

    A null or empty text is a document of the end id alone.  Repeated rows are
    packed each.  Other columns are ignored.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer_path)
        packer = Packer(capacity, classes, max_padding, TaskContext.get().partitionId() << 40)
        kind = None

        def finished() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            keys, starts, ids, sequences, offsets = zip(*rows) if rows else ((),) * 5
            return pa.record_batch([
                pa.array([k for k, _ in keys], kind), pa.array(starts, pa.int64()),
                pa.array([len(i) // ID_BYTES for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                pa.array([n for _, n in keys], pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()),
            ], ["id", "start", "length", "token_bytes", "doc_tokens", "sequence_id", "offset"])

        for rows in slices_by_bytes(batches, "text"):
            kind = rows.column("id").type
            ids, offsets = encoder.encode(rows.column("text"))
            data = np.insert(ids, offsets[1:], end_id).astype("<u4").tobytes()
            offsets = (offsets + np.arange(len(offsets))).tolist()
            for key, begin, end in zip(rows.column("id").to_pylist(), offsets, offsets[1:]):
                packer.add((key, end - begin), 0, data[begin * ID_BYTES:end * ID_BYTES])
            yield finished()
        if kind is not None:
            packer.finish()
            yield finished()

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(packed, f"id {kind}, start long, length long, token_bytes binary, doc_tokens long, "
                                   "sequence_id long, offset long").withColumnRenamed("id", id_column)
