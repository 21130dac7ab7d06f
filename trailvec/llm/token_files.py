"""Token ids of a collection as Parquet files for selective reads.

One row for each document, in ascending order of its id.  The ids are a list
column with delta encoding; small row groups and pages, with their indexes,
let a reader fetch the metadata of all documents, or the ids of a few, without
the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailvec.llm.subwords import subword_encoder
from trailvec.llm.text_batches import slices_by_bytes

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encodes every whole text, adds ``end_id``, and writes the files to the new folder ``path``.

    Columns: the document's id, ``n_tokens``, ``file_part`` and ``part_start``
    (tokens of the part before the document), ``tokens``.  A null or empty text
    is the end id alone; documents without an id come first; rows that share an
    id stand behind each other.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = subword_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for rows in slices_by_bytes(batches, "text"):
            ids, offsets = encoder.encode(rows.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype(np.int32)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch([
                rows.column("id"), pa.array(np.diff(offsets)), pa.array(np.full(rows.num_rows, part, np.int32)),
                pa.array(before + offsets[:-1]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
            ], [id_column, "n_tokens", "file_part", "part_start", "tokens"])
            before += int(offsets[-1])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encoded, f"`{id_column}` {kind}, n_tokens long, file_part int, part_start long, tokens array<int>")
     .write.option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "false")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("compression", "zstd").parquet(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files without its ids: all columns but ``tokens``, and ``start``.

    ``start`` counts the tokens of all documents before this one.
    """
    return with_starts(spark.read.parquet(path).drop("tokens"), spark, path)


def with_starts(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    # One row for each written part, so a single sorted run of them stays small.
    parts = spark.read.parquet(path).groupBy("file_part").agg(F.sum("n_tokens").alias("in_part"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before_part"))
    return (rows.join(F.broadcast(parts), "file_part")
            .withColumn("start", F.col("before_part") + F.col("part_start")).drop("before_part"))


def token_checksums(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Reads all ids back: the id, ``start``, ``n_tokens`` and ``ids_crc32`` of every document.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            lists = rows.column("tokens")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch([*(rows.column(c) for c in kept), pa.array(np.diff(ends).astype(np.int64)),
                                   pa.array(sums, pa.int64())], [*kept, "n_tokens", "ids_crc32"])

    kept = [id_column, "file_part", "part_start"]
    rows = spark.read.parquet(path).select(*kept, "tokens")
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    read = rows.mapInArrow(summed, f"{schema}, n_tokens long, ids_crc32 long")
    return with_starts(read, spark, path).select(id_column, "start", "n_tokens", "ids_crc32")
