"""How fingerprints follow edits: every document against a half-replaced copy of itself and against the next document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.llm.minhash import hexadecimal, likeness, signatures
from trailvec.llm.text_batches import SLICE_BYTES, slices_by_bytes

LEAST_ID = -(2 ** 63)


def deal_in_order(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Deals ``id``, ``text`` out to ordered ranges of ids, each also holding the first row after it.

    Texts travel compressed, as ``packed``.  Adds ``guest``, true for the row that
    a range borrows from the next one; the last range borrows the first row of all.
    Rows of a partition are sorted by id, then by ``text_hash``, the guest last.
    Rows of ``groups`` (``id``, ``text_hash``, ``component_id``) come just before the texts that they belong to.
    """
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = rows.select(F.coalesce("id", F.lit(LEAST_ID)).alias("key"))
    cuts = keys.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    cuts = np.array(sorted(set(cuts or [])), np.int64)
    part = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(cuts, ids, side="left")), "int")
    # One row for each partition: where it starts.
    firsts = {r.part: r.first for r in keys.withColumn("part", part("key")).groupBy("part").agg(F.min("key").alias("first")).collect()}
    there = sorted(firsts)
    hosts = {firsts[p]: there[i - 1] for i, p in enumerate(there)}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdCompressor

        pack = ZstdCompressor(level=3).compress
        for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
            key = pc.fill_null(batch.column("id"), LEAST_ID)
            packed = pa.array([pack(t.as_buffer()) if t.is_valid else pack(b"") for t in batch.column("text")], pa.binary())
            lent = np.array([hosts.get(k, -1) for k in key.to_pylist()], np.int32)
            for guest, places in ((False, np.searchsorted(cuts, key.to_numpy(), side="left").astype(np.int32)), (True, lent)):
                out = pa.record_batch([pa.array(places), pa.array([guest] * len(key)), key, batch.column("id"), batch.column("text_hash"), packed],
                                      ["part", "guest", "key", "id", "text_hash", "packed"])
                yield out.filter(pa.array(places >= 0))

    texts = rows.select("id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")).mapInArrow(
        dealt, "part int, guest boolean, key long, id long, text_hash long, packed binary").withColumn("component_id", F.lit(None).cast("long"))
    if groups is not None:
        key = F.coalesce("id", F.lit(LEAST_ID))
        texts = texts.unionByName(groups.select(part(key).alias("part"), F.lit(False).alias("guest"), key.alias("key"), "id", "text_hash",
                                                F.lit(None).cast("binary").alias("packed"), "component_id"))
    return (texts.repartitionById(max(len(cuts) + 1, 1), F.col("part"))
            .sortWithinPartitions("guest", "key", "text_hash", F.col("packed").isNotNull()).drop("part", "key"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one, or by all of that."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: DataFrame | None = None) -> DataFrame:
    """Fingerprints of every whole text and of its edited copy, and their likeness.

    The edited copy takes its second half from the document with the next id;
    the last document's from the first.  ``near_edited`` and ``near_next`` are
    the likeness of the document's fingerprint to those of its copy and of the
    next document.  ``edited_sha256`` identifies the copy.  With ``groups``, as
    ``near_copy_groups`` finds them, each row also has its ``component_id``.

    Ids are whole numbers.  A null text is empty.  Documents without an id come
    first; rows that share an id follow each other in the order of their texts' hashes.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zstandard import ZstdDecompressor

        unpack = ZstdDecompressor().decompress
        ids: list = []
        texts: list[str] = []
        components: list = []
        size, complete, component = 0, False, None

        def result() -> pa.RecordBatch:
            changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
            own, copies = signatures(pa.array(texts, pa.string())), signatures(pa.array(changed, pa.string()))
            return pa.record_batch([
                pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
                pa.array(hexadecimal(own[:-1]), pa.string()), pa.array(hexadecimal(copies), pa.string()),
                pa.array(likeness(own[:-1], copies)), pa.array(likeness(own[:-1], own[1:])),
                pa.array(components[:-1], pa.int64()),
            ], ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "component_id"])

        for batch in batches:
            for row, packed, guest, group in zip(*(batch.column(c).to_pylist() for c in ("id", "packed", "guest", "component_id"))):
                if packed is None:  # the group of the texts that follow
                    component = group
                    continue
                if complete:  # all rows that share the next range's first id are lent; one is enough
                    continue
                ids.append(row)
                texts.append(unpack(packed).decode())
                components.append(component)
                size += len(texts[-1])
                complete = guest
                if size > SLICE_BYTES // 2 and len(texts) > 1:
                    yield result()
                    del ids[:-1], texts[:-1], components[:-1]
                    size = len(texts[0])
        if len(texts) > 1:
            yield result()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    if groups is not None:
        groups = groups.select(F.col(id_column).cast("long").alias("id"), "text_hash", F.col("component_id").cast("long"))
    found = deal_in_order(rows, groups).mapInArrow(
        compared, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double, component_id long").withColumnRenamed("id", id_column)
    return found if groups is not None else found.drop("component_id")
