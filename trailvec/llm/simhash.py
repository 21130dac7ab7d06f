"""Near-duplicate documents by SimHash, with a guarantee that no close pair is missed.

Fingerprints that differ in few bits are found through bit masks: every bit has
a short non-zero code, and each mask keeps the bits whose code has odd parity
with one fixed vector.  Whatever few bits two fingerprints differ in, some
vector is orthogonal to the codes of all of them, so that its mask hides every
difference and the two meet in that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.llm.components import connected_components, roots
from trailvec.llm.text_batches import byte_lengths, slices_by_bytes, whole_texts

BITS = 64
SEED = 42
#: Distinct fingerprints of one bucket that are compared at once; larger buckets are masked again.
BUCKET = 512


def covering_masks(positions: list[int], distance: int) -> list[int]:
    """Masks over the given bits; up to ``distance`` of these bits lie all outside at least one mask."""
    vectors = range(1, 2 << distance)
    codes = {bit: 1 + i % len(vectors) for i, bit in enumerate(positions)}
    return [sum(1 << bit for bit, code in codes.items() if (code & v).bit_count() % 2) for v in vectors]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash of every text as unsigned 64-bit numbers; 0 for texts without a word."""
    from xxhash import xxh64_intdigest

    lists = pc.ascii_split_whitespace(pc.ascii_lower(whole_texts(texts)))
    ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    words = lists.flatten()
    sizes = byte_lengths(words)
    there = sizes > 0
    ends = np.concatenate([[0], np.cumsum(there)])[ends]
    words, sizes = words.filter(pa.array(there)), sizes[there]
    # All words, one space between any two.
    stops = np.cumsum(sizes + 1) - 1
    data = memoryview(b" ".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()))
    counts = np.diff(ends)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(offsets[-1]) + np.repeat(ends[:-1] - offsets[:-1], shingles)
    last = first + np.repeat(np.minimum(counts, shingle_words), shingles) - 1
    begins = ((stops - sizes)[first]).tolist()
    hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in zip(begins, stops[last].tolist())], np.uint64)
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(shingles)
    # Bits are counted for a few texts at a time, as each hash becomes 64 numbers.
    for rows in np.split(filled, np.flatnonzero(np.diff(offsets[filled] // 50_000)) + 1) if len(filled) else []:
        a, b = offsets[rows[0]], offsets[rows[-1] + 1]
        bits = np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, offsets[rows] - a, axis=0, dtype=np.int32)
        out[rows] = np.packbits(2 * ones > shingles[rows, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def simhash_fingerprints(documents: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``fingerprint`` (a signed 64-bit number) of every document's whole text, beside its id.

    A bit is set where it is set in over half of the hashes of the text's
    shingles, repeats included.  ASCII letters are lower-cased; words are
    separated by ASCII white space.  Texts of fewer words are one shingle; texts
    without a word, and null, have fingerprint 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices_by_bytes(batches, "text", 4 << 20):
            found = text_fingerprints(rows.column("text"), shingle_words)
            yield pa.record_batch([rows.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column)


def linked_in_buckets(distance: int):
    """Arrow function: from lists of fingerprints, each linked one beside the smallest-placed one it is linked to."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            ends = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.to_numpy().view(np.uint64)[ends[0]:ends[-1]]
            left = np.repeat(ends[1:] - ends[0], np.diff(ends)) - np.arange(len(values))  # from here to the list's end

            def pairs():
                here, step = np.arange(len(values)), 0
                while True:
                    step += 1
                    here = here[left[here] > step]
                    if not len(here):
                        return
                    near = here[np.bitwise_count(values[here] ^ values[here + step]) <= distance]
                    yield near, near + step

            root = roots(len(values), pairs())
            other = np.flatnonzero(root != np.arange(len(root)))
            values = values.view(np.int64)
            yield pa.record_batch([pa.array(values[other]), pa.array(values[root[other]])], ["a", "b"])

    return linked


def close_links(fingerprints: DataFrame, distance: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``distance`` bits of each other.

    Not every close pair is a row, but any two are connected through rows, and
    only close pairs are.  A bucket never gives more rows than it has members.
    Buckets above ``bucket`` members are masked a second time over the bits that
    the first mask left out; what then still meets can differ in few bits only,
    which bounds the bucket's size.
    """
    masks = covering_masks(list(range(BITS)), distance)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for i, m in enumerate(masks)])
    keyed = fingerprints.select("fingerprint", F.explode(tables).alias("t")).select("fingerprint", "t.table", "t.key")
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = keyed.join(sizes, ["table", "key"]).checkpoint()
    again = F.element_at(F.array(*[F.array(*[F.lit(signed(m | inner)) for inner in covering_masks(
        [bit for bit in range(BITS) if not m >> bit & 1], distance)]) for m in masks]), F.col("table") + 1)
    large = (met.where(F.col("size") > bucket).select("fingerprint", "table", F.posexplode(again).alias("inner", "mask"))
             .select("fingerprint", "table", "inner", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")))
    small = met.where(F.col("size") <= bucket).select("fingerprint", "table", F.lit(-1).alias("inner"), "key")
    groups = small.union(large).groupBy("table", "inner", "key").agg(F.collect_list("fingerprint").alias("members"))
    return groups.where(F.size("members") > 1).select("members").mapInArrow(linked_in_buckets(distance), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Every document's id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; the component's id is the smallest id that links lead to, itself
    included.  Copies share a fingerprint and are handled as one.  An empty
    table gives an empty one; documents with a null id are rows too, but never
    name a component unless all of it has null ids.
    """
    checkpoint_root(documents.sparkSession)
    prints = simhash_fingerprints(documents, shingle_words, id_column, text_column)
    prints = prints.select(F.col(id_column).alias("id"), "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    component = connected_components(close_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(named, "component").select("fingerprint", "component_id")
    return prints.join(placed, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
