"""Groups of near copies by MinHash: signature bands joined in Spark, then the exact Jaccard similarity of each candidate.

Texts are named by a 64-bit hash until they have to be compared, so that only
numbers are shuffled for all of them.  Each text's signature is cut into bands,
and texts that agree in a whole band share a bucket.  A bucket's members are
compared with one of them, then with another, which joins dense groups in a
number of comparisons that grows with their size, not with its square.  Each
text is sent once to every text that it is compared with.

The texts of buckets whose members are still in different groups are joined on
their rarest shingles: two sets of that similarity share one of them, whereas a
passage that many texts have in common brings none of them together.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailvec.config import checkpoint_root
from trailvec.llm.components import connected_components
from trailvec.llm.minhash import HASHES, SHINGLE_WORDS, shingle_hashes, signatures
from trailvec.llm.text_batches import slices_by_bytes

LEAST_SIMILARITY = 0.8
#: Numbers of a signature in one band.  Two texts of similarity 0.8 share none of the 25 bands once in 20,000 times.
BAND = 5
SLICE_BYTES = 4 << 20
#: Times that each bucket is compared with one of its members before the rarest shingles are joined.
TURNS = 2
#: Rows of hashes that are sent to every executor at most, about 50 MB.
BROADCAST_ROWS = 1_000_000
#: Numbers that count the texts of each shingle; shingles of the same slot count together.
SLOTS = 1 << 20
#: Texts that one task compares with the same text at most.
MEMBERS = 5_000


def band_keys(found: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal bands at different places have different keys."""
    bands = found.shape[1] // band
    parts = found[:, :bands * band].reshape(len(found), bands, band).astype(np.uint64)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(found), 1))
    for i in range(band):
        keys = (keys ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def last_bits(found: np.ndarray) -> np.ndarray:
    """The last bit of each of the 128 numbers of a signature, as two 64-bit numbers."""
    return np.packbits((found & 1).astype(np.uint8), axis=1).view(np.int64).reshape(len(found), HASHES // 64)


def most_differing_bits(similarity: float) -> int:
    """Last bits in which two texts of that similarity differ at most, but for once in 100,000 times.

    Numbers that differ have different last bits half of the time.
    """
    share = (1 - similarity) / 2
    return int(np.ceil(HASHES * share + 4.5 * np.sqrt(HASHES * share * (1 - share))))


def whole_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(rows: DataFrame) -> DataFrame:
    """The rows, read back from a table in the checkpoint folder, where they take less room than in a checkpoint."""
    path = f"{checkpoint_root(rows.sparkSession)}/near_copies/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def signed_texts(rows: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``node``, two numbers of last bits and the ``keys`` of all bands for every row."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
            found = signatures(batch.column("text"), shingle_words)
            keys, bits = band_keys(found).view(np.int64), last_bits(found)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.record_batch([batch.column("id"), batch.column("node"), pa.array(bits[:, 0]), pa.array(bits[:, 1]),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                                  ["id", "node", "low", "high", "keys"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, node long, low long, high long, keys array<long>")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``first``, the bucket's least node, for every member of a bucket that holds more than one text."""
    def each_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # copies within a batch are sent once
            nodes, at = np.unique(batch.column("node").to_numpy(), return_index=True)
            keys = batch.column("keys").take(pa.array(at)).flatten()
            yield pa.record_batch([keys, pa.array(np.repeat(nodes, len(keys) // max(len(nodes), 1)))], ["key", "node"])

    keyed = signed.select("node", "keys").mapInArrow(each_once, "key long, node long")
    bucket = Window.partitionBy("key")
    ends = keyed.select("key", "node", F.min("node").over(bucket).alias("first"), F.max("node").over(bucket).alias("last"))
    return ends.where("first <> last").select("key", "node", "first").distinct()


def bits_allow(similarity: float, a: str, b: str) -> Column:
    """Whether the last bits in two struct columns leave room for that similarity."""
    differing = sum(F.bit_count(F.col(f"{a}.{part}").bitwiseXOR(F.col(f"{b}.{part}"))) for part in ("low", "high"))
    return differing <= most_differing_bits(similarity)


def may_be_close(pairs: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose last bits leave room for that similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(firsts.select(F.col("node").alias(end), F.struct("low", "high").alias(f"bits_{end}")), end)
    return pairs.where(bits_allow(similarity, "bits_a", "bits_b")).select("a", "b")


def with_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, which has the columns ``node`` and ``first_id``, with the text of each row."""
    if wanted.count() <= BROADCAST_ROWS:  # spares a shuffle of all texts
        wanted = F.broadcast(wanted)
    same = (rows["node"] == wanted["node"]) & rows["id"].eqNullSafe(wanted["first_id"])
    return rows.join(wanted, same).drop(rows["node"], rows["id"], wanted["first_id"])


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Share of all members of two sets (sorted, without repeats) that both have; 1 for two empty sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, offsets = shingle_hashes(texts, shingle_words)
    return [np.unique(hashes[i:j]) for i, j in zip(offsets, offsets[1:])]


def verified(pairs: DataFrame, rows: DataFrame, firsts: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """The pairs ``a``, ``b`` of texts whose sets of shingles have at least that Jaccard similarity.

    The texts ``b`` go to where ``a`` is; a text with many partners is sent to several tasks that share them.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, members = None, np.array([], np.uint64)
        for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
            a, b = [], []
            for home, node, own in zip(batch.column("home").to_pylist(), batch.column("node").to_pylist(),
                                       shingle_sets(batch.column("text"), shingle_words)):
                if home == node:
                    host, members = home, own
                elif home == host and jaccard(members, own) >= similarity:
                    a.append(home)
                    b.append(node)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    place = F.row_number().over(Window.partitionBy("a").orderBy("b")) - 1
    # The first of the texts that a task compares with ``a`` brings ``a`` along.
    nodes = F.when(F.col("place") % MEMBERS == 0, F.array("b", "a")).otherwise(F.array("b"))
    placed = pairs.withColumn("place", place).select(F.col("a").alias("home"), F.floor(F.col("place") / MEMBERS).alias("slot"), F.explode(nodes).alias("node"))
    wanted = placed.join(firsts.select("node", "first_id"), "node").checkpoint()
    sent = with_texts(rows, wanted).repartition("home", "slot").sortWithinPartitions("home", "slot", F.col("node") != F.col("home"))
    return sent.select("home", "node", "text").mapInArrow(compared, "a long, b long")


def grouped_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """``key``, ``node``, ``group`` and the number of ``members`` for the members of buckets that hold more than one group."""
    groups = components.withColumnRenamed("component", "group")
    members = buckets.join(groups, "node", "left").select("key", "node", F.coalesce("group", "node").alias("group"))
    bucket = Window.partitionBy("key")
    counted = members.select("*", F.count("*").over(bucket).alias("members"), F.min("group").over(bucket).alias("least"), F.max("group").over(bucket).alias("most"))
    return counted.where("least <> most").drop("least", "most")


def rare_shingle_pairs(left: DataFrame, signed: DataFrame, rows: DataFrame, firsts: DataFrame, similarity: float,
                       shingle_words: int) -> DataFrame:
    """Pairs ``a``, ``b`` of the texts ``left`` (``node``, ``group``) in different groups that share one of their rarest shingles.

    Sets of n shingles that are similar enough share at least ``similarity * n``
    of them, so one is among the others and one more, in any order common to all.
    The order here is by how many texts have shingles of the same slot, so that
    what is sent to the tasks has one size for any table.  Behind the first that
    two sets share, both must hold enough others.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
            for own in shingle_sets(batch.column("text"), shingle_words):
                seen[own % np.uint64(SLOTS)] += 1
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["slot", "texts"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = counts.value
        for batch in slices_by_bytes(batches, "text", SLICE_BYTES):
            kept, sizes, behind = [], [], []
            for own in shingle_sets(batch.column("text"), shingle_words):
                uses = texts[own % np.uint64(SLOTS)]
                first = np.lexsort((own, uses))[:len(own) - int(np.ceil(len(own) * similarity - 1e-6)) + 1]
                shared = uses[first] > 1
                kept.append(own[first[shared]])
                sizes.append(len(own))
                behind.append(len(own) - 1 - np.flatnonzero(shared))
            lengths = [len(k) for k in kept]
            columns = [batch.column(c).take(pa.array(np.repeat(np.arange(len(lengths)), lengths))) for c in ("node", "group", "bits")]
            yield pa.record_batch([pa.array(np.concatenate(kept).view(np.int64)), *columns, pa.array(np.repeat(np.array(sizes, np.int64), lengths)),
                                   pa.array(np.concatenate(behind).astype(np.int64))], ["shingle", "node", "group", "bits", "size", "behind"])

    spark = rows.sparkSession
    bits = signed.join(left, "node", "left_semi").select("node", F.struct("low", "high").alias("bits")).dropDuplicates(["node"])
    texts = with_texts(rows, left.join(firsts, "node").join(bits, "node").checkpoint()).select("node", "group", "bits", "text")
    found = texts.select("text").mapInArrow(slots, "slot int, texts long").groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    dense = np.zeros(SLOTS, np.int64)
    dense[found.column("slot").to_numpy()] = found.column("texts").to_numpy()
    counts = spark.sparkContext.broadcast(dense)
    rare = written(texts.mapInArrow(rarest, "shingle long, node long, group long, bits struct<low: long, high: long>, size long, behind long"))
    other = rare.select("shingle", F.col("node").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("group", "size", "behind", "bits")])
    near = (F.col("node") < F.col("b")) & (F.col("group") != F.col("group_b"))
    near &= 1 + F.least("behind", "behind_b") >= (F.col("size") + F.col("size_b")) * (similarity / (1 + similarity)) - 1e-6
    near &= bits_allow(similarity, "bits", "bits_b")
    return rare.join(other, "shingle").where(near).select(F.col("node").alias("a"), "b").distinct()


def near_copy_groups(documents: DataFrame, similarity: float = LEAST_SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, the 64-bit ``text_hash`` of its text, and ``component_id``, the smallest id among its near copies and theirs.

    Two documents are near copies if their sets of ``shingle_words``-word
    shingles (ASCII letters lower-cased) have a Jaccard similarity of at least
    ``similarity``.  A text of fewer words is one shingle.  Texts without a word,
    and null, are copies of each other.  Repeated rows are all returned.
    Documents without an id are rows too, but name a group only if all of it has
    none.  An empty table gives an empty one.  Texts with equal hashes count as
    equal, which is to be expected of three pairs among ten billion texts.
    """
    rows = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    signed = written(signed_texts(rows, shingle_words))
    buckets = written(shared_buckets(signed))
    # One document of each text, whose text is read again, and the text's last bits.
    firsts = signed.select("node", "id", "low", "high").join(buckets.select("node").distinct(), "node", "left_semi")
    firsts = written(firsts.groupBy("node").agg(F.min("id").alias("first_id"), F.min("low").alias("low"), F.min("high").alias("high")))

    pairs = buckets.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    # One partner is enough for most texts; what it does not link is left to the next turns.
    pairs = may_be_close(pairs, firsts, similarity).groupBy("b").agg(F.min("a").alias("a")).select("a", "b").checkpoint()
    components = connected_components(verified(pairs, rows, firsts, similarity, shingle_words))
    for turn in range(1, TURNS + 1):
        apart = grouped_members(buckets, components).checkpoint()
        if apart.isEmpty():
            break
        if turn < TURNS:  # the member of each bucket that meets most others in all of its buckets
            met = apart.withColumn("met", F.sum("members").over(Window.partitionBy("node")))
            hosts = met.withColumn("host", F.max(F.struct("met", "node", "group")).over(Window.partitionBy("key")))
            pairs = hosts.where("group <> host.group").select(F.col("host.node").alias("a"), F.col("node").alias("b")).distinct()
        else:
            pairs = rare_shingle_pairs(apart.select("node", "group").distinct(), firsts, rows, firsts.select("node", "first_id"),
                                       similarity, shingle_words)
        pairs = may_be_close(pairs, firsts, similarity).checkpoint()
        links = verified(pairs, rows, firsts, similarity, shingle_words).checkpoint()
        if not links.isEmpty():
            components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))

    placed = signed.select("id", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(named, "component").select(F.col("id").alias(id_column), F.col("node").alias("text_hash"), "component_id")
