"""Interleaves document sources by target weights with proportionate-fair scheduling.

Time runs in slots of one block each.  The k-th block of a source with weight w
is released at slot floor(k / w) and due by ceil((k + 1) / w); taking the
released block with the earliest deadline in every slot meets all deadlines, so
that after any number of slots each source is less than one block away from its
share.  The schedule is worked out for all blocks, with exact fractions; its
length is bounded, as larger tables are dealt in larger blocks.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a source are counted in this many buckets, so that a large source is many tasks' work.
BUCKETS = 1024
#: Blocks of all sources together, the length of the schedule that is sent to every executor.
MOST_BLOCKS = 400_000


def block_slots(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """The slots of every source's blocks, by earliest deadline among released blocks.

    A source that has run out leaves its slots empty.
    """
    exact = [Fraction(w) for w in weights]
    gaps = [sum(exact) / w for w in exact]  # slots from one block to the next
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, source) for source, n in enumerate(blocks) if n]
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            due = (len(slots[source]) + 1) * gaps[source].numerator
            heapq.heappush(ready, (-(-due // gaps[source].denominator), source))
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        if len(slots[source]) < blocks[source]:  # its next block
            heapq.heappush(waiting, (len(slots[source]) * gaps[source].numerator // gaps[source].denominator, source))
        slot += 1
    return slots


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, block: int = 64,
                evenness: float = 0.5, source_column: str = "source", id_column: str = "doc_id",
                most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All columns of ``documents`` with ``mix_slot`` and ``mix_place``, the order in which to read them.

    ``block`` documents of a source share a slot; ``mix_place`` orders them.
    Tables of more than ``most_blocks`` such blocks are dealt in larger ones.
    ``weights``: share of each source in documents, above 0; sources without one,
    and all when none are given, weigh their number of documents to the power
    ``evenness``.  Every document is kept: once a source has run out, its slots
    are passed over.  Null is a source of its own.  Within a source the order
    is that of a hash of the id, so that it does not follow the input's order;
    rows that repeat an id stay side by side.  Columns named ``mix_slot`` and
    ``mix_place`` are replaced; others keep their names and values.

    The list of sources, one row each, is held by the driver.
    """
    own = [c for c in documents.columns if c not in ("mix_slot", "mix_place")]
    rows = documents.select(F.struct(*own).alias("row"), F.col(source_column).alias("source"), F.xxhash64(F.col(id_column), F.lit("mix")).alias("hash"))
    # Rows without an id are spread by all they hold, so that no bucket has them all.
    rows = rows.withColumn("hash", F.when(F.col(f"row.`{id_column}`").isNull(), F.xxhash64("row")).otherwise(F.col("hash")))
    rows = rows.withColumn("bucket", F.pmod(F.col("hash"), F.lit(BUCKETS)).cast("int"))
    sizes = rows.groupBy("source", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    offsets = offsets.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "before"))).alias("before"))
    totals = sorted(((r.source, r.n) for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()),
                    key=lambda r: (r[0] is not None, r[0]))
    known = weights or {}
    block = max(block, -(-sum(n for _, n in totals) // most_blocks))
    slots = block_slots([known.get(source, float(n) ** evenness) for source, n in totals], [-(-n // block) for _, n in totals])
    # One row for each source, with the slot of each of its blocks.
    plan = documents.sparkSession.createDataFrame([(source, slots[i]) for i, (source, _) in enumerate(totals)],
                                                  f"source {rows.schema['source'].dataType.simpleString()}, slots array<long>")
    # One row for each source again, with at most ``BUCKETS`` numbers.
    placed = offsets.join(F.broadcast(plan), offsets["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    rank = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("hash")) - 1
    return (rows.withColumn("rank", rank)
            .join(F.broadcast(placed), rows["source"].eqNullSafe(placed["source"]))
            .select("row", "slots", (F.col("before")[F.col("bucket")] + F.col("rank")).alias("number"))
            .select("row.*", F.col("slots")[F.expr(f"cast(number div {block} as int)")].alias("mix_slot"),
                    F.expr(f"number % {block}").alias("mix_place")))
