"""IP ranges, region labels and the range join that locates an address.

Ranges are rows ``(seq, ip_start, ip_end, region_code)`` with both ends
inclusive; ``seq`` is the line order of the range file. Overlapping ranges are
first flattened into disjoint runs (the widest covering range wins, then the
later line), so that locating an address is a plain lookup that returns one
label per address.

Spark has no interval join: ``BETWEEN`` alone plans a nested-loop join.
The flattening therefore works with aligned prefix blocks and equi-joins
(see ``flatten_ranges``), and the lookup keys every run by the address
blocks it touches (``address >> bits``, the block size chosen so that one
address meets few runs) and equi-joins on that block, leaving ``BETWEEN`` as
a residual filter inside a hash join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwave import UNKNOWN_REGION
from clickwave.functions import default_label, ipv4_to_long
from clickwave.workspace import new_run_folder

# Address block (2^16 addresses) that groups the cut points while flattening:
# a block holds at most 2^16 + 1 cut points, and there are at most 2^16 blocks.
BUCKET_BITS = 16

# Largest number of index block rows that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def typed_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with numeric bounds and a ``valid`` flag (both bounds parse, lo <= hi)."""
    lo = ipv4_to_long("ip_start")
    hi = ipv4_to_long("ip_end")
    df = ranges.select("seq", "ip_start", "ip_end", "region_code", lo.alias("lo"), hi.alias("hi"))
    valid = F.coalesce(F.col("lo") <= F.col("hi"), F.lit(False))
    return df.withColumn("valid", valid)


def region_dim(sheet: DataFrame) -> DataFrame:
    """Code to region name; the code is the integer part of the sheet number and
    the row with the largest ``row_no`` wins among duplicate codes."""
    return (
        sheet.filter(F.col("code").isNotNull())
        .select(F.col("code").try_cast("int").alias("code"), "name", "row_no")
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.max_by("name", "row_no").alias("region"))
    )


def label_ranges(ranges: DataFrame, regions: DataFrame) -> DataFrame:
    """Every range with the region of its code (NULL for a missing or unknown code)."""
    dim = regions.select(F.col("code").alias("region_code"), "region")
    return ranges.join(dim, "region_code", "left").select(
        "seq", "ip_start", "ip_end", "region_code", "region"
    )


def _blocks(lo: Column, hi: Column, bits: int) -> Column:
    return F.explode(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits)))


ADDRESS_BITS = 32


def _prefix_blocks(ranges: DataFrame) -> DataFrame:
    """The aligned blocks ``(level, node)`` that exactly tile each range.

    At level k the blocks lying wholly inside ``[lo, hi]`` are the indexes
    ``L = ceil(lo / 2^k)`` to ``R = floor((hi + 1) / 2^k) - 1``; a block is
    maximal when its sibling is outside, which can only happen at the two
    ends (an odd ``L`` or an even ``R``). So a range has at most two blocks
    per level and at most 2 * 32 + 1 in all (level 32 is the whole address
    space). Levels are rows, so the shift amounts are columns.
    """
    levels = ranges.select("*", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS))).alias("level"))
    bounds = levels.select(
        "*",
        F.expr("shiftright(lo + (shiftleft(1L, level) - 1), level)").alias("_left"),
        (F.expr("shiftright(hi + 1, level)") - 1).alias("_right"),
    )
    left_end = (F.col("_left") <= F.col("_right")) & (F.col("_left") % 2 == 1)
    right_end = (F.col("_left") <= F.col("_right")) & (F.col("_right") % 2 == 0) & (
        (F.col("_right") != F.col("_left")) | (F.col("_left") % 2 == 0)
    )
    ends = bounds.select(
        *ranges.columns,
        "level",
        F.explode(F.array(F.when(left_end, F.col("_left")), F.when(right_end, F.col("_right")))).alias("node"),
    )
    return ends.filter(F.col("node").isNotNull())


def flatten_ranges(labelled: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Disjoint runs ``(lo, hi, seq, region)`` from possibly overlapping ranges.

    ``labelled`` holds ``seq, lo, hi, region`` of valid ranges. Every address
    covered by a range belongs to exactly one run, whose ``seq`` is the widest
    covering range (ties to the largest ``seq``); adjacent runs never share a
    ``seq``. No step pairs ranges with each other or with segments:

    1. Cut points are the range starts and the addresses after range ends,
       gathered per address block (at most 2^bits + 1 per block, so each
       array is bounded) and chained to the next block's first cut, found by
       a window over two numbers per block (at most 2^(32 - bits) rows).
       Consecutive cut points delimit elementary segments.
    2. Every range is tiled by at most 65 aligned prefix blocks; the best
       range per prefix block is an aggregate (combined map-side).
    3. A segment is covered by a range exactly when one of the 33 prefix
       blocks holding its first address tiles that range, so its winner is
       the best of 33 equi-join lookups.
    4. Consecutive segments with the same winner are merged inside each
       address block; only the first and last run of a block can continue
       across blocks, and those (at most two per block) are merged in one
       ordered pass.
    """
    ranges = labelled.select("seq", "lo", "hi", "region", (F.col("hi") - F.col("lo")).alias("width"))
    cut_rows = ranges.select(F.explode(F.array("lo", F.col("hi") + 1)).alias("cut"))
    per_block = cut_rows.groupBy(F.shiftright("cut", bucket_bits).alias("block")).agg(
        F.array_sort(F.collect_set("cut")).alias("cuts")
    )
    firsts = cut_rows.groupBy(F.shiftright("cut", bucket_bits).alias("block")).agg(F.min("cut").alias("first_cut"))
    following = firsts.select("block", F.lead("first_cut").over(Window.orderBy("block")).alias("next_cut"))
    chained = per_block.join(following, "block")
    bounds = F.concat(F.col("cuts"), F.when(F.col("next_cut").isNotNull(), F.array("next_cut")).otherwise(
        F.array().cast("array<bigint>")
    ))
    n = F.size(bounds)
    segments = chained.select(
        F.inline(
            F.arrays_zip(
                F.slice(bounds, 1, n - 1).alias("s_lo"),
                F.transform(F.slice(bounds, 2, n - 1), lambda c: c - 1).alias("s_hi"),
            )
        )
    )
    best_per_block = (
        _prefix_blocks(ranges)
        .groupBy("level", "node")
        .agg(F.max_by(F.struct("seq", "region", "width"), F.struct("width", "seq")).alias("b"))
    )
    # Only levels that some range uses are probed: at most 33 rows, so the
    # list is broadcast. This also skips the top levels, whose few nodes
    # would otherwise receive a probe from every segment.
    used_levels = F.broadcast(best_per_block.select("level").distinct())
    probes = (
        segments.select("s_lo", "s_hi", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS))).alias("level"))
        .join(used_levels, "level")
        .withColumn("node", F.expr("shiftright(s_lo, level)"))
    )
    winners = (
        probes.join(best_per_block, ["level", "node"])
        .groupBy("s_lo", "s_hi")
        .agg(F.max_by("b", F.struct("b.width", "b.seq")).alias("w"))
        .select(
            F.shiftright("s_lo", bucket_bits).alias("block"),
            "s_lo",
            "s_hi",
            F.col("w.seq").alias("seq"),
            F.col("w.region").alias("region"),
        )
    )
    block_runs = _merge_adjacent(winners, "block")
    in_block = Window.partitionBy("block")
    edge = (F.col("lo") == F.min("lo").over(in_block)) | (F.col("hi") == F.max("hi").over(in_block))
    # Inner runs are final; edge runs (at most two per block) share one
    # partition, where runs continuing across blocks are merged in order.
    keyed = block_runs.select(
        F.when(edge, F.lit(-1)).otherwise(F.col("block")).alias("part"),
        F.col("lo").alias("s_lo"),
        F.col("hi").alias("s_hi"),
        "seq",
        "region",
    )
    return _merge_adjacent(keyed, "part").select("lo", "hi", "seq", "region")


def _merge_adjacent(segments: DataFrame, part: str) -> DataFrame:
    """Merge consecutive ``[s_lo, s_hi]`` segments of one ``part`` that share a ``seq``."""
    order = Window.partitionBy(part).orderBy("s_lo")
    continues = (F.lag("s_hi").over(order) + 1 == F.col("s_lo")) & (F.lag("seq").over(order) == F.col("seq"))
    flagged = segments.withColumn("_new", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
    grouped = flagged.withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return grouped.groupBy(part, "_run").agg(
        F.min("s_lo").alias("lo"),
        F.max("s_hi").alias("hi"),
        F.first("seq").alias("seq"),
        F.first("region").alias("region"),
    ).select(part, "lo", "hi", "seq", "region")


def range_index(ranges: DataFrame, sheet: DataFrame, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """The flattened index of the valid, labelled ranges."""
    typed = typed_ranges(ranges).filter("valid")
    dim = region_dim(sheet).select(F.col("code").alias("region_code"), "region")
    labelled = typed.join(dim, "region_code", "left")
    return flatten_ranges(labelled.select("seq", "lo", "hi", "region"), bucket_bits)


# Addresses per lookup block: 2^16, or 2^6 where the index is dense.
FINE_BITS = 6

# Negative keys unparsable addresses are spread over in a shuffled lookup.
NULL_KEY_SPREAD = 4096

# Most runs a lookup may test for one address; a fine block has no more addresses.
MAX_RUNS_PER_BLOCK = 2**FINE_BITS

# Fine blocks are numbered after all the coarse ones.
_FINE_BASE = 1 << 32


def dense_blocks(index: DataFrame) -> DataFrame:
    """Coarse blocks in which more than ``MAX_RUNS_PER_BLOCK`` runs start or reach in: at most 65,536 rows."""
    starts = index.groupBy(F.shiftright("lo", BUCKET_BITS).alias("_dense")).agg(F.count(F.lit(1)).alias("runs"))
    return starts.filter(F.col("runs") >= MAX_RUNS_PER_BLOCK).select("_dense")


def index_blocks(index: DataFrame, dense: DataFrame) -> DataFrame:
    """Index runs keyed by every lookup block they touch.

    Wide runs are cut by coarse blocks, and only inside dense ones by fine
    blocks, so the rows number at most a small multiple of the runs plus the
    65,536 coarse blocks.
    """
    coarse = index.select("lo", "hi", "region", _blocks(F.col("lo"), F.col("hi"), BUCKET_BITS).alias("_coarse"))
    coarse = coarse.join(F.broadcast(dense), F.col("_coarse") == F.col("_dense"), "left")
    first = F.greatest("lo", F.shiftleft("_coarse", BUCKET_BITS))
    last = F.least("hi", F.shiftleft(F.col("_coarse") + 1, BUCKET_BITS) - 1)
    fine = F.transform(F.sequence(F.shiftright(first, FINE_BITS), F.shiftright(last, FINE_BITS)), lambda b: b + _FINE_BASE)
    return coarse.select(
        F.explode(F.when(F.col("_dense").isNull(), F.array("_coarse")).otherwise(fine)).alias("_block"),
        F.col("lo").alias("_lo"),
        F.col("hi").alias("_hi"),
        F.col("region").alias("_region"),
    )


@dataclass(frozen=True)
class RangeLookup:
    """Index runs keyed by lookup block, and the coarse blocks that are cut finer."""

    blocks: DataFrame
    dense: DataFrame


def prepare_lookup(index: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> RangeLookup:
    """Materialise the index, key it by block and decide how it is joined.

    The runs are written once as a table in the session's shared work folder
    (this cuts the many-stage lineage of the flattening, computes it once,
    and lets replaced executors read it again). Only an index of at most
    ``broadcast_max_rows`` block rows is broadcast, a larger one is joined by
    shuffling on the block key, where adaptive execution splits skewed blocks.
    """
    spark = index.sparkSession
    path = f"{new_run_folder(spark, 'range_index')}/runs"
    index.write.parquet(path)
    runs = spark.read.parquet(path)
    dense = dense_blocks(runs)
    blocks = index_blocks(runs, dense)
    return RangeLookup(F.broadcast(blocks) if blocks.count() <= broadcast_max_rows else blocks, dense)


def locate(df: DataFrame, ip: str, lookup: RangeLookup, out: str = "region") -> DataFrame:
    """Add the region of each row's address; '未知' when the address does not
    parse, falls in no run, or the run's label is blank. Keeps every row once:
    the runs are disjoint, so at most one run of the address's block holds it."""
    blocks = lookup.blocks
    keyed = df.withColumn("_ip_num", ipv4_to_long(ip))
    # Unparsable addresses can never match; give them distinct negative keys
    # (spread by a hash of the whole row) so that, when the index is too big
    # to broadcast, they do not all land in the one shuffle partition of the
    # NULL key.
    spread_key = -1 - F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    coarse = F.shiftright("_ip_num", BUCKET_BITS)
    keyed = keyed.join(F.broadcast(lookup.dense), coarse == F.col("_dense"), "left")
    fine = F.shiftright("_ip_num", FINE_BITS) + _FINE_BASE
    own_block = F.when(F.col("_dense").isNull(), coarse).otherwise(fine)
    keyed = keyed.withColumn("_ip_block", F.coalesce(own_block, spread_key.cast("bigint")))
    cond = (
        (keyed["_ip_block"] == blocks["_block"])
        & (blocks["_lo"] <= keyed["_ip_num"])
        & (keyed["_ip_num"] <= blocks["_hi"])
    )
    joined = keyed.join(blocks, cond, "left")
    return joined.select(*df.columns, default_label(F.col("_region"), UNKNOWN_REGION).alias(out))
