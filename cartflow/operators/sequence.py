"""Sequence operators that stay balanced when one group holds a large share of rows.

``next_in_group`` finds each row's successor within its group without putting a whole
group into one task: groups are cut into blocks of consecutive sequence numbers, the
successor is looked up inside each block, and only the last row of a block looks at the
head of the group's next non-empty block.

``global_positions`` numbers rows in a total order with a range-partitioned sort plus
per-partition offsets, instead of a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of a group's sequence; bounds the rows one window task sorts per block.
DEFAULT_BLOCK = 4096


def next_in_group(
    df: DataFrame,
    group: str,
    sequence: list[str],
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``group`` by ``sequence``.

    ``sequence[0]`` must be an integer column; rows are ordered by all ``sequence`` columns.
    ``out`` is null on a group's last row and on every row whose group is null; rows without
    a group stay out of the windows, however many there are.
    """
    ungrouped = df.where(F.col(group).isNull()).withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    df = df.where(F.col(group).isNotNull())
    blk = F.floor(F.col(sequence[0]) / F.lit(block_size)).cast("long")
    with_blk = df.withColumn("_blk", blk)
    in_block = Window.partitionBy(group, "_blk").orderBy(*sequence)
    stepped = (
        with_blk.withColumn("_next_val", F.lead(F.col(value)).over(in_block))
        .withColumn("_has_next", F.lead(F.lit(True)).over(in_block).isNotNull())
    )
    head = F.min(F.struct(*[F.col(c) for c in sequence], F.col(value).alias("_v")))
    heads = with_blk.groupBy(group, "_blk").agg(head.alias("_head"))
    by_block = Window.partitionBy(group).orderBy("_blk")
    following = heads.select(group, "_blk", F.lead(F.col("_head._v")).over(by_block).alias("_next_block_val"))
    joined = stepped.join(following, [group, "_blk"], "left")
    result = F.when(F.col("_has_next"), F.col("_next_val")).otherwise(F.col("_next_block_val"))
    found = joined.withColumn(out, result.cast(df.schema[value].dataType))
    return found.select(*df.columns, out).unionByName(ungrouped)


def running_sums(df: DataFrame, group: str, sequence: list[str], sums: dict[str, str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, for each ``new: column`` of ``sums``, the sum of ``column`` over the rows of the same
    ``group`` up to and including this one by ``sequence``; nulls add nothing.

    ``sequence[0]`` must be an integer column. Rows are summed inside blocks, as in
    :func:`next_in_group`, and start from the totals of the group's earlier blocks.
    """
    blocks = df.withColumn("_blk", F.floor(F.col(sequence[0]) / F.lit(block_size)).cast("long"))
    totals = blocks.groupBy(group, "_blk").agg(*(F.sum(c).alias(f"_{new}") for new, c in sums.items()))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_blk", *(F.coalesce(F.sum(f"_{new}").over(earlier), F.lit(0)).alias(f"_{new}") for new in sums))
    so_far = Window.partitionBy(group, "_blk").orderBy(*sequence).rowsBetween(Window.unboundedPreceding, 0)
    inside = blocks.select("*", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(new) for new, c in sums.items()))
    joined = inside.join(starts, [group, "_blk"])
    return joined.select(*df.columns, *((F.col(new) + F.col(f"_{new}")).alias(new) for new in sums))


def global_positions(df: DataFrame, order_by: list[Column], out: str = "pos") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key). The sorted rows are
    checkpointed with their partition and in-partition index, so the per-partition counts
    and the final numbering read the same materialised partitioning.
    """
    spark = df.sparkSession
    from cartflow.session import checkpoint_root

    checkpoint_root(spark)
    marked = (
        df.sort(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    sizes = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to rank in one task and broadcast.
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    return (
        marked.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long"))
        .drop("_pid", "_idx", "_offset")
    )
