"""Row positions in a total order, without funnelling a group into one task.

A window ``row_number()`` over a whole table runs in a single partition, and a
window partitioned by a hot key runs that key's rows in one task.  Here global
positions come from range partitioning: the sorted partitions are checkpointed
(so that a lost executor recomputes exactly the same partitions), their sizes
are counted, and each row's position is its partition's offset plus its place
inside the partition.  Only one count per partition reaches the Spark driver.

``group_row_number`` also cuts the rows into ranges, numbers the piece of a group
in each range, and adds the sizes of the group's earlier pieces.  A key holding a
large share of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnrec.sources.store import checkpointed, shared_dir


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_index(
    df: DataFrame,
    order: Sequence[str | Column],
    index_col: str = "row_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order``.

    Rows that tie on every ordering column get consecutive positions in an
    arbitrary order.  The result is checkpointed, so it is deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _as_columns(order)
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.checkpoint(eager=True)
    sizes = {
        row["pid"]: row["n"]
        for row in ranged.groupBy(F.spark_partition_id().alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    offsets = offsets or [0]
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return ranged.withColumn(index_col, offset + local)


def group_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    pos_col: str = "pos",
    size_col: str = "group_n",
) -> DataFrame:
    """Add ``pos_col`` (1-based position inside the group) and ``size_col``.

    Rows are range-partitioned by group and order, so a group's rows in one range
    all come before those in the next one.  Rows without a group are left out.
    """
    keys, order_cols = [*group, "_range"], _as_columns(order)
    ranged = df.repartitionByRange(*[F.col(g) for g in group], *order_cols)
    # Stored, so that a lost executor cannot draw the ranges anew.
    ranged = checkpointed(ranged.withColumn("_range", F.spark_partition_id()))
    pieces = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    of_group = Window.partitionBy(*group)
    earlier = F.sum("_n").over(of_group.orderBy("_range")) - F.col("_n")
    pieces = pieces.select(*keys, earlier.alias("_earlier"), F.sum("_n").over(of_group).alias(size_col))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    numbered = ranged.withColumn(pos_col, inside).join(pieces, keys)
    return numbered.withColumn(pos_col, F.col(pos_col) + F.col("_earlier")).select(*df.columns, size_col, pos_col)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of every group in ``order``, numbered from 1.

    The ``row_number() <= n`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group contributes at most ``n`` rows per map
    task instead of all of its rows.
    """
    window = Window.partitionBy(*group).orderBy(*_as_columns(order))
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )
