"""Exact row numbering without sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from matchform.operators.keyed import lookup_join
from matchform.runtime import is_broadcastable, materialize

# monotonically_increasing_id stores the row's position in this many low bits and the partition ID above them.
_POSITION_BITS = 33


def with_dense_index(
    rows: DataFrame, order: Sequence[str | Column], name: str, n_partitions: int = 0
) -> DataFrame:
    """Add a consecutive zero-based index sorted by ``order``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are collected to the
    driver. ``n_partitions`` defaults to the session's shuffle partitioning.
    """
    partitioned = (
        rows.repartitionByRange(n_partitions, *order)
        if n_partitions
        else rows.repartitionByRange(*order)
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*order).withColumn(
            name, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(name, _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return indexed.withColumn(
        name, offset + col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. Each row advances the count by ``weight_col`` (default 1).

    Unless the table is small, it is range-partitioned so that a large group spans many tasks, and each partition
    is offset by the group's total weight in preceding partitions. The group columns must not be null.
    """
    weight = col(weight_col) if weight_col else lit(1)

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    if is_broadcastable(rows):
        return rows.withColumn(
            name, (sum_preceding(weight, group_cols, order) + 1).cast("int")
        )

    partition_key = [*group_cols, "_block"]
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_block", spark_partition_id()
        )
    )
    # Only a partition's first group can continue from the previous one, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(F.sum(weight).alias("_places"))
        .select(
            *partition_key,
            sum_preceding(col("_places"), group_cols, ["_block"]).alias("_carried"),
        )
        .filter(col("_carried") > 0)
    )
    row_number = (
        coalesce("_carried", lit(0)) + sum_preceding(weight, partition_key, order) + 1
    )
    return partitioned.join(broadcast(offsets), partition_key, "left").select(
        *rows.columns, row_number.cast("int").alias(name)
    )


def with_category_code(
    rows: DataFrame,
    column: str,
    name: str,
    row_id: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Ordinal-encode ``column`` by its sorted distinct values in ``among`` (or ``rows``); -1 if null or unseen."""
    categories = (rows if among is None else among).select(column).dropna().distinct()
    encoded = lookup_join(
        rows, with_dense_index(categories, [column], name), [column], row_id
    )
    return encoded.withColumn(name, coalesce(name, lit(-1)).cast("int"))
