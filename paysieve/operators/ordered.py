"""Skew-aware window operations with exact results for groups of any size.

A Spark window sends each group to one task, so a guest account with a third of all payments, or a
ranking of a whole table, would run on a single core. This module samples range boundaries that split
oversized groups into slices of consecutive rows, and runs the window per slice. The state a slice needs
from earlier slices (their totals, last rows and previously seen values) is reduced before the shuffle
and prepended as a few overlap rows, which are dropped afterwards. Sampling affects only load balancing,
never the results.

All sort orders are ascending with nulls first; negate a number to rank it descending. The input is read
several times, so it should be a stored table or come from `materialize`.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paysieve.operators.skew import (
    SliceSample,
    sample_slices,
    estimate_sort_partitions,
    spread,
)
from paysieve.runtime import materialize

_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class _RangeSlicer:
    """Split oversized groups into range slices. Every slice but a group's last has at least `min_rows` rows."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_rows: int = 0,
    ):
        self.keys, self.order = list(keys), list(order)
        self._group_hash = f"xxhash64({', '.join(keys) or 0})"
        sort_keys_df = rows.select(*keys, *order)
        self._point_type = sort_keys_df.schema
        sample = sample_slices(sort_keys_df, min_rows)
        self.tasks = (
            estimate_sort_partitions(rows.sparkSession, sample.total)
            if sample
            else None
        )
        boundaries = self._sample_cuts(sample) if sample else []
        # Lower bound of each slice, as JSON. The first is all nulls, the lowest possible sort key.
        self._starts = ["{}", *(boundary.point for boundary in boundaries)]
        split_group_hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in {boundary.group for boundary in boundaries}
        )
        self.in_cut_group = (
            F.expr(f"{self._group_hash} IN ({split_group_hashes})")
            if boundaries
            else F.lit(False)
        )

    def _sample_cuts(self, sample: SliceSample) -> list[Row]:
        return (
            sample.rows.withColumn(
                "_rank",
                F.dense_rank().over(
                    Window.partitionBy(*self.keys).orderBy(*self.order)
                ),
            )
            .filter(f"_rank > 1 AND _rank % {sample.per_slice} = 1")
            .agg(
                F.sort_array(F.collect_set(F.struct(*sample.rows.columns))).alias(
                    "cuts"
                )
            )
            .select(F.inline("cuts"))
            .select(
                F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS).alias("point"),
                F.expr(self._group_hash).alias("group"),
            )
            .collect()
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, the number of slices that start at or before the row, or 0 in an unsplit group.

        This is a binary search with one projection per bit, which keeps it in generated code. Do not filter
        on `_slice` directly afterwards: Spark would inline the steps into one huge expression.
        """
        sort_key = F.struct(*self.keys, *self.order)
        rows = rows.withColumn(
            "_point", F.when(self.in_cut_group, sort_key) if self.keys else sort_key
        )
        rows = rows.withColumn("_slice", F.lit(0))
        for bit in reversed(range(len(self._starts).bit_length())):
            midpoints = ",".join(self._starts[(1 << bit) - 1 :: 2 << bit])
            midpoint = F.get(
                F.from_json(
                    F.lit(f"[{midpoints}]"),
                    ArrayType(self._point_type),
                    _LOSSLESS_JSON_OPTIONS,
                ),
                "_slice",
            )
            rows = rows.withColumn(
                "_slice",
                2 * F.col("_slice")
                + F.when(F.col("_point") >= midpoint, 1).otherwise(0),
            )
        return rows.drop("_point")

    def extend(self, sliced_df: DataFrame, overlap_df: DataFrame) -> DataFrame:
        """Union the slices with their overlap rows. The `_slot` hash lets Spark's sort skip comparing long keys."""
        original_df = sliced_df.withColumn("_own", F.lit(True))
        overlap_df = overlap_df.withColumn("_own", F.lit(False))
        combined_df = original_df.unionByName(overlap_df, allowMissingColumns=True)
        return spread(
            combined_df.withColumn("_slot", F.hash(*self.keys, "_slice")),
            self.tasks,
            "_slot",
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return a window over one extended slice, with overlap rows sorted first."""
        return Window.partitionBy("_slot", *self.keys, "_slice", *extra_keys).orderBy(
            "_own", *self.order
        )


def _shift_to_next_slice(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.withColumn("_slice", F.col("_slice") + 1)


def _drop_overlap_rows(extended_df: DataFrame) -> DataFrame:
    return extended_df.filter("_own").drop("_slot", "_slice", "_own")


def _add_running_sums(
    slicer: _RangeSlicer, rows: DataFrame, sum_columns: Mapping[str, str]
) -> DataFrame:
    """Add a running sum for each entry in `sum_columns`, which maps output names to input columns."""
    sliced_df = slicer.assign(rows)
    slice_window = Window.partitionBy(*slicer.keys).orderBy("_slice")
    cumulative_slice_totals = (
        sliced_df.filter(slicer.in_cut_group)
        .groupBy(*slicer.keys, "_slice")
        .agg(
            *[
                F.sum(F.sum(column)).over(slice_window).alias(column)
                for column in sum_columns.values()
            ]
        )
    )
    row_window = slicer.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_exprs = {
        name: F.sum(column).over(row_window) for name, column in sum_columns.items()
    }
    return _drop_overlap_rows(
        slicer.extend(
            sliced_df, _shift_to_next_slice(cumulative_slice_totals)
        ).withColumns(sum_exprs)
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add `name`, the 1-based row number within each group. Without keys, the whole table is one group."""
    sort_columns = {
        f"_order_{index}": F.col(column) if isinstance(column, str) else column
        for index, column in enumerate(order)
    }
    counter_df = rows.withColumns({**sort_columns, name: F.lit(1).cast("bigint")})
    return _add_running_sums(
        _RangeSlicer(counter_df, keys, list(sort_columns)), counter_df, {name: name}
    ).drop(*sort_columns)


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of `columns` with its running sum, which is null until the first non-null value."""
    return _add_running_sums(
        _RangeSlicer(rows, keys, order), rows, {name: name for name in columns}
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return one row per group and distinct `order` value, with additive aggregates and their running sums.

    Each measure produces `<name>`, the aggregate at that value, and `running_<name>`, its cumulative sum.
    """
    aggregated_df = rows.groupBy(*keys, *order).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return _add_running_sums(
        _RangeSlicer(rows, keys, order),
        aggregated_df,
        {f"running_{name}": name for name in measures},
    )


def add_lookback_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    first_seen_col: str | None = None,
) -> DataFrame:
    """Add the window columns that `build_columns` derives from a row and at most `lookback_rows` preceding rows.

    `order` must be unique within a group. With `first_seen_col`, also add `is_first`, which flags the
    first occurrence of that column's value in the whole group.
    """
    # This minimum slice size ensures that a lookback never reaches beyond the previous slice.
    slicer = _RangeSlicer(rows, keys, order, min_rows=lookback_rows)
    sliced_df = slicer.assign(rows)
    split_groups_df = sliced_df.filter(slicer.in_cut_group)
    descending_window = Window.partitionBy("_slice", *keys).orderBy(*map(F.desc, order))
    slice_tails = split_groups_df.withColumn(
        "_place", F.row_number().over(descending_window)
    ).filter(f"_place <= {lookback_rows}")
    overlap_df = _shift_to_next_slice(slice_tails.drop("_place"))
    if first_seen_col is None:
        extended_df = slicer.extend(sliced_df, overlap_df)
    else:
        overlap_df = overlap_df.unionByName(
            _build_seen_value_placeholders(split_groups_df, keys, first_seen_col),
            allowMissingColumns=True,
        )
        extended_df = slicer.extend(sliced_df, overlap_df)
        extended_df = (
            (extended_df if slicer.tasks else extended_df.repartition("_slot"))
            .withColumn(
                "is_first", F.row_number().over(slicer.window(first_seen_col)) == 1
            )
            .filter("_stand_in IS NULL")
            .drop("_stand_in")
        )
    return _drop_overlap_rows(
        extended_df.withColumns(dict(build_columns(slicer.window())))
    )


def _build_seen_value_placeholders(
    sliced_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Build a placeholder row per slice and value seen in an earlier slice, so that no real row ranks first."""
    occurrences = sliced_df.select(*keys, column, "_slice").distinct()
    first_slice = F.min("_slice").over(Window.partitionBy(*keys, column))
    return occurrences.withColumn("_stand_in", F.col("_slice") > first_slice).filter(
        "_stand_in"
    )


def dense_keys(rows: DataFrame, name: str) -> DataFrame:
    """Add `name`, a surrogate key numbering the rows 1..n in no particular order, without shuffling them.

    The rows are materialized with their position in their partition, so a retried task cannot renumber
    them. Only one count per partition is collected.
    """
    position_bits = 33
    materialized_df = materialize(
        rows.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, position_bits).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return materialized_df.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << position_bits) - 1)
    )
