"""Sorting, row numbering and running aggregates.

A standard window moves a whole table, or all rows of one key, into a single task. These operators
instead range-partition the data evenly on the sort key. Each task processes one partition, and one
summary row per partition carries state forward to later partitions.

All sorts are ascending with nulls first, and compare strings by code point.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quayside.functions.columns import quote_identifiers, row_hash
from quayside.operators.skew import get_task_count
from quayside.scratch import materialize

# Maximum number of rows in a group that a single task may process.
_WINDOW_ROWS = 1_000_000


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Sort by ``columns``, breaking ties by the remaining columns in schema order."""
    return df.orderBy(_total_order_columns(df, columns))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows in ``sort_rows`` order, or any ``n`` if ``order_by`` is empty."""
    return (sort_rows(df, *order_by) if order_by else df).limit(n)


def number_first_rows(df: DataFrame, n: int, *columns: str) -> DataFrame:
    """Return the first ``n`` rows in ``sort_rows`` order, with ``sort_position`` prepended."""
    position = F.row_number().over(Window.orderBy(*_total_order_columns(df, columns)))
    return limit_rows(df, n, columns).select(position.alias("sort_position"), "*")


def number_rows(
    df: DataFrame, *columns: str, tie_break: Column | None = None
) -> DataFrame:
    """Prepend ``sort_position``, the global row number in ``sort_rows`` order. Shuffles once.

    ``tie_break`` distinguishes duplicate rows so they can span several range partitions. It must be
    deterministic across task retries, as is the default, the row's source partition ID.
    """
    sort_columns = _total_order_columns(df, columns)
    sorted_df = materialize(
        df.withColumn(
            "_tie", F.spark_partition_id() if tie_break is None else tie_break
        )
        .repartitionByRange(get_task_count(df.sparkSession), *sort_columns, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "sorted",
    )
    # Compute one offset per partition to convert its row IDs to global positions.
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_range"))
    offsets_df = sorted_df.groupBy("_range").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        "_id + _shift AS sort_position", *quote_identifiers(df.columns)
    )


def running_sum(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of each named value within each ``per`` group, including tied rows.

    The result is materialized, so it is cheap to read repeatedly.
    """

    def add_ignoring_nulls(left: Column, right: Column) -> Column:
        return F.coalesce(left + right, left, right)

    return _compute_running_aggregate(
        df, values, order_by, per, F.sum, add_ignoring_nulls
    )


def running_max(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a running maximum of each named value, with the same semantics as ``running_sum``."""
    return _compute_running_aggregate(df, values, order_by, per, F.max, F.greatest)


@dataclass(frozen=True)
class OrderedWindow:
    """An ordered window partitioned by ``per``, with at most ``most_rows`` rows in each group.

    Up to ``_WINDOW_ROWS``, all operations share one standard window and a single shuffle. Larger
    groups are range-partitioned, with the same result.
    """

    per: Sequence[str]
    order_by: Sequence[str]
    most_rows: int

    def gather(
        self,
        df: DataFrame,
        hot_keys: Sequence[int],
        pre_aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Repartition by the window key so that an aggregation within groups shares the shuffle.

        Groups in ``hot_keys``, as returned by ``estimate_hot_keys``, are too large for this and are
        first reduced with ``pre_aggregate``. ``df`` is scanned twice only if there are hot keys.
        """
        if self.most_rows > _WINDOW_ROWS:
            return df
        if hot_keys:
            is_hot = row_hash(self.per).isin(*hot_keys)
            df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
        return df.repartition(*self.per)

    def with_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value``, including rows tied with the current row."""
        if self.most_rows > _WINDOW_ROWS:
            return running_sum(df, {name: value}, self.order_by, self.per)
        return df.withColumn(name, self._over_group(F.sum(value)))

    def with_neighbour(
        self, df: DataFrame, name: str, value: Column, offset: int
    ) -> DataFrame:
        """Add ``lead(value, offset)``, or null if no such row exists. Sort keys must not tie."""
        if self.most_rows <= _WINDOW_ROWS:
            return df.withColumn(name, self._over_group(F.lead(value, offset)))
        numbered_df = self.with_sum(df, "_place", F.lit(1))

        def build_join_key(shift: int) -> Column:
            return F.struct(*self.per, (F.col("_place") - shift).alias("number")).alias(
                "_place"
            )

        lead_df = numbered_df.select(build_join_key(offset), value.alias(name))
        current_df = numbered_df.withColumn("_place", build_join_key(0))
        return current_df.join(lead_df, "_place", "left").drop("_place")

    def _over_group(self, window_expr: Column) -> Column:
        return window_expr.over(Window.partitionBy(*self.per).orderBy(*self.order_by))


def _compute_running_aggregate(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    per: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partition_window = Window.partitionBy("_range", *per).orderBy(*order_by)
    observation = Observation()
    partial_df = materialize(
        df.repartitionByRange(*per, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumns(
            {
                name: aggregate(value).over(partition_window)
                for name, value in values.items()
            }
        )
        .observe(observation, F.expr("min(_range) < max(_range) AS several")),
        "running",
    )
    if not observation.get["several"]:
        return partial_df.drop("_range")

    # Only a partition's last group can continue into the next, so one row per partition is enough.
    group_key = F.struct(*per) if per else F.lit(True)
    last_row = F.struct(
        group_key.alias("group"), *order_by, F.struct(*values).alias("reached")
    )
    last_rows_df = partial_df.groupBy("_range").agg(F.max(last_row).alias("tail"))
    carry_window = Window.partitionBy("tail.group").orderBy("_range")
    running_aggs = (
        aggregate(F.col("tail.reached")[name]).over(carry_window) for name in values
    )
    carry_df = last_rows_df.select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_next_range"),
        F.col("tail.group").alias("_open_group"),
        *(value.alias(f"_carried_{name}") for name, value in zip(values, running_aggs)),
    )

    join_condition = (F.col("_range") == F.col("_next_range")) & (
        group_key == F.col("_open_group")
    )
    return (
        partial_df.join(
            F.broadcast(materialize(carry_df, "carried")), join_condition, "left"
        )
        .withColumns(
            {name: combine(F.col(name), F.col(f"_carried_{name}")) for name in values}
        )
        .drop("_range", *carry_df.columns)
    )


def _total_order_columns(df: DataFrame, leading_columns: Sequence[str]) -> list[str]:
    return quote_identifiers(dict.fromkeys([*leading_columns, *df.columns]))
