"""Window functions over time series of any length.

A window partitioned by location sends a location's entire history to one task. These operators also
partition by time block, and separately handle the few rows needed across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, HOUR, time_bucket
from skyledger.functions.values import floor_div
from skyledger.operators.totals import AggregateSpec, merge_aggregates, build_aggregates

BLOCK_LENGTH = 64 * DAY
# Larger than any plausible measurement.
OUTLIER_THRESHOLD = 2000.0


@dataclass(frozen=True)
class WindowSpan:
    """A sliding window from ``oldest`` to ``newest`` microseconds before the current row, inclusive.

    Spark re-evaluates a sliding ``frame`` for every row. ``count``, ``sum`` and ``mean`` subtract two running
    totals instead, so their cost is independent of the window length. Like Spark's aggregates, they ignore nulls.
    """

    in_order: WindowSpec
    oldest: int
    newest: int

    @property
    def frame(self) -> WindowSpec:
        """The span as a window frame, for use with other aggregates."""
        return self.in_order.rangeBetween(-self.oldest, -self.newest)

    def count(self, column: str) -> Column:
        """Return the rolling count of non-null values in ``column``."""
        return F.count(column).over(self._until_end) - F.count(column).over(
            self._before_start
        )

    def sum(self, column: str) -> Column:
        """Return the rolling sum of ``column``, or null if the window has no values."""
        # An outlier would cause precision loss in all later running totals, so collect and add outliers separately.
        value = F.col(column)
        inlier = F.when(F.abs(value) < OUTLIER_THRESHOLD, value)
        outlier = F.when(F.abs(value) >= OUTLIER_THRESHOLD, value)
        end_sum, start_sum = (
            F.zeroifnull(F.sum(inlier).over(window))
            for window in (self._until_end, self._before_start)
        )
        outliers = F.collect_list(outlier).over(self._until_end)
        span_outliers = F.slice(
            outliers,
            F.count(outlier).over(self._before_start).cast("int") + 1,
            F.array_size(outliers),
        )
        return F.when(
            self.count(column) > 0,
            F.aggregate(span_outliers, end_sum - start_sum, lambda acc, x: acc + x),
        )

    def mean(self, column: str) -> Column:
        """Return the rolling mean of ``column``, or null if the window has no values."""
        return F.try_divide(self.sum(column), self.count(column))

    @property
    def _until_end(self) -> WindowSpec:
        return self.in_order.rangeBetween(Window.unboundedPreceding, -self.newest)

    @property
    def _before_start(self) -> WindowSpec:
        return self.in_order.rangeBetween(Window.unboundedPreceding, -self.oldest - 1)


@dataclass(frozen=True)
class TimeBlocks:
    """Per-series windows with a maximum lookback of ``hours_before`` and lookahead of ``hours_after``.

    Each block is padded with copies of the rows within that distance of its boundaries. Build window
    expressions with the methods below and evaluate them with ``annotate``.
    """

    hours_before: int = 0
    hours_after: int = 0
    keys: tuple[str, ...] = ("location_id",)
    time: str = "date"
    length: int = BLOCK_LENGTH

    def previous(self, value: Column | str) -> Column:
        """Return ``value`` from the previous row. May be null if that row is beyond the lookback."""
        return F.lag(value).over(self._in_order())

    def following(self, value: Column | str) -> Column:
        """Return ``value`` from the next row. May be null if that row is beyond the lookahead."""
        return F.lead(value).over(self._in_order())

    def earlier(self, value: Column | str, hours: int) -> Column:
        """Return ``value`` from exactly ``hours`` earlier, or null if no row has that timestamp."""
        return F.max(value).over(self.between(hours, hours).frame)

    def between(self, from_hours_ago: int, to_hours_ago: int) -> WindowSpan:
        """Return the window between two offsets before the current row, inclusive."""
        return self._span(from_hours_ago * HOUR, to_hours_ago * HOUR)

    def trailing(self, hours: int) -> WindowSpan:
        """Return the window from ``hours`` ago (exclusive) to the current timestamp (inclusive)."""
        return self._span(hours * HOUR - 1, 0)

    def annotate(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Add the window ``columns`` and the helpers ``_micros`` and ``_block``, dropping rows with no timestamp."""
        micros = F.col("_micros")
        first_block = floor_div(micros - self.hours_after * HOUR, self.length)
        last_block = floor_div(micros + self.hours_before * HOUR, self.length)
        return (
            rows.withColumn("_micros", F.unix_micros(self.time))
            .withColumn("_block", F.explode(F.sequence(first_block, last_block)))
            .withColumns(columns)
            .filter(F.col("_block") == floor_div(micros, self.length))
        )

    def runs(
        self,
        annotated: DataFrame,
        labels: Sequence[str] = (),
        **aggregates: AggregateSpec,
    ) -> DataFrame:
        """Return one row per run, with ``first_hour``, ``last_hour``, ``hours`` (row count), labels and aggregates.

        ``annotated`` is the output of ``annotate`` with a ``continues`` column that is true where a row extends
        the previous row's run. Entire runs may be filtered out beforehand. ``labels`` must be constant
        within a run.
        """
        aggregates = {
            "last_hour": (F.max, self.time),
            "hours": (F.sum, F.lit(1)),
            **aggregates,
        }
        run_start = F.when(~F.col("continues").eqNullSafe(True), F.col(self.time))
        running_window = self._in_order().rowsBetween(Window.unboundedPreceding, 0)
        partial_runs = (
            annotated.withColumn("first_hour", F.max(run_start).over(running_window))
            .groupBy(*self.keys, "_block", "first_hour", *labels)
            .agg(*build_aggregates(aggregates))
        )
        # A partial run with a null first_hour began in an earlier block. Only those runs, and runs that may continue
        # into the next block, share one partition per series (null _lane); the rest stay partitioned by block.
        last_reachable_block = floor_div(
            F.unix_micros("last_hour") + self.hours_before * HOUR, self.length
        )
        partition_key = F.when(
            F.col("first_hour").isNotNull() & (last_reachable_block == F.col("_block")),
            F.col("_block"),
        )
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy("last_hour")
        return (
            partial_runs.withColumn("_lane", partition_key)
            .withColumn("first_hour", F.max("first_hour").over(merge_window))
            .groupBy(*self.keys, "_lane", "first_hour", *labels)
            .agg(*merge_aggregates(aggregates))
            .drop("_lane")
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy("_micros")

    def _span(self, oldest: int, newest: int) -> WindowSpan:
        if oldest > self.hours_before * HOUR:
            raise ValueError(
                f"the span reaches further back than hours_before={self.hours_before}"
            )
        return WindowSpan(self._in_order(), oldest, newest)


def with_previous_time(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add ``output_column`` with the timestamp of the previous row in each series, with no lookback limit.

    The lag is computed within each block; only a block's first and last rows are compared across blocks.
    """
    block_window = Window.partitionBy(
        *keys, time_bucket(time_column, block_length)
    ).orderBy(time_column)
    is_interior = (
        F.lag(time_column).over(block_window).isNotNull()
        & F.lead(time_column).over(block_window).isNotNull()
    )
    lagged = rows.withColumns(
        {
            output_column: F.lag(time_column).over(block_window),
            "_lane": F.when(is_interior, time_bucket(time_column, block_length)),
        }
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(time_column)
    return lagged.withColumn(
        output_column, F.coalesce(output_column, F.lag(time_column).over(merge_window))
    ).drop("_lane")
