"""Read and write the tables of a single environment."""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import within_days
from skyledger.schemas import Table, to_ddl
from skyledger.session import apply_default_conf
from skyledger.warehouse.catalog import Catalog, CatalogEntry, validate_name
from skyledger.warehouse.files import is_edition, new_version_name
from skyledger.warehouse.layout import UNPARTITIONED, RowDistribution, PartitionLayout

log = logging.getLogger(__name__)

WHOLE_TABLE_PARTITION = 0


class TableNotFoundError(LookupError):
    """Raised when a job or report requires a table that does not exist in the target."""


class Target:
    """An environment such as dev or prod: Parquet tables under ``<root>/<name>``, and views over them.

    They are registered in the database ``weather_<name>`` by default. Overwrites are copy-on-write: data goes
    to a new folder before the table or partition location is updated, so a failed job loses no stored rows and
    running queries can still read their files. Old files are never deleted; see ``superseded_folders``.

    ``layout`` applies when a table with ``dated_by`` is replaced; if omitted, the table keeps its current layout.
    Only one job may write to a table at a time. Passing the input's distribution as ``grouping`` may avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "dev",
        layout: PartitionLayout | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = apply_default_conf(spark)
        self.name = validate_name(name)
        self.layout = layout
        self.catalog = Catalog(
            spark, f"{str(root).rstrip('/')}/{name}", database or f"weather_{name}"
        )
        self.catalog.attach()

    def exists(self, table: Table) -> bool:
        """Return whether the target has a table or view with this name."""
        return self.catalog.get(table.name) is not None

    def table(self, name: str) -> Table:
        """Return current metadata for the table or view ``name``, including columns added after creation."""
        definition = self._definition(name)
        return Table(
            name, definition.columns, definition.description, definition.dated_by
        )

    def tables(self) -> list[Table]:
        """Return current metadata for all tables and views."""
        return [self.table(name) for name in self.catalog.definitions()]

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table or view by name, optionally pruning a partitioned table to ``partitions``."""
        column = self._definition(table.name).layout.column
        df = self.spark.table(self.catalog.qualified(table.name))
        if not column:
            return df if partitions is None or partitions else df.filter("false")
        if partitions is None:
            # Without a partition filter, the optimizer assumes the table is huge instead of computing its size.
            return df.filter(f"{column} IS NOT NULL").drop(column)
        return df.filter(
            f"{column} IN ({', '.join(map(str, sorted(partitions)))})"
            if partitions
            else "false"
        ).drop(column)

    def read_days(self, table: Table, start: dt.date, end: dt.date) -> DataFrame:
        """Read an inclusive UTC date range from an hourly table, pruning partitions outside the range."""
        layout = self._definition(table.name).layout
        df = self.spark.table(self.catalog.qualified(table.name)).filter(
            within_days("date", start, end)
        )
        if not layout.column:
            return df
        return df.filter(
            F.col(layout.column).between(*layout.periods_between(start, end))
        ).drop(layout.column)

    def periods_of(self, table: Table, rows: DataFrame) -> set[int]:
        """Return the partitions of ``table`` that ``rows`` map to by time and location.

        The size of the collected set is bounded by the date range. An unpartitioned table counts as the single
        partition ``WHOLE_TABLE_PARTITION``. Empty input returns an empty set for any layout.
        """
        definition = self._definition(table.name)
        if not definition.layout.grain:
            return set() if rows.isEmpty() else {WHOLE_TABLE_PARTITION}
        return set(
            rows.agg(
                F.collect_set(definition.layout.period(definition.dated_by))
            ).first()[0]
        )

    def is_mounted(self, table: Table) -> bool:
        """Return whether the table is mounted from files outside the target."""
        return self.exists(table) and self._definition(table.name).mounted is not None

    def mount(self, table: Table, path: str) -> None:
        """Register Parquet files outside the target as a read-only table, without copying them."""
        if self.exists(table) and not self.is_mounted(table):
            raise FileExistsError(f"target {self.name} has a {table.name} of its own")
        qualified_path = self.catalog.files.qualified(path)
        self.catalog.put(
            table.name,
            CatalogEntry(table.columns, table.description, mounted=qualified_path),
        )

    def publish_view(self, view: Table, query: str, properties: dict[str, str]) -> None:
        """Create or replace a view. ``{database}`` in the query is a placeholder for the target's database."""
        self.catalog.put(
            view.name,
            CatalogEntry(
                view.columns, view.description, view=query, properties=properties
            ),
        )

    def create_empty(self, table: Table) -> None:
        """Create an empty ``table``, replacing any existing one."""
        self.replace(table, create_empty_df(self.spark, table.columns))

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        properties: dict[str, str] | None = None,
        grouping: RowDistribution = RowDistribution.NONE,
    ) -> int:
        """Create or replace ``table`` and its ``properties``; return the row count. ``rows`` may read from it."""
        self.catalog.check_not_foreign(table.name)
        fallback_layout = (
            self._writable(table).layout if self.exists(table) else PartitionLayout()
        )
        definition = CatalogEntry(
            table.columns,
            table.description,
            folder=new_version_name(),
            dated_by=table.dated_by,
            layout=(
                (layout or self.layout or fallback_layout)
                if table.dated_by
                else UNPARTITIONED
            ),
            properties=properties or {},
        )
        row_count = self._write(table, definition, rows, definition.folder, grouping)
        self.catalog.put(table.name, definition)
        log.info("%s: replaced %s with %d rows", self.name, table.name, row_count)
        return row_count

    def replace_periods(
        self,
        table: Table,
        partitions: Collection[int],
        rows: DataFrame,
        grouping: RowDistribution = RowDistribution.NONE,
    ) -> None:
        """Overwrite only ``partitions`` with ``rows`` in a single commit. ``rows`` may read from those partitions."""
        if not partitions:
            return
        definition = self._writable(table)
        folder = new_version_name()
        row_count = self._write(table, definition, rows, folder, grouping)
        if not definition.layout.grain:
            updated = dataclasses.replace(definition, folder=folder)
        elif unexpected := self.catalog.periods_in(table.name, folder) - set(
            partitions
        ):
            raise ValueError(
                f"rows for {table.name} fall into periods that are not replaced: {sorted(unexpected)}"
            )
        else:
            updated = dataclasses.replace(
                definition,
                rewritten=definition.rewritten | dict.fromkeys(partitions, folder),
            )
        self.catalog.put(table.name, updated)
        log.info(
            "%s: rewrote %d periods of %s with %d rows",
            self.name,
            len(partitions),
            table.name,
            row_count,
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        grouping: RowDistribution = RowDistribution.NONE,
    ) -> int:
        """Append ``rows`` using the table's schema, creating the table if needed, and return the number appended."""
        if not self.exists(table):
            return self.replace(table, rows, grouping=grouping)
        identifier = self.catalog.qualified(table.name)
        observation = Observation()
        _arrange(
            rows, table, self._writable(table), observation, grouping
        ).write.insertInto(identifier)
        # A streaming micro-batch runs in its own session, so its writes do not invalidate this session's cache.
        self.spark.catalog.refreshTable(identifier)
        log.info(
            "%s: appended %d rows to %s", self.name, observation.get["rows"], table.name
        )
        return observation.get["rows"]

    def refresh(self, table: Table) -> None:
        """Refresh the catalog to pick up all files of ``table``, including those from an interrupted append."""
        self.catalog.refresh(table.name, self._definition(table.name))

    def add_columns(self, table: Table, columns: dict[str, str]) -> None:
        """Add any missing ``columns`` to the schema without rewriting files. They are null for existing rows."""
        definition = self._writable(table)
        new_columns = {
            name: dtype
            for name, dtype in columns.items()
            if name not in definition.columns
        }
        if new_columns:
            self.catalog.put(
                table.name,
                dataclasses.replace(
                    definition, columns=definition.columns | new_columns
                ),
            )

    def get_property(self, table: Table, key: str) -> str | None:
        """Return a table or view property, or None if unset. Replacing the table or view resets its properties."""
        return self._definition(table.name).properties.get(key)

    def set_property(self, table: Table, key: str, value: str) -> None:
        """Set a table property, such as the high-water mark of an incremental load."""
        definition = self._writable(table)
        if (
            properties := definition.properties | {key: value}
        ) != definition.properties:
            self.catalog.put(
                table.name, dataclasses.replace(definition, properties=properties)
            )

    def superseded_folders(self, table: Table) -> list[str]:
        """List the folders that ``table`` no longer references. They can be deleted when no job or query is running."""
        definition = self._definition(table.name)
        superseded = []
        for folder in filter(
            is_edition, self.catalog.files.children(self.catalog.path(table.name, ""))
        ):
            if (
                folder != definition.folder
                and folder not in definition.rewritten.values()
            ):
                superseded.append(folder)
                continue
            for partition in sorted(self.catalog.periods_in(table.name, folder)):
                if definition.rewritten.get(partition, definition.folder) != folder:
                    superseded.append(
                        f"{folder}/{definition.layout.column}={partition}"
                    )
        return [self.catalog.path(table.name, folder) for folder in superseded]

    def _definition(self, name: str) -> CatalogEntry:
        definition = self.catalog.get(name)
        if definition is None:
            raise TableNotFoundError(f"target {self.name} has no table or view {name}")
        return definition

    def _writable(self, table: Table) -> CatalogEntry:
        definition = self._definition(table.name)
        if not definition.folder:
            raise PermissionError(f"{table.name} is read-only in target {self.name}")
        return definition

    def _write(
        self,
        table: Table,
        definition: CatalogEntry,
        rows: DataFrame,
        folder: str,
        grouping: RowDistribution,
    ) -> int:
        path = self.catalog.path(table.name, folder)
        observation = Observation()
        _arrange(rows, table, definition, observation, grouping).write.parquet(
            path, partitionBy=definition.layout.column
        )
        return observation.get["rows"]


def create_empty_df(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return spark.range(0).select(
        F.inline(F.lit(None).cast(f"array<struct<{to_ddl(columns)}>>"))
    )


def _arrange(
    rows: DataFrame,
    table: Table,
    definition: CatalogEntry,
    written: Observation,
    grouping: RowDistribution,
) -> DataFrame:
    """Apply the stored schema and partition layout to ``rows``. ``written`` records the row count during the write."""
    rows = _conform_to_schema(rows, table, definition)
    layout = definition.layout
    row_count = F.count("*").alias("rows")
    if not layout.grain:
        return rows.observe(written, row_count)
    if not layout.needs_shuffle(grouping):
        return rows.withColumn(
            layout.column, layout.period(definition.dated_by)
        ).observe(written, row_count)
    rebalanced_df = layout.distribute(rows, definition.dated_by).observe(
        written, row_count
    )
    return rebalanced_df.sortWithinPartitions(
        layout.column, "location_id", definition.dated_by
    )


def _conform_to_schema(
    rows: DataFrame, table: Table, definition: CatalogEntry
) -> DataFrame:
    """Cast ``rows`` to the stored schema. Optional columns and those added later default to null if missing."""
    input_columns = set(rows.columns)
    missing_columns = [
        name
        for name in table.columns
        if name not in input_columns and name not in table.optional
    ]
    if missing_columns:
        raise ValueError(
            f"rows for {table.name} lack the columns {', '.join(missing_columns)}"
        )
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL"
        for name in definition.columns
    }
    return rows.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in definition.columns.items()
        )
    )
