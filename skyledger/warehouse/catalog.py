"""Manage a target's external Parquet tables and views in the Spark catalog.

Each entry's definition is also persisted alongside its data, so a target can be opened from any session,
with or without a metastore.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import re
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from skyledger.schemas import to_ddl
from skyledger.warehouse.files import FileSystemClient
from skyledger.warehouse.layout import UNPARTITIONED, PartitionLayout

DEFINITION_FILE = "definition.json"
FINGERPRINT_PROPERTY = "skyledger.definition"
# Partition locations are updated one at a time. Above this limit, swapping in a new entry is less disruptive.
MAX_REPOINTED_PARTITIONS = 32


@dataclass(frozen=True)
class CatalogEntry:
    """The definition of a table stored in the subfolder ``folder``, a ``mounted`` table, or a ``view``.

    ``rewritten`` maps each partition replaced since the table was written to its current subfolder.
    """

    columns: dict[str, str] = field(default_factory=dict)
    description: str = ""
    folder: str | None = None
    mounted: str | None = None
    view: str | None = None
    dated_by: str | None = None
    layout: PartitionLayout = UNPARTITIONED
    rewritten: dict[int, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialise the entry to JSON."""
        return json.dumps(dataclasses.asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> CatalogEntry:
        """Deserialise an entry from the output of ``to_json``."""
        fields = json.loads(text)
        fields["layout"] = PartitionLayout(**fields["layout"])
        fields["rewritten"] = {
            int(partition): folder for partition, folder in fields["rewritten"].items()
        }
        return cls(**fields)


def validate_name(name: str) -> str:
    """Validate that ``name`` is safe as both a folder name and a SQL identifier, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name


class Catalog:
    """Stores table and view definitions under one folder and registers them in a Spark database."""

    def __init__(self, spark: SparkSession, folder: str, database: str) -> None:
        self.spark = spark
        self.files = FileSystemClient(spark)
        self.folder = self.files.qualified(folder)
        self.database = validate_name(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.folder)}"
        )

    def attach(self) -> None:
        """Register entries that are missing or stale in the session catalog, tables before views."""
        for name, definition in sorted(
            self.definitions().items(), key=lambda item: item[1].view is not None
        ):
            if self._registered_fingerprint(name) != self._fingerprint(definition):
                self._register(name, definition)

    def definitions(self) -> dict[str, CatalogEntry]:
        """Return all table and view definitions, keyed by name."""
        names = (name for name in self.files.children(self.folder) if name[0].isalpha())
        return {name: definition for name in names if (definition := self.get(name))}

    def get(self, name: str) -> CatalogEntry | None:
        """Return the current definition of ``name``, or None if it does not exist."""
        text = self.files.read_text(f"{self.folder}/{name}/{DEFINITION_FILE}")
        return CatalogEntry.from_json(text) if text else None

    def check_not_foreign(self, name: str) -> None:
        """Raise if ``name`` exists in the database but was not created by this library."""
        self._registered_fingerprint(name)

    def put(self, name: str, definition: CatalogEntry) -> None:
        """Persist and register ``definition``. This is the commit point for a change."""
        fingerprint = self._registered_fingerprint(name)
        previous = self.get(name) if fingerprint else None
        self.files.write_text(self.path(name, DEFINITION_FILE), definition.to_json())
        if fingerprint != self._fingerprint(definition):
            self._register(
                name,
                definition,
                (
                    previous
                    if previous and fingerprint == self._fingerprint(previous)
                    else None
                ),
            )

    def refresh(self, name: str, definition: CatalogEntry) -> None:
        """Register partitions created by appends and refresh the table's cached file listing."""
        # Spark's built-in partition recovery would also restore the old folders of rewritten partitions.
        if definition.layout.grain:
            self._add_partitions(self.qualified(name), name, definition)
        self.spark.catalog.refreshTable(self.qualified(name))

    def path(self, name: str, relative_path: str) -> str:
        """Return the full path of a file or subfolder under the folder for ``name``."""
        return f"{self.folder}/{validate_name(name)}/{relative_path}"

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL identifier for ``name``."""
        return f"{self.database}.{validate_name(name)}"

    def periods_in(self, name: str, folder: str) -> set[int]:
        """Return the partition values written to a subfolder of ``name``."""
        children = self.files.children(self.path(name, folder))
        return {int(child.partition("=")[2]) for child in children if "=" in child}

    def _fingerprint(self, definition: CatalogEntry) -> str:
        without_properties = dataclasses.replace(definition, properties={})
        return hashlib.sha256(
            (self.folder + without_properties.to_json()).encode()
        ).hexdigest()[:16]

    def _registered_fingerprint(self, name: str) -> str | None:
        identifier = self.qualified(name)
        if not self.spark.catalog.tableExists(identifier):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
        if FINGERPRINT_PROPERTY not in properties:
            raise FileExistsError(
                f"{identifier} was not made by this library, which will not replace it"
            )
        return properties[FINGERPRINT_PROPERTY]

    def _register(
        self, name: str, definition: CatalogEntry, current: CatalogEntry | None = None
    ) -> None:
        """Register ``definition`` in the Spark catalog. ``current`` is the registered definition, if known."""
        identifier = self.qualified(name)
        grain = definition.layout.grain
        if definition.view:
            query = definition.view.replace("{database}", self.database)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {identifier} {self._notes(definition)} AS {query}"
            )
        elif current and _can_alter_in_place(current, definition):
            self._repoint(identifier, name, current, definition)
        elif not grain:
            self._create_table(identifier, name, definition)
        else:
            # Build the table under a staging name so that readers never see it without its partitions.
            staging_table = f"{identifier}__draft"
            self._create_table(staging_table, name, definition)
            self._add_partitions(staging_table, name, definition)
            self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {identifier}")

    def _repoint(
        self,
        identifier: str,
        name: str,
        current: CatalogEntry,
        definition: CatalogEntry,
    ) -> None:
        """Update the location of the table or its rewritten partitions, keeping it available to readers."""
        if column := definition.layout.column:
            self._add_partitions(identifier, name, definition)
            for partition, folder in sorted(
                definition.rewritten.items() - current.rewritten.items()
            ):
                location = _quote_sql_string(
                    self.path(name, f"{folder}/{column}={partition}")
                )
                self.spark.sql(
                    f"ALTER TABLE {identifier} PARTITION ({column}={partition}) SET LOCATION {location}"
                )
        else:
            self.spark.sql(
                f"ALTER TABLE {identifier} SET LOCATION {_quote_sql_string(self.path(name, definition.folder))}"
            )
        self.spark.sql(f"ALTER TABLE {identifier} SET {self._properties(definition)}")
        self.spark.catalog.refreshTable(identifier)

    def _create_table(
        self, identifier: str, name: str, definition: CatalogEntry
    ) -> None:
        column = definition.layout.column
        partition_clause = f"PARTITIONED BY ({column} bigint)" if column else ""
        location = _quote_sql_string(
            definition.mounted or self.path(name, definition.folder)
        )
        # All tables are external, so dropping one does not delete its data files.
        self.spark.sql(f"DROP TABLE IF EXISTS {identifier}")
        self.spark.sql(
            f"CREATE TABLE {identifier} ({to_ddl(definition.columns)}) USING parquet {partition_clause} "
            f"LOCATION {location} {self._notes(definition)}"
        )

    def _add_partitions(
        self, identifier: str, name: str, definition: CatalogEntry
    ) -> None:
        folders = (
            dict.fromkeys(self.periods_in(name, definition.folder), definition.folder)
            | definition.rewritten
        )
        registered_specs = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        }
        clauses = []
        for partition, folder in sorted(folders.items()):
            partition_spec = f"{definition.layout.column}={partition}"
            if partition_spec not in registered_specs:
                location = self.path(name, f"{folder}/{partition_spec}")
                clauses.append(
                    f"PARTITION ({partition_spec}) LOCATION {_quote_sql_string(location)}"
                )
        if clauses:
            self.spark.sql(f"ALTER TABLE {identifier} ADD {' '.join(clauses)}")

    def _notes(self, definition: CatalogEntry) -> str:
        return f"COMMENT {_quote_sql_string(definition.description)} {self._properties(definition)}"

    def _properties(self, definition: CatalogEntry) -> str:
        return f"TBLPROPERTIES ('{FINGERPRINT_PROPERTY}' = '{self._fingerprint(definition)}')"


def _can_alter_in_place(current: CatalogEntry, desired: CatalogEntry) -> bool:
    """Return whether a stored table keeps its schema and either is unpartitioned or changes few partitions."""
    if not (current.folder and desired.folder) or to_ddl(current.columns) != to_ddl(
        desired.columns
    ):
        return False
    if (current.description, current.layout) != (desired.description, desired.layout):
        return False
    relocated = desired.rewritten.items() - current.rewritten.items()
    return not desired.layout.grain or (
        current.folder == desired.folder and len(relocated) <= MAX_REPOINTED_PARTITIONS
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
