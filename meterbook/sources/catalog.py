"""Registration of warehouse tables in the Spark catalog.

``<table>_batches`` is a Parquet table, partitioned by batch first, that also contains old and
unpublished batches. The published table is a view over its current partitions, so a single
``ALTER VIEW`` swaps the table atomically, and a query keeps the partitions it was planned with.
"""

from threading import RLock

from pyspark.sql import DataFrame

from meterbook import folders
from meterbook.schemas import Table, ddl
from meterbook.sources.batches import NULL_PARTITION, BatchStore, BatchPartition
from meterbook.sources.releases import Content


class Catalog:
    """Registers batch partitions and publishes them as views named ``<prefix><layer>.<table>``."""

    def __init__(self, batches: BatchStore, prefix: str) -> None:
        self._spark = batches.spark
        self._batches = batches
        self._prefix = prefix
        self._layers: set[str] = set()
        self._registered: dict[str, set[BatchPartition]] = {}
        self._shown: dict[str, Content] = {}
        self._locks: dict[str, RLock] = {}

    def name(self, table: Table) -> str:
        """Return the qualified name of a table's published view."""
        return f"{self._prefix}{table}"

    def create_layer(self, layer: str) -> None:
        """Create the database for a layer if it does not exist."""
        if layer not in self._layers:
            location = _quote_literal(f"{self._batches.root}/{layer}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._prefix}{layer} LOCATION {location}"
            )
            self._layers.add(layer)

    def attach(self, table: Table, path: str) -> None:
        """Create a table's view over external Parquet data."""
        self.create_layer(table.layer)
        self._spark.sql(
            f"CREATE VIEW {self.name(table)} AS SELECT * FROM parquet.`{path.replace('`', '``')}`"
        )

    def register(self, content: Content) -> None:
        """Add partitions to the backing table without publishing them to readers."""
        table = content.table
        with self._lock_of(table):
            if str(table) not in self._registered:
                self._create(table)
            registered = self._registered.setdefault(str(table), set())
            if new_parts := [part for part in content.parts if part not in registered]:
                clauses = " ".join(self._clause(table, part) for part in new_parts)
                self._spark.sql(
                    f"ALTER TABLE {self._all_of(table)} ADD IF NOT EXISTS {clauses}"
                )
                registered.update(new_parts)

    def rows(self, content: Content) -> DataFrame:
        """Read the given partitions, whether or not they are published."""
        self.register(content)
        return self._spark.sql(self._query(content))

    def switch(self, content: Content) -> None:
        """Point the published view at the given partitions."""
        view_name = self.name(content.table)
        with self._lock_of(content.table):
            if self._shown.get(view_name) == content:
                return
            self.register(content)
            exists = view_name in self._shown or self._spark.catalog.tableExists(
                view_name
            )
            command = "ALTER" if exists else "CREATE"
            self._spark.sql(f"{command} VIEW {view_name} AS {self._query(content)}")
            self._shown[view_name] = content

    def _lock_of(self, table: Table) -> RLock:
        return self._locks.setdefault(str(table), RLock())

    def _all_of(self, table: Table) -> str:
        return f"{self.name(table)}_batches"

    def _create(self, table: Table) -> None:
        backing_table = self._all_of(table)
        location = self._batches.location(table)
        self.create_layer(table.layer)
        if self._spark.catalog.tableExists(backing_table):
            table_info = self._spark.sql(
                f"DESCRIBE TABLE EXTENDED {backing_table}"
            ).collect()
            existing_paths = [
                row.data_type for row in table_info if row.col_name == "Location"
            ]
            if [folders.qualify_path(self._spark, path) for path in existing_paths] == [
                location
            ]:
                return
        elif not self._spark.catalog.tableExists(self.name(table)):
            folders.make_directory(self._spark, location)
            partition_columns = ", ".join(["batch", *table.partition_by])
            self._spark.sql(
                f"CREATE TABLE {backing_table} ({ddl(table.columns)}, batch string) USING parquet "
                f"PARTITIONED BY ({partition_columns}) LOCATION {_quote_literal(location)}"
            )
            return
        root = self._batches.root
        raise ValueError(
            f"{self.name(table)} is not managed in {root}; choose another prefix"
        )

    def _clause(self, table: Table, part: BatchPartition) -> str:
        values = zip(
            ["batch", *table.partition_by], [part.batch, *part.partition], strict=True
        )
        spec = ", ".join(
            f"{name} = {'NULL' if v is None else _quote_literal(v)}"
            for name, v in values
        )
        return f"PARTITION ({spec}) LOCATION {_quote_literal(self._batches.location(table, part))}"

    def _query(self, content: Content) -> str:
        """Build a SELECT that filters only on partition columns, so other partitions are pruned."""
        table, parts, aliases = content
        column_aliases = zip(table.columns, aliases or table.columns, strict=True)
        select_list = ", ".join(
            f"`{column}` AS `{alias}`" for column, alias in column_aliases
        )
        partition_exprs = [
            f"ifnull(string({name}), '{NULL_PARTITION}')" for name in table.partition_by
        ]
        partition_keys = [
            "/".join(
                [
                    part.batch,
                    *(NULL_PARTITION if v is None else v for v in part.partition),
                ]
            )
            for part in parts
        ]
        # The first condition can be pushed down to the metastore.
        predicate = (
            f"batch IN ({', '.join(sorted({_quote_literal(part.batch) for part in parts}))}) AND "
            f"concat_ws('/', {', '.join(['batch', *partition_exprs])}) IN ({', '.join(map(_quote_literal, partition_keys))})"
        )
        return f"SELECT {select_list} FROM {self._all_of(table)} WHERE {predicate if parts else 'false'}"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
