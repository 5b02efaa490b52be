"""Storage for job outputs: layered tables, CSV exports, models and reports under one root directory."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paysieve.runtime import run_concurrently, get_shared_folder
from paysieve.sources.files import HadoopFileSystem
from paysieve.sources.tables import CSV, CommitFolder, PendingCommit, KeyedTable, Table

LAYERS = ("staging", "curated", "marts")
DEFAULT_VERSION = "v1"

log = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables named `layer.table` and stored in `<root>/<layer>/<table>`.

    If `root` is omitted, a new warehouse is created in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/paysieve_{uuid4().hex[:12]}"
        )
        log.info("warehouse at %s", self.root)

    def create_layers(self) -> None:
        fs = HadoopFileSystem(self.spark, self.root)
        for layer in LAYERS:
            fs.make_folder(self.path(layer))

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def keyed_table(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.table(name), key_columns)

    def export(self, name: str) -> Table:
        """Return a CSV export table with a header, versioned by tag: `put("v2", rows)`, `read("v2")`."""
        return Table(self.spark, self.path(f"exports.{name}"), CSV)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files."""
        return self.table(name).replace(df)

    def publish_all(
        self,
        layer: str,
        builders: Mapping[str, Callable[[], DataFrame]],
        validate: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Build and stage overwrites of a layer's tables concurrently, then commit them unless `validate` raises."""

        def stage_table(name: str) -> PendingCommit:
            return self.table(f"{layer}.{name}").draft(builders[name]())

        staged_writes = run_concurrently(
            self.spark, {name: partial(stage_table, name) for name in builders}
        )
        if validate:
            validate({name: write.rows for name, write in staged_writes.items()})
        return run_concurrently(
            self.spark, {name: write.commit for name, write in staged_writes.items()}
        )

    def catalog_name(self, name: str) -> str:
        """Return the Spark catalog name. The database is named `<warehouse>_<layer>`, e.g. `fraud_marts`."""
        return (
            re.sub(r"\W", "_", self.root.rsplit("/", 1)[-1], flags=re.ASCII)
            + f"_{name}"
        )

    def _create_database(self, name: str) -> None:
        layer = name.split(".")[0]
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?"
        self.spark.sql(statement, [self.catalog_name(layer), self.path(layer)])

    def register(self, name: str, tag: str | None = None) -> str:
        """Register a table's current snapshot, or the commit with `tag`, in the Spark catalog and return its name.

        The table is external, so dropping the previous entry deletes no files.
        """
        qualified_name = self.catalog_name(name)
        table = self.table(name)
        [commit] = [table.tagged(tag)] if tag else table.live()
        self._create_database(name)
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [qualified_name])
        self.spark.catalog.createTable(
            qualified_name, commit.path, "parquet", table.schema(commit)
        )
        return qualified_name

    def register_view(self, name: str, query: str) -> str:
        """Create or replace a permanent view over registered tables and return its catalog name."""
        self._create_database(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")
        return self.catalog_name(name)

    def report(self, name: str, /, **metrics: object) -> None:
        """Log a job's summary metrics and save them as JSON in the `reports` directory."""
        log.info("%s: %s", name, metrics)
        folder = CommitFolder(self.spark, self.path(f"reports.{name}"))
        folder.finish(folder.begin("all", whole=True), metrics)

    def reported(self, name: str) -> dict | None:
        """Return the latest metrics reported under `name`, if any."""
        folder = CommitFolder(self.spark, self.path(f"reports.{name}"))
        latest_commit = folder.newest()
        return folder.details(latest_commit) if latest_commit else None
