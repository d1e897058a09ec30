"""Data marts, exposed to consumers through views with a stable name and a fixed schema."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from airstrata.schemas import require_schema
from airstrata.storage import files
from airstrata.storage.lakehouse import Lakehouse, sql_text
from airstrata.storage.tables import PartitionScope, Table, TableSpec
from airstrata.storage.versions import Version


class Mart(Table):
    """A table exposed through the view ``<namespace>.<name>``.

    Published directories are registered as partitions of a catalog table, and the view selects
    those of one version. The view is updated atomically, so readers never see a partial write.
    Opening the mart repairs a view left one version behind by an interrupted job.
    """

    def __init__(self, lake: Lakehouse, spec: TableSpec) -> None:
        super().__init__(lake, spec)
        self.view = f"{lake.namespace}.{spec.name}"
        self._published = f"{self.view}_folders"
        files.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._published} ({spec.schema.toDDL()}) USING parquet"
            f" PARTITIONED BY (folder STRING) LOCATION {sql_text(self.path)}"
        )
        self._point_view()

    def visible(self) -> DataFrame:
        """Read the mart through its consumer-facing view."""
        return self.spark.table(self.view)

    def remove_own_unused(self, min_version: int | None = None) -> tuple[int, int]:
        """Drop catalog partitions that the view no longer references, then run the table cleanup.

        The catalog table is external, so dropping a partition does not delete its files.
        """
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._published}").collect()
        registered_folders = {
            unquote(row.partition.removeprefix("folder=")) for row in partition_rows
        }
        if stale := registered_folders.difference(self._point_view()):
            partition_specs = ", ".join(
                f"PARTITION (folder = {sql_text(folder)})" for folder in stale
            )
            self.spark.sql(
                f"ALTER TABLE {self._published} DROP IF EXISTS {partition_specs}"
            )
        return super().remove_own_unused(min_version)

    def _commit(
        self,
        read_version: Version,
        added: list[str],
        removed: list[str],
        metadata: dict,
        is_merge: bool = False,
    ) -> bool:
        committed = super()._commit(read_version, added, removed, metadata, is_merge)
        self._point_view()
        return committed

    def _write(
        self, df: DataFrame, scope: PartitionScope = None, rebalance: bool = False
    ) -> list[str]:
        # Table ignores extra columns, but in a mart they mean the declared schema is out of date.
        require_schema(df.schema, self.spec.schema, self.view)
        return super()._write(df, scope, rebalance)

    def _point_view(self) -> list[str]:
        """Update the view to the current version and return that version's directories."""
        if folders := self.version().folders:
            partition_specs = " ".join(
                f"PARTITION (folder = '{folder}') LOCATION {sql_text(f'{self.path}/{folder}')}"
                for folder in folders
            )
            self.spark.sql(
                f"ALTER TABLE {self._published} ADD IF NOT EXISTS {partition_specs}"
            )

        def build_from_clause(folder_names: list[str]) -> str:
            predicate = (
                f"folder IN ({', '.join(map(sql_text, folder_names))})"
                if folder_names
                else "false"
            )
            return f"FROM {self._published} WHERE {predicate}"

        select_list = ", ".join(f"`{name}`" for name in self.spec.schema.names)
        compacted, merge_on_read = self.spec.split(folders)
        query = f"SELECT {select_list} {build_from_clause(compacted)}"
        if merge_on_read:
            ranked_query = f"SELECT *, {self.spec.rank_sql()} AS _rank {build_from_clause(merge_on_read)}"
            query += (
                f" UNION ALL SELECT {select_list} FROM ({ranked_query}) WHERE _rank = 1"
            )
        ddl_command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.view)
            else "CREATE OR REPLACE"
        )
        self.spark.sql(f"{ddl_command} VIEW {self.view} AS {query}")
        return folders
