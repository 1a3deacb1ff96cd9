"""The output folder shared by a deployment's jobs."""

from pyspark.sql import SparkSession

from dwellwatch.sources.files import Files, Manifest
from dwellwatch.sources.scratch import new_scratch_folder
from dwellwatch.sources.table import Table, TableSpec
from dwellwatch.sources.versions import VersionedDataset, VersionSpec

# Subfolder for streaming checkpoints.
STREAMS = "streams"


class Warehouse:
    """The tables, models and streaming checkpoints under `root`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_folder(spark)
        self._tables: dict[str, Table] = {}
        self._versions: dict[str, VersionedDataset] = {}

    def table(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables:
            self._tables.setdefault(spec.name, Table(self.spark, self.root, spec))
        return self._tables[spec.name]

    def versions(self, spec: VersionSpec) -> VersionedDataset:
        if spec.name not in self._versions:
            self._versions.setdefault(
                spec.name, VersionedDataset(self.spark, self.root, spec)
            )
        return self._versions[spec.name]

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders of all tables and models. Call only while no job is writing."""
        files = Files(self.spark, self.root)
        unused = []
        pending = [self.root]
        while pending:
            manifest = Manifest(files, folder := pending.pop())
            if manifest.read()[0]:
                unused += manifest.unused_folders()
            elif folder != f"{self.root}/{STREAMS}":
                pending += filter(
                    files.is_folder,
                    (f"{folder}/{name}" for name in files.names_in(folder)),
                )
        return sorted(unused)
