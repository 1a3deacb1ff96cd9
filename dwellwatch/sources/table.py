"""Partitioned Parquet tables with atomic, crash-safe upserts and deletes."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellwatch.functions.clock import MINUTE, to_utc_date, from_micros, micros
from dwellwatch.functions.sql import aggregate, over, union_all
from dwellwatch.session import get_parallelism, estimate_num_tasks
from dwellwatch.sources.files import Files, Manifest, ConcurrentModificationError
from dwellwatch.sources.scratch import broadcast_if_small, checkpoint

# Spark's folder name for rows whose partition value is null. It sorts after every date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Appends and merge-on-read updates add folders to a partition. At this limit, the next write compacts them.
MAX_FOLDERS = 32
_MAX_RETRIES = 4
# Maximum number of owners (see `TableSpec`) per partition for which an owner filter is pushed down to the scan.
_FEW_OWNERS = 256
# Each time-filtered date partition needs a separate scan, so only this many of the latest are filtered.
_FEW_TAILS = 3
# An owner's Parquet pages span every file, so filter on it separately only if it starts this much before the rest.
_STRAGGLING = 10 * MINUTE
_ADDED, _RETRACTED = "write", "retracted"
# Sentinel partition value for the folder that stages rows superseded by a merge.
_OUTDATED = "__OUTDATED__"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and key.

    `partition` is the last of the `columns` and is derived from the others by the `partition_by` expression.
    For upserts, rows with the same `key` must share a partition. The row with the highest `version` is kept,
    with ties going to the existing row; without a version column, the new row is always kept. Files are sorted
    by the owner column: the first key column, or the first table column if there is no key. Date-partitioned
    tables may set `time` to the underlying timestamp column, so lookups can skip files with only earlier rows.
    """

    name: str
    columns: str
    partition: str
    partition_by: str
    key: tuple[str, ...] = ()
    version: str | None = None
    time: str | None = None


@dataclass(frozen=True)
class Merge:
    """A planned upsert: new rows ranked against existing rows in the affected `partitions` at `revision`.

    `rows` has four flags: `is_new` (an incoming row), `wins` (ranked first for its key),
    `beats_another` (outranks another row with the same key) and `is_outdated` (superseded by a
    higher version; set on only one copy of each such row).
    """

    revision: int
    partitions: list[str]
    rows: DataFrame


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _retry_on_conflict(
    change: Callable[["Table", DataFrame], None],
) -> Callable[["Table", DataFrame], None]:
    """Retry a write after a commit conflict, so that concurrent jobs can share a table."""

    @wraps(change)
    def wrapper(table: "Table", df: DataFrame) -> None:
        for _ in range(_MAX_RETRIES):
            with suppress(ConcurrentModificationError):
                return change(table, df)
        return change(table, df)

    return wrapper


class Table:
    """A table with atomic commits and optimistic concurrency control.

    A write creates new folders and then commits them to the manifest. It either overwrites whole
    partitions (copy-on-write) or adds rows and position deletes (merge-on-read), whose cost is
    proportional to the rows changed. Replaced folders remain readable until the next commit and
    are then deleted if this process wrote them.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._spark = spark
        self._schema = StructType.fromDDL(spec.columns)
        self._owner = (spec.key or self._schema.names)[0]
        self._files = Files(spark, root)
        self._manifest = Manifest(self._files, self.path)
        self._replaced: list[str] = []

    def revision(self) -> int:
        """Return the current revision, which is the number of commits so far."""
        return self._manifest.read()[0]

    def folders(self) -> list[str]:
        """Return the active partition folders, relative to `path`."""
        return self._manifest.read()[1]

    def partitions(self) -> list[str]:
        """Return the sorted values of the partitions that contain data."""
        return sorted({_parse_partition_value(folder) for folder in self.folders()})

    def dates_from(self, start_time: datetime) -> list[str]:
        """Return the date partitions on or after the date of `start_time`, plus the null partition."""
        return [day for day in self.partitions() if day >= str(to_utc_date(start_time))]

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that rows in `df` belong to."""
        existing = self.partitions()
        if not existing:
            return []
        partitions_df = df.selectExpr(self._partition_name)
        return sorted(
            {value for (value,) in partitions_df.distinct().collect()}.intersection(
                existing
            )
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        return self.located(
            self.partitions() if partitions is None else partitions
        ).drop("place")

    def located(self, partitions: Iterable[str]) -> DataFrame:
        """Read the current rows of the given partitions, with the `place` column used for position deletes."""
        requested = set(partitions)
        folders = [
            folder
            for folder in self.folders()
            if _parse_partition_value(folder) in requested
        ]
        partition_ddl = f"{self.spec.partition} {self._schema[self.spec.partition].dataType.simpleString()}"
        position_ddl = (
            f"place STRUCT<{partition_ddl}, file_name STRING, row_index BIGINT>"
        )
        if not folders:
            return create_empty_df(
                self._spark, StructType.fromDDL(f"{position_ddl}, {self.spec.columns}")
            )

        def scan(kind: str, columns_ddl: str, values: set[str]) -> DataFrame:
            reader = self._spark.read.schema(f"{columns_ddl}, {kind} STRING").option(
                "basePath", self.path
            )
            selected = (
                folder
                for folder in folders
                if folder.startswith(kind) and _parse_partition_value(folder) in values
            )
            return reader.parquet(*(f"{self.path}/{folder}" for folder in selected))

        def scan_data_files(values: set[str]) -> DataFrame:
            position_expr = f"struct({self.spec.partition}, _metadata.file_name, _metadata.row_index) AS place"
            return scan(_ADDED, self.spec.columns, values).selectExpr(
                position_expr, *self._schema.names
            )

        # The anti join may require a shuffle, so apply it only to partitions with position deletes.
        with_deletes = {
            _parse_partition_value(folder)
            for folder in folders
            if folder.startswith(_RETRACTED)
        }
        without_deletes = set(map(_parse_partition_value, folders)) - with_deletes
        dfs = [scan_data_files(without_deletes)] if without_deletes else []
        if with_deletes:
            deletes_df = scan(
                _RETRACTED, f"{position_ddl}, {partition_ddl}", with_deletes
            )
            dfs.append(
                scan_data_files(with_deletes).join(deletes_df, "place", "left_anti")
            )
        return union_all(*dfs)

    def near(
        self, df: DataFrame, onward: bool = False, full_partitions: Iterable[str] = ()
    ) -> DataFrame:
        """Read a superset of the rows that share an owner and partition with a row in `df`, including `place`.

        With `onward`, each owner's later partitions are included. `full_partitions` are always read in full.
        Predicate pushdown lets a few homes with late data read only their own Parquet pages in old partitions.
        If the table has a `time` column, rows before an owner's earliest row in `df` may be skipped. With many
        owners, the few that start earliest are then filtered by owner, and the rest by their earliest timestamp.
        """
        existing = self.partitions()
        starts_by_partition = self._earliest_owners(df) if existing else {}
        full_scans = set(full_partitions)
        owner_scans = set()
        pushdown_owners = set()
        owners = set()
        time_scans = []
        for partition in sorted({*existing, *starts_by_partition}):
            prior_owners = owners if onward else set()
            start_by_owner = starts_by_partition.get(partition, {})
            owners = prior_owners | set(start_by_owner)
            if not owners or partition in full_scans or partition not in existing:
                continue
            if len(owners) <= _FEW_OWNERS:
                owner_scans.add(partition)
                pushdown_owners |= owners
            elif (
                len(prior_owners) <= _FEW_OWNERS and None not in start_by_owner.values()
            ):
                time_scans.append((partition, self._tail(start_by_owner, prior_owners)))
            else:
                full_scans.add(partition)
        full_scans.update(partition for partition, _ in time_scans[:-_FEW_TAILS])
        return union_all(
            self.located(full_scans),
            self.located(owner_scans).where(self._owned_by(pushdown_owners)),
            *(
                self.located([partition]).where(predicate)
                for partition, predicate in time_scans[-_FEW_TAILS:]
            ),
        )

    def in_stored_partitions(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows in existing partitions. Only these can match an existing key."""
        return df.where(F.expr(self._partition_name).isin(self.partitions()))

    def with_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in `df`, including `place`. `df` must be checkpointed."""
        if not self.folders():
            return self.located([])
        keys_df = broadcast_if_small(
            self.in_stored_partitions(df).select(*self.spec.key)
        ).alias("new")
        return self.near(df).alias("stored").join(keys_df, self._same_key, "left_semi")

    def newest(self, time_col: str) -> datetime | None:
        """Return the maximum of `time_col`, the timestamp column whose date partitions the table."""
        last_partition = self.partitions()[-1:]
        if not last_partition:
            return None
        return from_micros(
            self.read(last_partition)
            .selectExpr(f"max(unix_micros({time_col}))")
            .first()[0]
        )

    def in_ranges(
        self, df: DataFrame, columns: Sequence[str], n_rows: int | None = None
    ) -> DataFrame:
        """Range-partition `df` by the partition column and `columns`, sizing each range to sort in memory.

        Triggers a count unless `n_rows` is provided.
        """
        n_tasks = estimate_num_tasks(
            self._spark, df.count() if n_rows is None else n_rows
        )
        # Omitting the partition count lets AQE coalesce the shuffle partitions of a small write.
        num_partitions_arg = [n_tasks] if n_tasks > get_parallelism(self._spark) else []
        return df.repartitionByRange(*num_partitions_arg, self.spec.partition, *columns)

    def compare(self, df: DataFrame, max_rows: int | None = None) -> Merge:
        """Plan a bulk upsert that rewrites the affected partitions, without applying it.

        A single range shuffle both co-locates equal keys and sets the file layout: evenly sized,
        sorted by key, and few per partition regardless of skew across partitions or homes. Triggers
        a count of `df` unless `max_rows` provides an upper bound.
        """
        revision = self.revision()
        partitions = self.touched_by(df)
        existing_df = self.read(partitions)
        combined_df = self._together(existing_df, df)
        n_rows = None if max_rows is None else existing_df.count() + max_rows
        return Merge(
            revision,
            partitions,
            self._ranked(self.in_ranges(combined_df, self.spec.key, n_rows)),
        )

    def apply(self, merge: Merge) -> None:
        """Commit a merge, keeping the top-ranked row for each key."""
        self._commit(
            merge.revision,
            set(merge.partitions),
            merge.rows.where("wins").selectExpr(*self._schema.names),
        )

    def apply_after(
        self, on_outdated: Callable[[DataFrame], None], merge: Merge
    ) -> None:
        """Like `apply`, but pass the outdated rows, minus the partition column, to `on_outdated` before committing.

        Those rows are staged by the same write as the retained rows, so the merge is neither persisted nor recomputed.
        """
        partition_col = self.spec.partition
        data_schema = self._schema[:-1]
        partition_expr = (
            f"IF(wins, string({partition_col}), '{_OUTDATED}') AS {partition_col}"
        )
        df = merge.rows.where("wins OR is_outdated").selectExpr(
            *data_schema.names, partition_expr
        )
        base_folders = self.folders()
        written = self._write(
            _ADDED, df.sortWithinPartitions(partition_col, *self.spec.key)
        )
        outdated_paths = [
            f"{self.path}/{folder}"
            for folder in written
            if _parse_partition_value(folder) == _OUTDATED
        ]
        on_outdated(
            self._spark.read.schema(data_schema).parquet(*outdated_paths)
            if outdated_paths
            else create_empty_df(self._spark, data_schema)
        )
        for folder in outdated_paths:
            self._files.discard(folder)
        data_folders = [
            folder for folder in written if _parse_partition_value(folder) != _OUTDATED
        ]
        self._list(merge.revision, set(merge.partitions), base_folders, data_folders)

    @_retry_on_conflict
    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` using merge-on-read, keeping one row per key. This is idempotent."""
        revision = self.revision()
        if not self.folders():
            self.replace(
                [],
                self._ranked(self._together(self.read([]), df)).where("wins"),
                revision,
            )
            return
        df = checkpoint(df)
        changes_df = checkpoint(
            self._ranked(self._together(self.with_keys_of(df), df)).where(
                "is_new = wins"
            )
        )
        self.correct(
            changes_df.where("NOT is_new"), changes_df.where("is_new"), revision
        )

    @_retry_on_conflict
    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows of `df` whose key does not exist yet. Existing rows are never updated."""
        revision = self.revision()
        existing_df = self.near(df)
        self.replace(
            [],
            df.alias("new").join(
                existing_df.alias("stored"), self._same_key, "left_anti"
            ),
            revision,
        )

    @_retry_on_conflict
    def append(self, df: DataFrame) -> None:
        """Append `df` without checking for duplicate keys."""
        self.replace([], df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(self.partitions(), df)

    @_retry_on_conflict
    def retract(self, keys_df: DataFrame) -> None:
        """Write position deletes for the rows that match a row of `keys_df` on all of its columns."""
        revision = self.revision()
        keys_df = checkpoint(keys_df)
        if self.folders():
            matched_df = checkpoint(
                self.near(keys_df).join(
                    broadcast_if_small(keys_df), keys_df.columns, "left_semi"
                )
            )
            self.correct(matched_df, self.read([]), revision)

    @_retry_on_conflict
    def delete(self, keys_df: DataFrame) -> None:
        """Like `retract`, but rewrite the affected partitions so that no active file contains the deleted rows.

        Matching and file layout share a single shuffle, regardless of the size of `keys_df`.
        """
        revision, keys_df = self.revision(), checkpoint(keys_df)
        if partitions := self.touched_by(keys_df):
            partition_expr = f"{self.spec.partition_by} AS {self.spec.partition}"
            tombstones_df = keys_df.where(
                " AND ".join(f"{name} IS NOT NULL" for name in keys_df.columns)
            )
            key_cols = tombstones_df.drop(self.spec.partition).columns
            combined_df = union_all(
                self.read(partitions),
                tombstones_df.selectExpr(*key_cols, partition_expr, "true AS is_match"),
            )
            is_kept = f"max(is_match) {over([self.spec.partition, *key_cols])} IS NULL AS is_kept"
            remaining_df = (
                self.in_ranges(combined_df, key_cols)
                .selectExpr("*", is_kept)
                .where("is_kept")
            )
            self._change(revision, set(partitions), remaining_df, laid_out=True)

    def replace(
        self, partitions: Iterable[str], df: DataFrame, revision: int | None = None
    ) -> None:
        """Atomically truncate the given partitions and append the rows of `df` to their respective partitions.

        If `df` derives from this table, pass the `revision` captured before it was read.
        """
        self._change(
            self.revision() if revision is None else revision, set(partitions), df
        )

    def correct(
        self,
        deletes_df: DataFrame,
        df: DataFrame,
        revision: int,
        laid_out: bool = False,
    ) -> None:
        """Atomically delete the rows at the `place` positions in `deletes_df`, as read at `revision`, and append `df`.

        Set `laid_out` if `df` was already range-partitioned by `in_ranges`, to avoid another shuffle.
        """
        self._change(
            revision,
            set(),
            df,
            None if deletes_df.isEmpty() else deletes_df.select("place"),
            laid_out,
        )

    def discard_replaced(self) -> None:
        """Delete the folders replaced by the last commit immediately, without waiting for readers."""
        while self._replaced:
            self._files.discard(f"{self.path}/{self._replaced.pop()}")

    def unused_folders(self) -> list[str]:
        """Return the orphan folders left by earlier runs, for a retention job to clean up."""
        return self._manifest.unused_folders()

    @property
    def _partition_name(self) -> str:
        return f"coalesce(string({self.spec.partition_by}), '{NULL_PARTITION}')"

    @property
    def _same_key(self) -> Column:
        return F.expr(
            " AND ".join(f"new.{name} <=> stored.{name}" for name in self.spec.key)
        )

    def _earliest_owners(self, df: DataFrame) -> dict[str, dict[object, int | None]]:
        """Return up to `_FEW_OWNERS + 1` earliest owners per partition, with their first timestamp in microseconds."""
        time_expr = (
            f"unix_micros({self.spec.time})" if self.spec.time else "bigint(NULL)"
        )
        starts_df = aggregate(
            df,
            [f"{self._partition_name} AS name", f"{self._owner} AS owner"],
            f"min({time_expr}) AS since",
        )
        ranked_df = starts_df.selectExpr(
            "*", f"row_number() {over(['name'], ['since', 'owner'])} AS number"
        )
        starts_by_partition = defaultdict(dict)
        for partition, owner, start, _ in ranked_df.where(
            f"number <= {_FEW_OWNERS + 1}"
        ).collect():
            starts_by_partition[partition][owner] = start
        return starts_by_partition

    def _tail(self, start_by_owner: dict[object, int], extra_owners: set) -> Column:
        """Build a filter for rows from the time most owners start, plus all rows of earlier and `extra_owners`."""
        cutoff = max(start_by_owner.values()) - micros(_STRAGGLING)
        start = min(ts for ts in start_by_owner.values() if ts >= cutoff)
        early_owners = {owner for owner, ts in start_by_owner.items() if ts < start}
        return F.expr(
            f"{self.spec.time} >= timestamp_micros({start}L)"
        ) | self._owned_by(early_owners | extra_owners)

    def _owned_by(self, owners: set) -> Column:
        return F.col(self._owner).isin(*owners - {None}) | F.col(self._owner).isNull()

    def _together(self, existing_df: DataFrame, df: DataFrame) -> DataFrame:
        new_df = self._conformed(df).selectExpr("*", "true AS is_new")
        return union_all(existing_df.selectExpr("*", "false AS is_new"), new_df)

    def _ranked(self, combined_df: DataFrame) -> DataFrame:
        version_col = self.spec.version
        order_by = [f"{version_col} DESC", "is_new"] if version_col else ["is_new DESC"]
        window = over([self.spec.partition, *self.spec.key], order_by)
        return combined_df.selectExpr(
            "*",
            f"lag(is_new) {window} IS NULL AS wins",
            f"lead(is_new) {window} IS NOT NULL AS beats_another",
            (
                f"lag({version_col}) {window} > {version_col} AS is_outdated"
                if version_col
                else "false AS is_outdated"
            ),
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        derived_cols = {self.spec.partition: self.spec.partition_by}
        return df.selectExpr(
            *(
                f"CAST({derived_cols.get(field.name, field.name)} AS {field.dataType.simpleString()})"
                f" AS {field.name}"
                for field in self._schema
            )
        )

    def _change(
        self,
        revision: int,
        to_overwrite: set[str],
        df: DataFrame,
        deletes_df: DataFrame | None = None,
        laid_out: bool = False,
    ) -> None:
        partition_col = self.spec.partition
        folder_counts = Counter(map(_parse_partition_value, self.folders()))
        to_compact = {
            value for value, count in folder_counts.items() if count >= MAX_FOLDERS
        } - to_overwrite
        df = df.select(*self._schema.names) if laid_out else self._conformed(df)
        if to_compact:
            compacted_df = self.located(to_compact)
            compacted_df = (
                compacted_df
                if deletes_df is None
                else compacted_df.join(deletes_df, "place", "left_anti")
            )
            df = df.unionByName(compacted_df.drop("place"))
        if deletes_df is not None:
            deletes_df = deletes_df.selectExpr("place", f"place.{partition_col}").hint(
                "rebalance", partition_col
            )
        if to_compact or not laid_out:
            df = df.hint("rebalance", partition_col)
        self._commit(
            revision,
            to_overwrite | to_compact,
            df.sortWithinPartitions(partition_col, self._owner),
            deletes_df,
        )

    def _commit(
        self,
        revision: int,
        to_overwrite: set[str],
        df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> None:
        base_folders = self.folders()
        data_folders = self._write(_ADDED, df)
        self._list(
            revision,
            to_overwrite,
            base_folders,
            data_folders,
            self._write(_RETRACTED, deletes_df) if deletes_df is not None else [],
        )

    def _list(
        self,
        revision: int,
        to_overwrite: set[str],
        base_folders: list[str],
        data_folders: list[str],
        delete_folders: Sequence[str] = (),
    ) -> None:
        candidates = [*base_folders, *delete_folders]
        entries = [
            folder
            for folder in candidates
            if _parse_partition_value(folder) not in to_overwrite
        ] + data_folders
        if entries != base_folders or revision != self.revision():
            self._manifest.write_after(revision, entries)
            self.discard_replaced()
            self._replaced = [
                folder
                for folder in candidates
                if _parse_partition_value(folder) in to_overwrite
            ]

    def _write(self, kind: str, df: DataFrame) -> list[str]:
        output_path = self._files.new_folder(f"{self.path}/{kind}=")
        df.write.partitionBy(self.spec.partition).parquet(output_path)
        written = [
            f"{output_path.rpartition('/')[2]}/{name}"
            for name in self._files.names_in(output_path)
        ]
        if not written:
            self._files.discard(output_path)
        return written


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
