"""Versioned datasets for models and exports."""

import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellwatch.functions.clock import from_micros, instant, micros
from dwellwatch.functions.sql import aggregate, union_all
from dwellwatch.sources.files import (
    Files,
    Manifest,
    ConcurrentModificationError,
    get_referenced_folders,
    warn_orphan_files,
)
from dwellwatch.sources.table import create_empty_df

# Once a version has this many replacements, the next one compacts them. The base is never rewritten.
MAX_REPLACEMENTS = 16


class VersionError(ValueError):
    """The requested version is missing, has expired, or was built with different arguments."""


@dataclass(frozen=True)
class VersionSpec:
    """The schema and file format of a versioned dataset, and the number of versions to retain."""

    name: str
    columns: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    keep: int = 2


class VersionedDataset:
    """The retained versions of a dataset. Version 1 is the latest, version 2 the previous one.

    A version becomes visible only after all its files are written. An expired version is removed from the
    manifest. Its files are deleted if this process wrote them; otherwise a warning reports them as orphans.

    A version consists of a base snapshot and optional replacements, each holding all rows for a set of owner
    keys. The owner key is the first column, and the latest replacement that lists a key takes precedence.
    """

    def __init__(self, spark: SparkSession, root: str, spec: VersionSpec):
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._spark = spark
        self._schema = StructType.fromDDL(spec.columns)
        self._owner = self._schema.names[0]
        self._files = Files(spark, root)
        self._manifest = Manifest(self._files, self.path)
        self._listing = threading.Lock()

    def times(self) -> list[datetime]:
        """Return the `as_of` timestamps of the retained versions, latest first."""
        return [_parse_as_of(entry) for entry in self._manifest.read()[1]]

    def latest(self, until: datetime, count: int = 1) -> list[datetime]:
        """Return the timestamps of the latest `count` versions at or before `until`, latest first.

        Returns fewer only if fewer had been published by then. Raises `VersionError` if later versions
        may have evicted the requested ones.
        """
        retained_times = self.times()
        matching_times = [
            time for time in retained_times if micros(time) <= micros(until)
        ][:count]
        if len(matching_times) < count and len(retained_times) >= self.spec.keep:
            raise VersionError(
                f"{self.path} no longer keeps what was current at {until}; use another warehouse"
            )
        return matching_times

    def has(self, as_of: datetime) -> bool:
        return micros(as_of) in map(micros, self.times())

    def has_expired(self, as_of: datetime) -> bool:
        """Return whether versions later than `as_of` already fill the retention limit."""
        return (
            sum(micros(time) > micros(as_of) for time in self.times()) >= self.spec.keep
        )

    def arguments(self, as_of: datetime) -> Mapping[str, object] | None:
        """Return the arguments used to build the version for `as_of`."""
        return self._entry(as_of).get("arguments")

    def publish(
        self,
        df: DataFrame,
        as_of: datetime,
        arguments: Mapping[str, object] | None = None,
    ) -> None:
        """Write `df` as the version for `as_of`, replacing any version with the same timestamp."""
        as_of = from_micros(micros(as_of))
        if self.has_expired(as_of):
            raise VersionError(
                f"{self.path} keeps only later versions than that of {as_of}; use another warehouse"
            )
        folder = self._new_folder(as_of)
        self._write(df, folder)
        self._list(
            {"as_of": as_of.isoformat(), "folder": folder, "arguments": arguments}
        )

    def replace_owners(
        self, df: DataFrame, keys_df: DataFrame, as_of: datetime
    ) -> None:
        """Replace all rows for the keys in `keys_df` with `df` in version `as_of`, without rewriting the base."""
        entry = self._entry(as_of)
        keys_df = keys_df.select(self._owner)
        replacements = get_referenced_folders(entry)[1:]
        if len(replacements) >= MAX_REPLACEMENTS:
            previous_df, previous_keys_df = self._replaced(replacements, {})
            df = union_all(df, previous_df.join(keys_df, self._owner, "left_anti"))
            keys_df = keys_df.union(previous_keys_df)
            replacements = []
        folder = self._new_folder(_parse_as_of(entry))
        self._write(df.hint("rebalance"), f"{folder}/rows")
        keys_df.distinct().write.parquet(f"{self.path}/{folder}/owners")
        self._list(entry | {"replacements": [*replacements, folder]}, succeeds=entry)

    def load(self, version: int = 1, **options: str) -> DataFrame:
        """Load a version with its `as_of` column, or an empty DataFrame if it does not exist."""
        entries_by_version = dict(enumerate(self._manifest.read()[1], start=1))
        return self._read(entries_by_version.get(version), options)

    def load_as_of(self, as_of: datetime) -> DataFrame:
        """Load the version published for exactly `as_of`, never falling back to another."""
        return self._read(self._entry(as_of), {})

    def load_all(self, times: Sequence[datetime]) -> DataFrame:
        """Union the versions for `times`, distinguished by `as_of`. The result is empty if `times` is empty."""
        return (
            union_all(*map(self.load_as_of, times)) if times else self._read(None, {})
        )

    def unused_folders(self) -> list[str]:
        """List expired or incomplete version folders left by earlier runs, for a retention job to delete."""
        return self._manifest.unused_folders()

    def _entry(self, as_of: datetime) -> dict:
        for entry in self._manifest.read()[1]:
            if micros(_parse_as_of(entry)) == micros(as_of):
                return entry
        raise VersionError(f"{self.path} has no version for {as_of}")

    def _read(self, entry: dict | None, options: Mapping[str, str]) -> DataFrame:
        if entry is None:
            return create_empty_df(self._spark, self._schema).selectExpr(
                "*", "timestamp(NULL) AS as_of"
            )
        base, *replacements = get_referenced_folders(entry)
        df = self._scan(base, options)
        if replacements:
            replacement_df, keys_df = self._replaced(replacements, options)
            df = df.join(keys_df, self._owner, "left_anti").unionByName(replacement_df)
        return df.selectExpr("*", f"{instant(_parse_as_of(entry))} AS as_of")

    def _scan(self, folder: str, options: Mapping[str, str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).options(
            **{**self.spec.options, **options}
        )
        return reader.format(self.spec.file_format).load(f"{self.path}/{folder}")

    def _replaced(
        self, replacements: Sequence[str], options: Mapping[str, str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows from each key's latest replacement, and all keys that the replacements cover."""
        data_dfs = []
        key_dfs = []
        reader = self._spark.read.schema(self._schema[:1])
        for layer, folder in enumerate(replacements):
            data_dfs.append(
                self._scan(f"{folder}/rows", options).selectExpr(
                    "*", f"{layer} AS layer"
                )
            )
            key_dfs.append(
                reader.parquet(f"{self.path}/{folder}/owners").selectExpr(
                    "*", f"{layer} AS layer"
                )
            )
        latest_layers_df = aggregate(
            union_all(*key_dfs), [self._owner], "max(layer) AS layer"
        )
        current_df = union_all(*data_dfs).join(
            latest_layers_df, [self._owner, "layer"], "left_semi"
        )
        return current_df.drop("layer"), union_all(*key_dfs).drop("layer")

    def _new_folder(self, as_of: datetime) -> str:
        return self._files.new_folder(f"{self.path}/{as_of:%Y%m%dT%H%M%S}-").rpartition(
            "/"
        )[2]

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.selectExpr(*self._schema.names).write.options(**self.spec.options)
        writer.format(self.spec.file_format).save(f"{self.path}/{folder}")

    def _list(self, new_entry: dict, succeeds: dict | None = None) -> None:
        """Commit a version to the manifest. Fails if `succeeds` is given and that entry is no longer present."""
        with self._listing:
            manifest_version, previous_entries = self._manifest.read()
            if succeeds and succeeds not in previous_entries:
                raise ConcurrentModificationError(
                    f"{self.path} was changed by another job"
                )
            other_entries = [
                entry
                for entry in previous_entries
                if _parse_as_of(entry) != _parse_as_of(new_entry)
            ]
            retained = sorted(
                [new_entry, *other_entries], key=_parse_as_of, reverse=True
            )[: self.spec.keep]
            self._manifest.write_after(manifest_version, retained)
        unreferenced = set(get_referenced_folders(new_entry, *previous_entries)) - set(
            get_referenced_folders(*retained)
        )
        expired_paths = (f"{self.path}/{folder}" for folder in sorted(unreferenced))
        warn_orphan_files(
            "An expired version",
            [folder for folder in expired_paths if not self._files.discard(folder)],
        )


def effective_version_sql(times: Sequence[datetime], timestamp_expr: str) -> str:
    """Build SQL for the latest version timestamp strictly before `timestamp_expr`, or null if there is none."""
    descending_times = map(instant, sorted(times, key=micros, reverse=True))
    candidate_exprs = [
        f"IF({timestamp_expr} > {time}, {time}, NULL)" for time in descending_times
    ]
    return f"coalesce({', '.join([*candidate_exprs, 'timestamp(NULL)'])})"


def _parse_as_of(entry: dict) -> datetime:
    return datetime.fromisoformat(entry["as_of"])
