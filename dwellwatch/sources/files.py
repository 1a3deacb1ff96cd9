"""File access through the Hadoop FileSystem API, supporting any storage the cluster can reach."""

import json
import threading
import uuid
import warnings
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Files and folders created by this process. Nothing else is ever deleted.
_owned_paths: set[str] = set()


class ConcurrentModificationError(RuntimeError):
    """Raised when a commit is rejected because another job modified the dataset first."""


class OrphanFilesWarning(UserWarning):
    """Files are no longer referenced by their dataset but remain on disk."""


def warn_orphan_files(description: str, folders: Sequence[str]) -> None:
    if folders:
        advice = "A run removes only the files that it wrote itself; have your retention job remove"
        warnings.warn(
            f"{description} may still be on disk. {advice}: {', '.join(folders)}",
            OrphanFilesWarning,
            stacklevel=3,
        )


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark's readers report it."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._path(f"{folder}/.{uuid.uuid4().hex}")
        target_path = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise ConcurrentModificationError(
                f"{folder}/{name} was written by another job"
            )
        _owned_paths.add(f"{folder}/{name}")

    def new_folder(self, prefix: str) -> str:
        """Return a unique path starting with `prefix` and register it as owned by this process."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        _owned_paths.add(folder)
        return folder

    def discard(self, path: str) -> bool:
        """Delete `path` if this process created it or its parent folder. Return whether it was deleted."""
        is_owned = path in _owned_paths or path.rpartition("/")[0] in _owned_paths
        if is_owned:
            self._system.delete(self._path(path), True)
            _owned_paths.discard(path)
        return is_owned


def get_referenced_folders(*entries: str | dict) -> list[str]:
    """List the folders in manifest entries. Each is a folder or a dict with `folder` and optional `replacements`."""
    folders_per_entry = (
        [e] if isinstance(e, str) else [e["folder"], *e.get("replacements", ())]
        for e in entries
    )
    return [folder for folders in folders_per_entry for folder in folders]


class Manifest:
    """A small, versioned JSON list of a dataset's active folders.

    Data is written to new folders first and committed by writing the next manifest revision,
    so a job that fails at any point leaves the previous state intact.
    """

    _KEPT = 5
    # A local rename overwrites its target, so commits within a process are serialised by a lock.
    _turn = threading.Lock()

    def __init__(self, files: Files, dataset_path: str):
        self._files = files
        self._dataset = dataset_path
        self._folder = f"{dataset_path}/_manifest"

    def read(self) -> tuple[int, list]:
        """Return the current revision and its entries, or `(0, [])` before the first commit."""
        names = self._files.names_in(self._folder)
        if not names:
            return 0, []
        entries = json.loads(self._files.read_text(f"{self._folder}/{names[-1]}"))
        return int(names[-1].removesuffix(".json")), entries

    def unused_folders(self) -> list[str]:
        """Return the dataset folders that the current manifest does not reference."""
        referenced = set(get_referenced_folders(*self.read()[1]))
        candidates = []
        for name in self._files.names_in(self._dataset):
            children = self._files.names_in(f"{self._dataset}/{name}")
            candidates += (
                [f"{name}/{child}" for child in children] if "=" in name else [name]
            )
        return [
            f"{self._dataset}/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def write_after(self, revision: int, entries: list) -> None:
        """Commit `entries` as `revision + 1`. Fail if another writer has committed since `revision`."""
        with self._turn:
            if self._files.names_in(self._folder)[-1:] > [self._name(revision)]:
                raise ConcurrentModificationError(
                    f"{self._folder} was changed by another job"
                )
            self._files.create_text(
                self._folder, self._name(revision + 1), json.dumps(entries, indent=1)
            )
        self._files.discard(f"{self._folder}/{self._name(revision + 1 - self._KEPT)}")

    @staticmethod
    def _name(revision: int) -> str:
        return f"{revision:012d}.json"
