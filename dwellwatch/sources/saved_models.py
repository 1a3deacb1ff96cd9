"""Read the JSON models saved by single-home installations, stored in one folder per home.

    <home_id>/latest_<type>.json                 {"latest": <file name>, "second_latest": <file name or null>}
    <home_id>/model_<type>_yyyyMMddHHmmss.json   one array of records, saved at that UTC time

An occupancy record is {room, mean, std}, and a motion record is {from, to, leave_time, enter_time}. Files are
listed, read and parsed on the executors. Each file is read whole because a JSON array is not splittable.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.sql import literal, union_all
from dwellwatch.session import get_parallelism
from dwellwatch.sources.files import Files
from dwellwatch.sources.scratch import checkpoint, prepare_lookup

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTER = "STRUCT<latest STRING, second_latest STRING>"
_RECORDS = """ARRAY<STRUCT<room STRING, mean DOUBLE, std DOUBLE,
    `from` STRING, `to` STRING, leave_time TIMESTAMP, enter_time TIMESTAMP>>"""
# Required JSON fields for each model type, mapped to their output columns.
_MEMBERS = {
    "occupancy": {"room": "room", "mean": "mean_seconds", "std": "std_seconds"},
    "motion": {
        "from": "from_loc",
        "to": "to_loc",
        "leave_time": "leave_time",
        "enter_time": "enter_time",
    },
}
_MODEL = ["home_id", "model_type"]
# A task emits a batch once its buffered file contents reach this many bytes.
_BATCH_BYTES = 4 * 2**20


class SavedModels(NamedTuple):
    """The `records` parsed from referenced model files, and the `problems` for files that failed to load."""

    records: DataFrame
    problems: DataFrame


def read_saved_models(spark: SparkSession, folder: str) -> SavedModels:
    """Load the models referenced by each home's pointer files, ignoring the rest. `folder` is not modified.

    Records have `home_id`, `model_type`, `version` (1 is the latest), the file timestamp `as_of`, and a 1-based
    `record_no`. Problems have `home_id`, `model_type`, `file_name` and a `reason`: `missing_model` (missing or
    empty file), `unreadable_model` (any invalid record or an invalid timestamp), or `unreadable_pointer`
    (including models with no pointer file). A file with a problem contributes no records.
    """
    type_regex = f"({'|'.join(_MEMBERS)})"
    pointer_regex = literal(rf"^latest_{type_regex}\.json$")
    file_regex = literal(rf"^(?:latest|model)_{type_regex}(_\d+)?\.json$")
    uri = _uri_for_tasks(spark, folder)
    files_df = (
        _list_files_on_executors(spark, uri)
        if uri
        else _read_files_with_spark(spark, folder)
    )
    pointers_df = _with_file_text(
        files_df.where("startswith(file_name, 'latest_')"), uri
    ).selectExpr(
        "home_id",
        f"regexp_extract(file_name, {pointer_regex}) AS model_type",
        f"IF(json_object_keys(text) IS NULL, NULL, from_json(text, '{_POINTER}')) AS pointer",
    )
    versions_expr = (
        "stack(2, 1, pointer.latest, 2, pointer.second_latest) AS (version, file_name)"
    )
    refs_df = prepare_lookup(
        pointers_df.where("model_type != '' AND pointer.latest != ''")
        .selectExpr(*_MODEL, versions_expr)
        .dropna()
    )

    saved_at_expr = rf"try_to_timestamp(regexp_extract(file_name, {literal(r'_(\d{14})\.json$')}) || 'Z', 'yyyyMMddHHmmssX')"
    parsed_df = _with_file_text(
        files_df.join(refs_df, ["home_id", "file_name"]), uri
    ).selectExpr(
        *refs_df.columns,
        f"{saved_at_expr} AS as_of",
        "json_array_length(text) AS n_records",
        f"from_json(text, '{_RECORDS}', map('timeZone', 'UTC')) AS records",
    )
    is_complete = " OR ".join(
        f"model_type = '{model_type}' AND {' AND '.join(f'r.`{field}` IS NOT NULL' for field in fields)}"
        for model_type, fields in _MEMBERS.items()
    )
    is_readable = f"(as_of IS NOT NULL AND n_records = array_size(records) AND forall(records, r -> {is_complete})) IS TRUE"
    models_df = checkpoint(parsed_df.selectExpr("*", f"{is_readable} AS is_readable"))

    expected_df = files_df.selectExpr(
        "home_id", f"regexp_extract(file_name, {file_regex}) AS model_type"
    ).distinct()
    no_pointer_df = expected_df.where("model_type != ''").join(
        refs_df, _MODEL, "left_anti"
    )
    problems = {
        "unreadable_pointer": no_pointer_df.selectExpr(
            "*", "'latest_' || model_type || '.json' AS file_name"
        ),
        "missing_model": refs_df.join(
            models_df.select(refs_df.columns), refs_df.columns, "left_anti"
        ),
        "unreadable_model": models_df.where("NOT is_readable"),
    }
    problem_dfs = (
        df.selectExpr(*_MODEL, "file_name", f"'{reason}' AS reason")
        for reason, df in problems.items()
    )
    return SavedModels(
        _explode_records(models_df.where("is_readable")),
        union_all(*problem_dfs).distinct(),
    )


def _uri_for_tasks(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's URI if PyArrow can access it, or None if only Hadoop can."""
    uri = quote(Files(spark, folder).full_path(folder), safe=":/@")
    try:
        fs, root = FileSystem.from_uri(uri)
        return uri if fs.get_file_info(root).type == FileType.Directory else None
    except (OSError, pa.ArrowException):
        return None


def _list_files_on_executors(spark: SparkSession, uri: str) -> DataFrame:
    """List `home_id`, `file_name` and `path` for the files `_read_files_with_spark` finds, bypassing the driver."""

    def list_homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for _ in batches:
            names = [
                e.base_name
                for e in fs.get_file_info(FileSelector(root))
                if e.type == FileType.Directory
            ]
            yield pa.record_batch({"home": pa.array(names, pa.string())})

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_rows = [
                {"home": home, "file_name": entry.base_name, "path": entry.path}
                for home in batch["home"].to_pylist()
                for entry in fs.get_file_info(FileSelector(f"{root}/{home}"))
                if entry.is_file and entry.size
            ]
            if file_rows:
                yield pa.RecordBatch.from_pylist(file_rows)

    homes_df = spark.range(0, 1, numPartitions=1).mapInArrow(list_homes, "home STRING")
    files_df = (
        homes_df.where("try_cast(home AS BIGINT) IS NOT NULL")
        .repartition(get_parallelism(spark), "home")
        .mapInArrow(list_files, "home STRING, file_name STRING, path STRING")
        .where("endswith(file_name, '.json') AND left(file_name, 1) NOT IN ('_', '.')")
    )
    return checkpoint(
        files_df.selectExpr("bigint(home) AS home_id", "file_name", "path")
    )


def _with_file_text(files_df: DataFrame, uri: str | None) -> DataFrame:
    """Add each file's contents as a `text` column. If `uri` is None, Spark's reader has already added it."""
    if uri is None:
        return files_df

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for n_read, path in enumerate(batch["path"].to_pylist(), start=1):
                with fs.open_input_stream(path) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or n_read == batch.num_rows:
                    yield batch[n_read - len(contents) : n_read].append_column(
                        "content", pa.array(contents)
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = files_df.repartition(
        get_parallelism(files_df.sparkSession), "path"
    )
    contents_df = repartitioned_df.mapInArrow(
        read_files, files_df.selectExpr("*", "binary(NULL) AS content").schema
    )
    return contents_df.selectExpr(*files_df.columns, "string(content) AS text")


def _read_files_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    """Read `home_id`, `file_name` and `text` for each non-hidden, non-empty JSON file directly in a home's folder."""
    binary_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    root_depth = Files(spark, folder).full_path(folder).count("/")
    files_df = binary_df.selectExpr("split(path, '/') AS steps", "content").where(
        f"size(steps) = {root_depth + 3}"
    )
    return files_df.selectExpr(
        "try_cast(element_at(steps, -2) AS BIGINT) AS home_id",
        "element_at(steps, -1) AS file_name",
        "string(content) AS text",
    ).where("home_id IS NOT NULL")


def _explode_records(models_df: DataFrame) -> DataFrame:
    return models_df.selectExpr(
        *_MODEL, "version", "as_of", "posexplode(records) AS (position, r)"
    ).selectExpr(
        "* EXCEPT (position, r)",
        "position + 1L AS record_no",
        *(
            f"IF(model_type = '{model_type}', r.`{field}`, NULL) AS {column}"
            for model_type, fields in _MEMBERS.items()
            for field, column in fields.items()
        ),
    )
