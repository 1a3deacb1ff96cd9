"""Bootstrap a warehouse with models from single-home installations."""

import warnings
from datetime import datetime

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import SECOND, from_micros
from dwellwatch.functions.sql import aggregate
from dwellwatch.jobs.training import MOTION_MODEL, OCCUPANCY_MODEL
from dwellwatch.sources.saved_models import read_saved_models
from dwellwatch.sources.table import TableSpec
from dwellwatch.sources.versions import VersionError
from dwellwatch.sources.warehouse import Warehouse

IMPORTED_RECORDS = TableSpec(
    "imported_models",
    """home_id BIGINT, version INT, as_of TIMESTAMP, record_no BIGINT, room STRING, mean_seconds DOUBLE,
    std_seconds DOUBLE, from_loc STRING, to_loc STRING, leave_time TIMESTAMP, enter_time TIMESTAMP,
    model_type STRING""",
    partition="model_type",
    partition_by="model_type",
)
QUARANTINED_MODEL_FILES = TableSpec(
    "quarantine/saved_models",
    "home_id BIGINT, model_type STRING, file_name STRING, reason STRING",
    partition="reason",
    partition_by="reason",
)

_MODEL_SPECS = {"occupancy": OCCUPANCY_MODEL, "motion": MOTION_MODEL}
_IMPORT_ARGUMENTS = {"imported": True}


class ModelImportError(UserWarning):
    """Some saved models or pointers could not be imported."""


def import_saved_models(warehouse: Warehouse, model_dir: str) -> DataFrame:
    """Import the models from `model_dir`, publish them for checks and reports, and return their records.

    Each home keeps its existing models regardless of age: the latest files form one version and the
    second-latest another, each timestamped by its newest file. Unreadable files are recorded in
    `QUARANTINED_MODEL_FILES` and trigger a warning. Rerunning overwrites the previous import. If the warehouse
    contains any other version, a `VersionError` is raised before anything is written.
    """
    saved_models = read_saved_models(warehouse.spark, model_dir)
    timestamps = _get_version_timestamps(saved_models.records)
    for model_type, spec in _MODEL_SPECS.items():
        store = warehouse.versions(spec)
        if any(
            t not in timestamps[model_type].values()
            or store.arguments(t) != _IMPORT_ARGUMENTS
            for t in store.times()
        ):
            raise VersionError(
                f"{store.path} has versions that are not from this import; use another warehouse"
            )

    records_table = warehouse.table(IMPORTED_RECORDS)
    quarantine_table = warehouse.table(QUARANTINED_MODEL_FILES)
    records_table.overwrite(saved_models.records)
    quarantine_table.overwrite(saved_models.problems)
    if quarantine_table.folders():
        warnings.warn(
            f"{quarantine_table.read().count()} files were not imported; see {quarantine_table.path}",
            ModelImportError,
            stacklevel=2,
        )
    for model_type, spec in _MODEL_SPECS.items():
        model_df = records_table.read([model_type]).selectExpr(
            "*", "record_no AS transition_seq", "bigint(NULL) AS n_stays"
        )
        for version, as_of in timestamps[model_type].items():
            warehouse.versions(spec).publish(
                model_df.where(f"version = {version}"), as_of, _IMPORT_ARGUMENTS
            )
    return records_table.read().selectExpr(
        "home_id", "model_type", "* EXCEPT (home_id, model_type)"
    )


def _get_version_timestamps(records_df: DataFrame) -> dict[str, dict[int, datetime]]:
    """Return version timestamps by model type. The second version predates the first, regardless of file times."""
    timestamps = {model_type: {} for model_type in _MODEL_SPECS}
    latest_per_version = aggregate(
        records_df, ["model_type", "version"], "max(unix_micros(as_of))"
    ).collect()
    for model_type, version, saved_at_us in sorted(latest_per_version):
        timestamps[model_type][version] = min(
            [
                from_micros(saved_at_us),
                *(t - SECOND for t in timestamps[model_type].values()),
            ]
        )
    return timestamps
