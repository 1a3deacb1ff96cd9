"""Train and publish the occupancy, motion and burglary models, and create their notifications."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import HOUR, MICROSECOND, TimeRange, micros
from dwellwatch.functions.sql import aggregate, literal, union_all
from dwellwatch.jobs.dashboard import upsert_notifications
from dwellwatch.jobs.parallel import run_concurrently
from dwellwatch.operators.forest import (
    FLEET,
    FOREST_COLUMNS,
    ForestSettings,
    fit_forests,
    assign_fleet_owner,
)
from dwellwatch.operators.movement import room_transitions
from dwellwatch.operators.notifications import INFO, build_notification_items
from dwellwatch.operators.occupancy import compute_occupancy_stats
from dwellwatch.operators.stays import build_room_stays
from dwellwatch.settings import (
    BURGLARY_LOOK_BACK,
    LONG_GAP_THRESHOLD,
    MOTION_LOOK_BACK,
    OCCUPANCY_LOOK_BACK,
    RETRAIN_INTERVAL,
)
from dwellwatch.sources.versions import VersionError, VersionedDataset, VersionSpec
from dwellwatch.sources.warehouse import Warehouse

# Returns the readings for a time range, from raw points, the point store or a streaming table.
ReadingSource = Callable[[TimeRange], DataFrame]

OCCUPANCY_MODEL = VersionSpec(
    "models/occupancy",
    "home_id BIGINT, room STRING, n_stays BIGINT, mean_seconds DOUBLE, std_seconds DOUBLE",
    file_format="json",
    options={"mode": "FAILFAST"},
)
MOTION_MODEL = VersionSpec(
    "models/motion",
    """home_id BIGINT, transition_seq BIGINT, from_loc STRING, to_loc STRING, leave_time TIMESTAMP,
    enter_time TIMESTAMP""",
)
BURGLARY_MODEL = VersionSpec(
    "models/burglary",
    f"home_id BIGINT, {FOREST_COLUMNS}",
    # Each forest is tens of kilobytes, so use small row groups to limit the size of read batches.
    options={"parquet.block.size": str(16 * 2**20)},
)
FLEET_MODEL = VersionSpec("models/fleet_burglary", f"fleet_id BIGINT, {FOREST_COLUMNS}")


@dataclass(frozen=True)
class TrainingSpec:
    """Training configuration for one model type. `built` trains it on the readings in the `look_back` window."""

    model_type: str
    spec: VersionSpec
    look_back: timedelta
    built: Callable[[DataFrame], DataFrame]
    options: Mapping[str, object] = field(default_factory=dict)

    @property
    def arguments(self) -> dict[str, object]:
        """All training inputs other than the as-of time and the readings. Stored with each version."""
        return {"look_back_seconds": self.look_back.total_seconds(), **self.options}


def build_occupancy_spec(look_back: timedelta = OCCUPANCY_LOOK_BACK) -> TrainingSpec:
    """Return the spec for the occupancy model: the mean and standard deviation of stay duration per room."""
    return TrainingSpec(
        "occupancy",
        OCCUPANCY_MODEL,
        look_back,
        lambda readings: compute_occupancy_stats(build_room_stays(readings)),
    )


def build_motion_spec(
    look_back: timedelta = MOTION_LOOK_BACK, long_pause: timedelta = LONG_GAP_THRESHOLD
) -> TrainingSpec:
    """Return the spec for the motion model: the ordered transitions between locations."""
    build_model = partial(room_transitions, long_pause=long_pause)
    return TrainingSpec(
        "motion",
        MOTION_MODEL,
        look_back,
        build_model,
        {"long_pause_seconds": long_pause.total_seconds()},
    )


def build_burglary_spec(
    look_back: timedelta = BURGLARY_LOOK_BACK,
    settings: ForestSettings = ForestSettings(),
    long_pause: timedelta = LONG_GAP_THRESHOLD,
) -> TrainingSpec:
    """Return the spec for the burglary model: an isolation forest fitted on each home's room transitions."""

    def build_model(readings: DataFrame) -> DataFrame:
        return fit_forests(room_transitions(readings, long_pause=long_pause), settings)

    options = asdict(settings) | {"long_pause_seconds": long_pause.total_seconds()}
    del options["shard_rows"]
    return TrainingSpec("burglary", BURGLARY_MODEL, look_back, build_model, options)


def build_fleet_spec(
    look_back: timedelta = BURGLARY_LOOK_BACK,
    settings: ForestSettings = ForestSettings(),
) -> TrainingSpec:
    """Return the spec for the fleet model: a single isolation forest fitted on the transitions of all homes."""

    def build_model(readings: DataFrame) -> DataFrame:
        return fit_forests(
            assign_fleet_owner(room_transitions(readings)), settings, FLEET
        )

    return replace(
        build_burglary_spec(look_back, settings),
        model_type="fleet burglary",
        spec=FLEET_MODEL,
        built=build_model,
    )


DEFAULT_TRAINING_SPECS = (
    build_occupancy_spec(),
    build_motion_spec(),
    build_burglary_spec(),
)


def publish(
    warehouse: Warehouse,
    source: ReadingSource,
    pending: Iterable[tuple[TrainingSpec, datetime]],
) -> None:
    """Train and publish each model at its as-of time. Raise `VersionError` if newer versions fill the retention limit."""

    def publish_model(training_spec: TrainingSpec, as_of: datetime) -> None:
        model = training_spec.built(
            source(TimeRange.before(as_of, training_spec.look_back))
        )
        warehouse.versions(training_spec.spec).publish(
            model, as_of, training_spec.arguments
        )

    run_concurrently(
        warehouse.spark, (partial(publish_model, *version) for version in pending)
    )


def ensure_version(
    warehouse: Warehouse,
    source: ReadingSource,
    training_spec: TrainingSpec,
    until: datetime,
    as_of: datetime | None = None,
) -> datetime:
    """Return the timestamp of the latest version at or before `until`, training one only if none exists.

    The new version is trained at `as_of`, which defaults to `until`. The store either has capacity for it
    or raises `VersionError`, so no existing version is evicted.
    """
    if latest := warehouse.versions(training_spec.spec).latest(until):
        return latest[0]
    publish(warehouse, source, [(training_spec, as_of or until)])
    return as_of or until


def ensure_version_before(
    warehouse: Warehouse,
    source: ReadingSource,
    training_spec: TrainingSpec,
    now: datetime,
) -> None:
    """Ensure a check at `now` has an earlier model version, backfilling one at `now - RETRAIN_INTERVAL` if needed."""
    ensure_version(
        warehouse, source, training_spec, now - MICROSECOND, now - RETRAIN_INTERVAL
    )


def ensure_two_versions(
    warehouse: Warehouse,
    source: ReadingSource,
    training_spec: TrainingSpec,
    now: datetime,
) -> None:
    """Ensure a report at `now` has a previous and a current version, training only missing ones as retention allows."""
    match warehouse.versions(training_spec.spec).latest(now, 2):
        case []:
            publish(
                warehouse,
                source,
                [(training_spec, now - RETRAIN_INTERVAL), (training_spec, now)],
            )
        case [existing_as_of]:
            is_stale = micros(existing_as_of) <= micros(now - RETRAIN_INTERVAL)
            publish(
                warehouse,
                source,
                [
                    (
                        training_spec,
                        now if is_stale else existing_as_of - RETRAIN_INTERVAL,
                    )
                ],
            )


def build_training_notifications(
    warehouse: Warehouse, training_spec: TrainingSpec, as_of: datetime
) -> DataFrame:
    """Build an info notification for each home that has a model in this version."""
    body = literal(
        f"It was trained on the readings of the last {training_spec.look_back / HOUR:g} hours."
    )
    models = warehouse.versions(training_spec.spec).load_as_of(as_of)
    return build_notification_items(
        models, INFO, f"New {training_spec.model_type} model", "as_of", body
    ).distinct()


def train(
    warehouse: Warehouse,
    source: ReadingSource,
    training_specs: Sequence[TrainingSpec],
    as_of: datetime,
) -> None:
    """Train and publish the models at `as_of` and upsert their notifications. Reruns are idempotent.

    Raises `VersionError` if a version already exists with different arguments, since detection results may depend on it.
    """
    missing = [
        training_spec
        for training_spec in training_specs
        if not warehouse.versions(training_spec.spec).has(as_of)
    ]
    for training_spec in training_specs:
        if training_spec not in missing:
            _validate_version_arguments(
                warehouse.versions(training_spec.spec), training_spec, as_of
            )
    publish(warehouse, source, [(training_spec, as_of) for training_spec in missing])
    upsert_notifications(
        warehouse,
        union_all(
            *(
                build_training_notifications(warehouse, spec, as_of)
                for spec in training_specs
            )
        ),
    )


def refit_homes(
    warehouse: Warehouse,
    source: ReadingSource,
    training_spec: TrainingSpec,
    as_of: datetime,
    homes: DataFrame,
) -> None:
    """Retrain the models for `homes` and overwrite them in a published version, without rewriting other homes.

    `source` only needs to cover these homes. Raises `VersionError` if the version was trained with different arguments.
    """
    versions = warehouse.versions(training_spec.spec)
    _validate_version_arguments(versions, training_spec, as_of)
    readings = source(TimeRange.before(as_of, training_spec.look_back)).join(
        homes, "home_id", "left_semi"
    )
    versions.replace_owners(training_spec.built(readings), homes, as_of)


def _validate_version_arguments(
    versions: VersionedDataset, training_spec: TrainingSpec, as_of: datetime
) -> None:
    if (stored_args := versions.arguments(as_of)) != training_spec.arguments:
        raise VersionError(
            f"{versions.path} has a version for {as_of} made with {stored_args}, not {training_spec.arguments}"
        )


def get_model_inventory(
    warehouse: Warehouse,
    training_specs: Sequence[TrainingSpec] = DEFAULT_TRAINING_SPECS,
) -> DataFrame:
    """Return the number of training inputs and locations per model type, retained version and home."""
    keys = ["model_type", "version", "home_id", "as_of"]

    def summarize_versions(training_spec: TrainingSpec) -> DataFrame:
        versions = warehouse.versions(training_spec.spec)
        version_numbers = range(1, training_spec.spec.keep + 1)
        models = union_all(
            *(
                versions.load(number).selectExpr("*", f"{number} AS version")
                for number in version_numbers
            )
        )
        models = models.selectExpr("*", f"'{training_spec.model_type}' AS model_type")
        if training_spec.spec is OCCUPANCY_MODEL:
            return aggregate(
                models, keys, "sum(n_stays) AS n_inputs", "count(*) AS n_places"
            )
        if training_spec.spec is MOTION_MODEL:
            endpoints = models.selectExpr(
                *keys, "explode(array(from_loc, to_loc)) AS location"
            )
            return aggregate(
                endpoints,
                keys,
                "count(*) div 2 AS n_inputs",
                "count(DISTINCT location) AS n_places",
            )
        return models.selectExpr(
            *keys, "n_transitions AS n_inputs", "n_locations AS n_places"
        )

    return union_all(*map(summarize_versions, training_specs))
