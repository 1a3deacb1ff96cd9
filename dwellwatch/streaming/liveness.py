"""A status table that shows which sensors have stopped reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellwatch.operators.health import sensor_liveness, get_sensor_first_last_seen
from dwellwatch.operators.readings import reading_writes
from dwellwatch.sources.table import TableSpec
from dwellwatch.sources.warehouse import Warehouse
from dwellwatch.streaming.runner import start

SENSOR_STATUS = TableSpec(
    "sensor_status",
    """home_id BIGINT, sensor STRING, first_seen TIMESTAMP, last_seen TIMESTAMP,
    last_location STRING, silent_seconds DOUBLE, is_silent BOOLEAN, home_silent BOOLEAN""",
    partition="home_silent",
    partition_by="home_silent",
)


def start_sensor_liveness(
    points_df: DataFrame,
    catalog_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Keep `SENSOR_STATUS` up to date from a stream of points.

    First-seen and last-seen times are independent of arrival order, so they are kept in Spark's aggregation
    state, one row per sensor. Every row's silence duration advances with each batch.
    """
    status_table = warehouse.table(SENSOR_STATUS)

    def overwrite_status(batch_df: DataFrame, _: int) -> None:
        status_table.overwrite(sensor_liveness(batch_df))

    first_last_seen_df = get_sensor_first_last_seen(
        reading_writes(points_df, catalog_df)
    )
    return start(
        first_last_seen_df,
        warehouse,
        "sensor_liveness",
        overwrite_status,
        trigger_interval,
        output_mode="complete",
    )
