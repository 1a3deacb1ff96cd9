"""Persist dashboard notifications and the alerts that trigger them."""

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import utc_date
from dwellwatch.operators.notifications import (
    DISMISSAL_KEYS,
    ITEM_KEYS,
    build_alert_todos,
    validate_posts,
    get_dismissal_keys,
)
from dwellwatch.sources.inputs import SCHEMAS
from dwellwatch.sources.scratch import checkpoint
from dwellwatch.sources.table import TableSpec
from dwellwatch.sources.warehouse import Warehouse

NOTIFICATIONS = TableSpec(
    "notifications",
    """seq BIGINT, home_id BIGINT, kind STRING, ts TIMESTAMP, title STRING, item_level INT,
    body STRING, item_date DATE""",
    partition="item_date",
    partition_by=utc_date("ts"),
    key=ITEM_KEYS,
    version="seq",
)
DISMISSED = TableSpec(
    "dismissed",
    "home_id BIGINT, ts TIMESTAMP, kind STRING, item_date DATE",
    partition="item_date",
    partition_by=utc_date("ts"),
    key=DISMISSAL_KEYS,
)
REJECTED_POSTS = TableSpec(
    "quarantine/notifications",
    f"{SCHEMAS['notifications']}, reason STRING",
    partition="reason",
    partition_by="reason",
    key=("seq",),
)
# An alert inherits the `seq` of the event that triggered its check; scheduled checks use 0.
ALERTS = TableSpec(
    "alert_events",
    f"{SCHEMAS['named_events']}, event_date DATE",
    partition="event_date",
    partition_by=utc_date("ts"),
    key=("home_id", "ts", "event_name", "seq"),
)


def read_notifications(warehouse: Warehouse) -> DataFrame:
    """Return all current dashboard notifications."""
    return warehouse.table(NOTIFICATIONS).read().drop("item_date")


def upsert_notifications(warehouse: Warehouse, notifications_df: DataFrame) -> None:
    """Upsert validated notifications, skipping any that were dismissed before they arrived."""
    dismissed_table = warehouse.table(DISMISSED)
    if dismissed_table.partitions():
        notifications_df = checkpoint(notifications_df)
        notifications_df = notifications_df.join(
            dismissed_table.near(notifications_df), list(DISMISSAL_KEYS), "left_anti"
        )
    warehouse.table(NOTIFICATIONS).upsert(notifications_df)


def ingest_notifications(warehouse: Warehouse, posts_df: DataFrame) -> None:
    """Validate raw posts, upsert the valid ones and quarantine the rest with a rejection reason."""
    validated_df = validate_posts(posts_df)
    warehouse.table(REJECTED_POSTS).insert_missing(
        validated_df.where("reason IS NOT NULL").distinct()
    )
    upsert_notifications(warehouse, validated_df.where("reason IS NULL"))


def dismiss_notifications(warehouse: Warehouse, dismissals_df: DataFrame) -> None:
    """Delete dismissed notifications and store tombstones to suppress late-arriving posts."""
    keys_df = checkpoint(get_dismissal_keys(dismissals_df).distinct())
    warehouse.table(DISMISSED).insert_missing(keys_df)
    warehouse.table(NOTIFICATIONS).retract(keys_df)


def emit_alerts(
    warehouse: Warehouse, event_name: str, flagged_df: DataFrame, seq_expr: str = "0L"
) -> DataFrame:
    """Emit an alert event for each (`home_id`, `checked_at`, `message`) row, unless one already exists."""
    events_df = flagged_df.selectExpr(
        f"{seq_expr} AS seq",
        "home_id",
        f"'{event_name}' AS event_name",
        "checked_at AS ts",
        "to_json(struct(message)) AS payload",
    )
    warehouse.table(ALERTS).insert_missing(events_df)
    return events_df


def raise_alerts(warehouse: Warehouse, event_name: str, flagged_df: DataFrame) -> None:
    """Emit alerts and add an urgent to-do to the dashboard for each."""
    upsert_notifications(
        warehouse, build_alert_todos(emit_alerts(warehouse, event_name, flagged_df))
    )


def raise_requested_alerts(
    warehouse: Warehouse, event_name: str, flagged_df: DataFrame
) -> None:
    """Raise alerts for event-triggered checks. Titles include `seq` to distinguish alerts in the same millisecond."""
    upsert_notifications(
        warehouse,
        build_alert_todos(
            emit_alerts(warehouse, event_name, flagged_df, "seq"),
            "' on request ' || seq",
        ),
    )
