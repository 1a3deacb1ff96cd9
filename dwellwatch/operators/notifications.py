"""The to-dos and information items on a home's dashboard."""

from pyspark.sql import DataFrame

from dwellwatch.functions.clock import MILLISECOND, TimeRange, floor_time
from dwellwatch.functions.sql import aggregate, literal, literals
from dwellwatch.functions.text import format_display_time
from dwellwatch.operators.events import BURGLARY_EVENT, EMERGENCY_EVENT, ENVELOPE_MEMBER
from dwellwatch.operators.ordered import add_row_numbers
from dwellwatch.operators.slicing import ensure_sliced
from dwellwatch.settings import HOME_KEY
from dwellwatch.sources.scratch import checkpoint

TODO, INFO = "todo", "info"
# The level at which the jobs post each kind.
_DEFAULT_ITEM_LEVELS = {TODO: 2, INFO: 1}
DISPLAY_ZONE = "Europe/Berlin"

ITEM_COLUMNS = ("seq", "home_id", "kind", "ts", "title", "item_level", "body")
# Posts are deduplicated on these columns, keeping the highest `seq`.
ITEM_KEYS = ("home_id", "ts", "kind", "title", "item_level")
# A dismissal removes every item that matches it on these join keys.
DISMISSAL_KEYS = ("home_id", "ts", "kind")

# The to-do title for each alert event.
ALERT_TITLES = {
    EMERGENCY_EVENT: "🚨 Patient Emergency! 🚨",
    BURGLARY_EVENT: "🏠🚔 Burglary Alert! 🏠🔐",
}
# Dashboard labels and severity colours for levels 0, 1 and 2.
_LEVEL_LABELS = {
    TODO: ("NORMAL", "IMPORTANT", "ALERT"),
    INFO: ("LOW", "MEDIUM", "HIGH"),
}
_SEVERITIES = ("info", "warn", "danger")

_TRUNCATED_TS_EXPR = f"{floor_time('ts', MILLISECOND)} AS ts"


def validate_posts(posts: DataFrame) -> DataFrame:
    """Truncate timestamps to milliseconds and add a rejection `reason`, which is null for valid posts."""
    return posts.selectExpr(
        *(_TRUNCATED_TS_EXPR if name == "ts" else name for name in posts.columns),
        f"""CASE WHEN kind NOT IN ('{TODO}', '{INFO}') THEN 'unknown_kind'
                 WHEN ts IS NULL THEN 'no_time'
                 WHEN title IS NULL THEN 'no_title'
                 WHEN body IS NULL THEN 'no_body'
                 WHEN item_level IS NULL THEN 'no_level' END AS reason""",
    )


def get_dismissal_keys(dismissals: DataFrame) -> DataFrame:
    """Return each dismissal's join keys: home, timestamp truncated to milliseconds, and kind."""
    return dismissals.where("ts IS NOT NULL").selectExpr(
        "home_id", _TRUNCATED_TS_EXPR, "kind"
    )


def get_current_items(
    posts: DataFrame, dismissals: DataFrame, period: TimeRange | None = None
) -> DataFrame:
    """Return the latest version of each valid, undismissed item, directly from the post and dismissal logs."""
    if period:
        # Prefilter on the raw timestamp to allow predicate pushdown; the exact filter is applied below.
        prefilter = TimeRange(period.start, period.end + MILLISECOND).covers("ts")
        posts = posts.where(prefilter)
        dismissals = dismissals.where(prefilter)
    valid_posts = validate_posts(posts).where("reason IS NULL")
    latest_posts = aggregate(
        valid_posts, ITEM_KEYS, "max(seq) AS seq", "max_by(body, seq) AS body"
    )
    items = latest_posts.join(
        get_dismissal_keys(dismissals), list(DISMISSAL_KEYS), "left_anti"
    )
    return items.where(period.covers("ts") if period else "true").selectExpr(
        *ITEM_COLUMNS
    )


def filter_recent_items(items: DataFrame, kind: str, period: TimeRange) -> DataFrame:
    """Return the items of the given `kind` within `period`."""
    return items.where(f"kind = {literal(kind)} AND {period.covers('ts')}")


def _build_feed(
    items: DataFrame, kind: str, period: TimeRange, order_by: list[str]
) -> DataFrame:
    feed_items = ensure_sliced(
        checkpoint(filter_recent_items(items, kind, period)), HOME_KEY, order_by
    )
    return add_row_numbers(feed_items, HOME_KEY, order_by, "feed_position").selectExpr(
        "home_id",
        "feed_position",
        "seq",
        "ts",
        "title",
        "body",
        "item_level",
        f"""coalesce(get(array({literals(_LEVEL_LABELS[kind])}), item_level),
            concat('Outside of range [', item_level, ']')) AS level_label""",
        f"coalesce(get(array({literals(_SEVERITIES)}), item_level), 'secondary') AS severity",
        f"{format_display_time('ts', DISPLAY_ZONE)} AS display_time",
    )


def build_todo_feed(items: DataFrame, period: TimeRange) -> DataFrame:
    """Return each home's to-dos for the period with display labels, ranked most urgent and then oldest first."""
    return _build_feed(
        items, TODO, period, ["-bigint(item_level)", "unix_micros(ts)", "seq"]
    )


def build_info_feed(items: DataFrame, period: TimeRange) -> DataFrame:
    """Return each home's information items for the period with display labels, ranked newest first."""
    return _build_feed(items, INFO, period, ["-unix_micros(ts)", "seq"])


def build_alert_todos(events: DataFrame, suffix_expr: str = "''") -> DataFrame:
    """Build an urgent to-do per alert event, with its full envelope as the body and `suffix_expr` appended to the title."""
    title_cases = " ".join(
        f"WHEN '{name}' THEN {literal(title)}" for name, title in ALERT_TITLES.items()
    )
    return events.where(f"event_name IN ({literals(ALERT_TITLES)})").selectExpr(
        "seq",
        "home_id",
        f"'{TODO}' AS kind",
        _TRUNCATED_TS_EXPR,
        f"CASE event_name {title_cases} END || {suffix_expr} AS title",
        f"{_DEFAULT_ITEM_LEVELS[TODO]} AS item_level",
        f"concat('{{', {ENVELOPE_MEMBER}, '}}') AS body",
    )


def build_notification_items(
    df: DataFrame,
    kind: str,
    title: str,
    time_expr: str,
    body_expr: str,
    revision: int = 0,
    suffix_expr: str = "''",
) -> DataFrame:
    """Build an urgent to-do or information item per row from SQL expressions for its time, body and title suffix.

    Reposting an item updates it only if `revision` is higher.
    """
    return df.selectExpr(
        f"{revision}L AS seq",
        "home_id",
        f"'{kind}' AS kind",
        f"{floor_time(time_expr, MILLISECOND)} AS ts",
        f"concat({literal(title)}, {suffix_expr}) AS title",
        f"{_DEFAULT_ITEM_LEVELS[kind]} AS item_level",
        f"{body_expr} AS body",
    )
