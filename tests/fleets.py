"""Builders for small test fleets. All data is synthetic, and the malformed records are intentional."""

import itertools
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from dwellwatch.settings import DEFAULT_NOW as NOW
from dwellwatch.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

# A motion bucket is named after the location that its device usually reports.
CATALOG = [
    ("kitchen", ["kitchen_PIR"], "PIR", "kitchen", True, "kitchen"),
    ("livingroombedarea", ["livingroom_PIR"], "PIR", "livingroom", True, "livingroom"),
    ("bathroom", ["bathroom_PIR", "second_name"], "PIR", "bathroom", True, "bathroom"),
    (
        "livingroomdoor",
        ["livingroom_magnetic_switch"],
        "MagneticSwitch",
        "livingroom_door_open",
        True,
        "livingroom",
    ),
    ("hall", [], "PIR", None, True, "hall"),
    ("attic", [None, "attic_PIR"], "PIR", None, True, "kitchen"),
    ("balcony", ["balcony_PIR"], "PIR", "balcony", False, "balcony"),
    ("kitchen_cell", ["kitchen_battery"], "battery", None, True, "kitchen"),
    ("kitchen_spare_cell", ["kitchen_battery"], "battery", None, True, "kitchen"),
    ("livingroom_cell", ["livingroom_battery"], "battery", None, True, "livingroom"),
    ("hall_cell", None, "battery", None, True, "hall"),
    ("bathroom_cell", ["bathroom_battery"], "battery", None, False, "bathroom"),
]
EDGE_CASE_TEXTS = [
    "",
    " kitchen ",
    "Kitchen",
    "küche",
    "küche",
    "台所",
    "～",
    "🛁",
    'nook, "east"',
    '""',
    '"',
    "two\nlines",
    "crlf\r\nand\rcr",
    "back\\slash\\",
    "\\N",
    "null",
    "it's {0}",
    "unknown",
    "went to sleep",
    "went outside",
    "x" * 4000,
]


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def _create_arrow_table(columns: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, columns.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is either a DDL string or the name of a raw table."""
    return spark.createDataFrame(_create_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(SCHEMAS[table], rows), path)


def write_fleet(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all raw tables. Omitted tables are empty, except the catalog, which defaults to `CATALOG`."""
    for table in SCHEMAS:
        default_rows = CATALOG if table == "sensor_catalog" else []
        write_table(folder / f"{table}.parquet", table, tables.get(table, default_rows))
    return str(folder)


def motion(seq: int, home: int, bucket: str, ts: datetime, **overrides) -> tuple:
    """Build a motion or door sensor write, defaulting to its usual location and no arrival delay."""
    defaults = {
        "seq": seq,
        "home_id": home,
        "bucket": bucket,
        "measurement": "MagneticSwitch" if bucket == "livingroomdoor" else "PIR",
        "point_type": "sensor-value",
        "field": "roomID",
        "ts": ts,
        "value_str": bucket,
        "value_num": None,
        "received_at": ts,
    }
    return tuple((defaults | overrides).values())


def _simulate_delivery(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle rows, assign sequence numbers and add duplicates to simulate at-least-once delivery."""
    rng.shuffle(rows)
    sequenced_rows = [(seq, *row[1:]) for seq, row in enumerate(rows, start=-20)]
    return sequenced_rows + rng.sample(sequenced_rows, len(sequenced_rows) // 15)


def _generate_timestamps(
    rng: random.Random, start: datetime, end: datetime, gaps: Sequence[timedelta]
) -> list[datetime]:
    """Generate timestamps with ties, exact gaps, fractional seconds and half-hour boundaries."""
    timestamps = []
    while start < end:
        timestamps.append(start)
        gap = rng.choice(gaps)
        start += gap * rng.choice([1, rng.random(), rng.random()])
        if rng.random() < 0.1:
            start += (NOW - start) % (30 * MINUTE)
    return timestamps


def _generate_motion_writes(
    rng: random.Random, home: int, timestamps: Iterable[datetime]
) -> list[tuple]:
    buckets = (
        ["kitchen", "livingroombedarea", "bathroom"] * 3
        + ["livingroomdoor"] * 2
        + ["hall", "attic"]
    )
    invalid_overrides = [
        {"ts": None},
        {"field": None},
        {"measurement": None},
        {"point_type": None},
        {"measurement": "pir"},
    ]
    writes, bucket = [], "kitchen"
    for ts in timestamps:
        bucket = rng.choice([bucket, rng.choice(buckets)])
        for _ in range(rng.choice([1] * 8 + [2, 3])):
            overrides = {
                "received_at": ts
                + rng.choice(
                    [SECOND, 5 * MINUTE, 1800 * SECOND, 9 * HOUR, 9 * DAY, -HOUR]
                )
            }
            if rng.random() < 0.12:
                overrides["value_str"] = rng.choice([None, rng.choice(EDGE_CASE_TEXTS)])
            writes.append(motion(0, home, bucket, ts, **overrides))
        if rng.random() < 0.06:
            malformed_fields = dict(ts=ts, received_at=ts) | rng.choice(
                invalid_overrides + [{}]
            )
            writes += [
                motion(
                    0,
                    home,
                    rng.choice([bucket, "balcony", "unlisted"]),
                    **malformed_fields,
                )
            ] * 2
    return writes


def _generate_battery_writes(
    rng: random.Random, home: int, timestamps: Iterable[datetime]
) -> list[tuple]:
    battery_buckets = [row[0] for row in CATALOG if row[2] == "battery"]
    values = [
        None,
        float("nan"),
        float("-inf"),
        255.0,
        -1.0,
        0.0,
        100.0,
        50.0,
        50.0,
        70.0,
        70.5,
        48.25,
        31.0,
    ]
    return [
        (
            0,
            home,
            bucket,
            "battery",
            "sensor-value",
            field,
            ts,
            None,
            rng.choice(values),
            ts,
        )
        for ts in timestamps
        for bucket, field in zip(
            rng.choices(battery_buckets, k=4), ["soc", "soc", "soc", "voltage"]
        )
    ]


def _generate_edge_case_points(rng: random.Random) -> list[tuple]:
    gaps = [
        timedelta(0),
        40 * SECOND,
        6 * MINUTE,
        6 * MINUTE,
        1800 * SECOND,
        1800 * SECOND + MICROSECOND,
        4 * HOUR,
    ]
    lookback_hours = (0, 2, 12, 24, 168, 180, 336, 348, 1008)
    boundary_times = [
        NOW - hours * HOUR - offset * MICROSECOND
        for hours in lookback_hours
        for offset in (0, 1)
    ]
    timestamps_by_home = {
        1: _generate_timestamps(rng, NOW - 17 * DAY, NOW + 11 * HOUR, gaps)
        + boundary_times,
        2: _generate_timestamps(
            rng, NOW - 20 * DAY, NOW, gaps * 6 + [2 * DAY, 60 * HOUR]
        ),
        3: _generate_timestamps(rng, NOW - 9 * HOUR, NOW + HOUR, gaps[:5]),
        4: _generate_timestamps(rng, NOW - 6 * DAY, NOW - 4 * DAY, gaps),
        -5: [NOW - 400 * DAY, *_generate_timestamps(rng, NOW - 5 * DAY, NOW, gaps)],
    }
    writes = []
    for home, timestamps in timestamps_by_home.items():
        writes += _generate_motion_writes(
            rng, home, timestamps
        ) + _generate_battery_writes(rng, home, timestamps[::9])
    # Homes 6-9: door readings only; a stay longer than a model's window; tied durations; a history that starts asleep.
    writes += [motion(0, 6, "livingroomdoor", NOW - hours * HOUR) for hours in (1, 30)]
    writes += [
        motion(0, 7, "kitchen", NOW - days * DAY) for days in (0.25, 0.75, 16, 17)
    ]
    for day, duration_seconds in enumerate([61, 60, 60, 60]):
        enter_time = NOW - day * DAY - HOUR
        writes += [
            motion(0, 8, "livingroomdoor", enter_time - SECOND),
            motion(0, 8, "bathroom", enter_time),
        ]
        writes += [
            motion(
                0,
                8,
                "bathroom",
                enter_time + duration_seconds * SECOND,
                received_at=NOW - day * DAY,
            )
        ]
    for step, location in enumerate(
        ["went to sleep", None, None, "kitchen", "went to sleep", "kitchen"]
    ):
        writes.append(
            motion(0, 9, "kitchen", NOW - 2 * DAY + step * 5 * HOUR, value_str=location)
        )
    writes.append(motion(0, 9, "bathroom", NOW - HOUR))
    return _simulate_delivery(rng, writes)


def _generate_edge_case_devices(rng: random.Random) -> dict[str, list[tuple]]:
    triggers, syncs = [], []
    for home, device, boot in itertools.product((1, 2), (1, 2), (1, 2)):
        rtc_deltas = rng.choices(
            [0, 1, 999, 3000, 3999, 4000, 60_000], k=rng.choice([6, 120])
        )
        rtc_values = list(itertools.accumulate(rtc_deltas, initial=-4500))
        for rtc in rtc_values:
            bucket = rng.choice(["kitchen", "kitchen", "balcony", "unlisted"])
            triggers.append(
                (0, home, device, boot, rtc, bucket, rng.choice([bucket, None]))
            )
        for rtc in rng.sample(rtc_values, rng.choice([0, 3, 3])) * 2:
            epoch = rng.choice([None, 1_775_000_000_000 + rtc, 1_775_003_600_000 + rtc])
            syncs.append((0, home, device, boot, rtc, epoch))
    return {
        "device_triggers": _simulate_delivery(rng, triggers),
        "clock_syncs": _simulate_delivery(rng, syncs),
    }


def _generate_edge_case_events(rng: random.Random) -> dict[str, list[tuple]]:
    event_names = ["CheckEmergencyEvent"] * 4 + ["EmergencyEvent", "BurglaryEvent"] * 2
    event_names += [
        "TrainOccupancyModelEvent",
        "",
        'say "[hi]"\\',
        "TürEvent",
        "emergencyevent",
    ]
    payloads = [
        None,
        "",
        "null",
        "false",
        "0",
        '""',
        "[]",
        "{}",
        "0.0",
        " {}",
        '{"a": [1, "ü"]}',
        "not json",
    ]
    gaps = [timedelta(0), 300 * MICROSECOND, 10 * MINUTE, 2 * HOUR]
    events = [
        (0, home, rng.choice(event_names), ts, rng.choice(payloads))
        for home, days in {1: 6, 2: 1, 3: 0.5, 6: 0.5, 7: 1, 8: 0.5, 77: 0.2}.items()
        for ts in _generate_timestamps(rng, NOW - days * DAY, NOW + 3 * HOUR, gaps)
    ]
    subscription_changes = [
        ("single", "register", ["TürEvent"]),
        ("single", "register", ["EmergencyEvent"]),
        ("Single", "register", ["", None, ""]),
        ("a/b=c", "register", ["TürEvent", 'say "[hi]"\\', "BurglaryEvent"]),
        ("", "register", ["EmergencyEvent", "CheckEmergencyEvent"]),
        ("starved", "register", ["EmergencyEvent", "NeverSent"]),
        ("no topics", "register", None),
        ("dropped", "register", ["EmergencyEvent"]),
        ("dropped", "Register", ["EmergencyEvent"]),
        ("never there", "delete", None),
    ]
    subscriptions = [(seq, *change) for seq, change in enumerate(subscription_changes)]
    return {
        "named_events": _simulate_delivery(rng, events) + _generate_edge_case_timers(),
        "subscriptions": subscriptions,
    }


def _generate_edge_case_timers() -> list[tuple]:
    """Generate request and training events for the motion and burglary models, with ties, retries and boundary times."""
    rng = random.Random(0)
    event_names = ["CheckBurglaryEvent"] * 2 + [
        "TrainBurglaryModelEvent",
        "AnalyzeMotionEvent",
        "TrainMotionModelEvent",
    ]
    homes = [1, 1, 1, 2, 3, 6, 9, 77]
    timestamps = [NOW - hours * HOUR for hours in (0, 0, 0.5, 2, 12, 24, 30)]
    timers = [
        (seq, *map(rng.choice, (homes, event_names, timestamps)), None)
        for seq in range(10_000, 10_150)
    ]
    return timers + timers[:10]


def _generate_edge_case_dashboard(rng: random.Random) -> dict[str, list[tuple]]:
    timestamps = [
        NOW - hours * HOUR for hours in (-1, 0, 1, 2, 30, 82, 83, 84, 100, 168, 169)
    ]

    def sample_timestamp() -> datetime | None:
        return (
            rng.choice(timestamps) + rng.choice([-1, 0, 999, 1000]) * MICROSECOND
            if rng.random() > 0.03
            else None
        )

    def sample_kind() -> str:
        return rng.choice(["todo", "info"] * 6 + ["Todo"])

    titles = ["a", "a", "A", "", "b"] * 3 + [None]
    bodies = ["x", "", "two\nlines"] * 4 + [None]
    levels = [0, 1, 2] * 4 + [3, -1, None, -(2**31), 2**31 - 1]
    notifications = [
        (
            0,
            rng.choice([1, 1, 1, 2]),
            sample_kind(),
            sample_timestamp(),
            *map(rng.choice, (titles, bodies, levels, timestamps)),
        )
        for _ in range(500)
    ]
    dismissals = [
        (
            0,
            rng.choice([1, 2]),
            sample_kind(),
            sample_timestamp(),
            rng.choice(timestamps),
        )
        for _ in range(30)
    ]
    return {
        "notifications": _simulate_delivery(rng, notifications),
        "dismissals": _simulate_delivery(rng, dismissals),
    }


def _generate_edge_case_requests(rng: random.Random) -> dict[str, list[tuple]]:
    hours = [None, -1, 0, 2, 12, 24, 168, 2**31 - 1]
    buckets = [
        None,
        [],
        ["kitchen", None, "kitchen", "bathroom", "balcony", "unlisted"],
        ["kitchen", "kitchen_cell"],
    ]
    fields = [None, ["roomID", "roomID"], ["roomID", "soc", None]]
    homes = [1, 1, 2, 7, 99]
    timestamps = [NOW, NOW - 12 * HOUR, NOW - 7 * DAY]
    scan_choices = (
        homes,
        timestamps,
        buckets + buckets[2:],
        ["PIR", "PIR", "battery", None],
        fields + fields[1:],
        hours,
        hours,
    )
    purges = [(1, "kitchen", NOW, 0), (7, "kitchen", NOW, 2**31 - 1)]
    purge_choices = (
        homes,
        ["kitchen", "bathroom", "kitchen_cell"],
        timestamps,
        hours[:-1],
    )
    purges += [tuple(map(rng.choice, purge_choices)) for _ in range(25)]
    return {
        "scan_requests": [
            (request_id, *map(rng.choice, scan_choices)) for request_id in range(150)
        ],
        "purge_requests": [
            (request_id, *purge) for request_id, purge in enumerate(purges)
        ],
    }


def _generate_edge_case_lines(rng: random.Random) -> list[tuple]:
    values_by_field = {
        "sensor": [
            ["kitchen_PIR"],
            ["a", "b"],
            "plain",
            [],
            None,
            [1, "a"],
            [["a"]],
            {"0": "a"},
            7,
        ],
        "bucket": ["kitchen", 5, None, ["a"]],
        "timestamp": [1775000000000, 1775000000000.25, 1775086400000.001, 0, 4e12] * 2
        + [-1, 4e12 + 1, "1", None],
        "value": [*EDGE_CASE_TEXTS, 3.25, -7, 1e-7, 0, "3.25", True, None, {"a": 1}],
        "type": ["sensor", "battery", False],
        "field": ["soc", None],
        "Timestamp": [5],
    }
    lines = [None, "", " ", "null", "7", "{}"]
    for _ in range(200):
        line = json.dumps(
            {
                name: rng.choice(values)
                for name, values in values_by_field.items()
                if rng.random() < 0.9
            }
        )
        lines.append(
            rng.choice(
                [line] * 12
                + [f" \t{line}\r\n", line[:-1], line[:20], f"[{line}]", line * 2]
            )
        )
    return [
        (line_number, 1 + line_number % 2, line)
        for line_number, line in enumerate(lines)
    ]


def generate_edge_case_fleet(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate raw tables with ties, nulls, duplicates, late writes, unusual strings and boundary timestamps."""
    rng = random.Random(seed)
    return {
        "homes": [(home, None, None) for home in (1, 2, 3, 4, 6, 7, 8, 9, 10)],
        "sensor_points": _generate_edge_case_points(rng),
        "reading_lines": _generate_edge_case_lines(rng),
        **_generate_edge_case_devices(rng),
        **_generate_edge_case_events(rng),
        **_generate_edge_case_dashboard(rng),
        **_generate_edge_case_requests(rng),
    }
