"""Default schedules, thresholds and special labels used by the analyses."""

from datetime import UTC, datetime, timedelta

# Default reference time that queries treat as "now".
DEFAULT_NOW = datetime(2026, 4, 1, 12, tzinfo=UTC)

# Lookback windows for each model and check.
OCCUPANCY_LOOK_BACK = timedelta(weeks=2)
MOTION_LOOK_BACK = timedelta(weeks=1)
BURGLARY_LOOK_BACK = timedelta(weeks=6)
EMERGENCY_CHECK_LOOK_BACK = timedelta(hours=24)
BURGLARY_CHECK_LOOK_BACK = timedelta(hours=2)
FEED_LOOK_BACK = timedelta(days=7)
BATTERY_LOOK_BACK = timedelta(weeks=50)

# Job schedule intervals.
RETRAIN_INTERVAL = timedelta(hours=12)
EMERGENCY_CHECK_INTERVAL = timedelta(minutes=30)
BURGLARY_CHECK_INTERVAL = timedelta(hours=1)
# The daily behaviour report runs after the second training run of each UTC day.
REPORT_TIME_OF_DAY = RETRAIN_INTERVAL

# A stay is an emergency if its duration is more than this many standard deviations from the room's mean.
EMERGENCY_THRESHOLD = 3
# A gap between two visits longer than this is classified as sleep or time outside.
LONG_GAP_THRESHOLD = timedelta(seconds=1800)
# A sensor or home that sends no data for longer than this has an outage.
OUTAGE_THRESHOLD = timedelta(days=2)

# Special room and sensor labels.
DOOR_ROOM = "livingroom_door_open"
UNKNOWN_ROOM = "unknown_room"
UNKNOWN_SENSOR = "unknown_sensor"

# Locations reported by the standard devices, plus the synthetic locations used in transitions.
STANDARD_LOCATIONS = ("bathroom", "kitchen", "livingroombedarea", "livingroomdoor")
UNKNOWN_LOCATION = "unknown"
ASLEEP = "went to sleep"
OUTSIDE = "went outside"

# Default grouping key for operators. Callers may add columns, such as a week or a snapshot.
HOME_KEY = ("home_id",)
