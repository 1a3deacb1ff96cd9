"""Raw input tables for a fleet: one Parquet file or folder per table, read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellwatch.sources.files import Files

SCHEMAS = {
    "homes": "home_id BIGINT, home_name STRING, installed_at TIMESTAMP",
    "sensor_catalog": """bucket STRING, sensor_names ARRAY<STRING>, measurement STRING, room STRING,
        enabled BOOLEAN, device_name STRING""",
    "sensor_points": """seq BIGINT, home_id BIGINT, bucket STRING, measurement STRING,
        point_type STRING, field STRING, ts TIMESTAMP, value_str STRING, value_num DOUBLE,
        received_at TIMESTAMP""",
    "reading_lines": "line_id BIGINT, home_id BIGINT, line_text STRING",
    "scan_requests": """request_id BIGINT, home_id BIGINT, issued_at TIMESTAMP,
        bucket_list ARRAY<STRING>, measurement STRING, field_list ARRAY<STRING>, start_hours INT,
        interval_hours INT""",
    "purge_requests": """request_id BIGINT, home_id BIGINT, bucket STRING, issued_at TIMESTAMP,
        back_hours INT""",
    "device_triggers": """seq BIGINT, home_id BIGINT, device_id BIGINT, boot_no INT, rtc_ms BIGINT,
        bucket STRING, room_id STRING""",
    "clock_syncs": """seq BIGINT, home_id BIGINT, device_id BIGINT, boot_no INT, rtc_ms BIGINT,
        epoch_ms BIGINT""",
    "named_events": "seq BIGINT, home_id BIGINT, event_name STRING, ts TIMESTAMP, payload STRING",
    "subscriptions": "seq BIGINT, rule_name STRING, verb STRING, topics ARRAY<STRING>",
    "notifications": """seq BIGINT, home_id BIGINT, kind STRING, ts TIMESTAMP, title STRING,
        body STRING, item_level INT, received_at TIMESTAMP""",
    "dismissals": "seq BIGINT, home_id BIGINT, kind STRING, ts TIMESTAMP, received_at TIMESTAMP",
}

# Tables that hold configuration rather than fleet data, and the maximum file size at which they
# are broadcast.
_CONFIG_TABLES = ("sensor_catalog", "subscriptions")
_MAX_CONFIG_TABLE_BYTES = 2**20


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in `folder`, each stored as `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[table_name]).parquet(self.path(table_name))
        if table_name in _CONFIG_TABLES:
            if (
                Files(self.spark, self.folder).size(self.path(table_name))
                <= _MAX_CONFIG_TABLE_BYTES
            ):
                return df.hint("broadcast")
        return df

    def read_checked(self, table_name: str) -> DataFrame:
        """Like `read`, but validate the schema first, so a missing column fails instead of reading as null.

        Ingestion jobs use this to keep malformed input out of the store.
        """
        actual_types = dict(self.spark.read.parquet(self.path(table_name)).dtypes)
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {expected_type}"
            for field in StructType.fromDDL(SCHEMAS[table_name])
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaError(f"{self.path(table_name)}: {'; '.join(mismatches)}")
        return self.read(table_name)

    def path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"
