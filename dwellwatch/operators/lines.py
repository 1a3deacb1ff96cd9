"""Parse the readings that gateways export as JSON lines."""

from pyspark.sql import DataFrame

from dwellwatch.settings import UNKNOWN_SENSOR

# These fields are read as variants because their JSON type varies and affects how they are interpreted.
_JSON_FIELDS = ("sensor", "bucket", "timestamp", "value", "type", "field")
_LINE_SCHEMA = f"STRUCT<{', '.join(f'{name}: VARIANT' for name in _JSON_FIELDS)}, end_mark: STRING>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_MAX_EPOCH_MS = "4e12D"


def _string_or_null_expr(variant: str) -> str:
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def _number_or_null_expr(variant: str) -> str:
    """Return SQL for the value if numeric, else null. It stays a variant to preserve precision until cast."""
    type_expr = f"substring_index(schema_of_variant({variant}), '(', 1)"
    return f"IF({type_expr} IN ('BIGINT', 'DECIMAL', 'DOUBLE'), {variant}, NULL)"


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and, if that is 'ok', the reading's columns.

    The status is 'malformed' if the line is not exactly one JSON object, and 'bad_time' if its
    timestamp is not a plausible number of epoch milliseconds.
    """
    # Spark stops reading after the first JSON value. To detect trailing content, parse the line as
    # the first element of an array that must end with a sentinel derived from the line's hash.
    sentinel = "string(xxhash64(line_text))"
    wrapped_json = f"""concat('[', line_text, ',{{"end_mark":"', {sentinel}, '"}}]')"""
    parsed = lines.selectExpr(
        "*",
        f"from_json({wrapped_json}, 'ARRAY<{_LINE_SCHEMA}>', {_STRICT_JSON_OPTIONS}) AS parts",
    ).selectExpr(
        *lines.columns,
        f"IF(size(parts) = 2 AND get(parts, 1).end_mark = {sentinel}, get(parts, 0), NULL) AS line",
    )
    first_sensor = "coalesce(try_variant_get(line.sensor, '$[0]'), line.sensor)"
    epoch_ms = _number_or_null_expr("line.timestamp")
    column_exprs = {
        "ts": f"timestamp_micros(bigint(CAST({epoch_ms} AS DECIMAL(18, 3)) * 1000))",
        "sensor": f"coalesce({_string_or_null_expr(first_sensor)}, '{UNKNOWN_SENSOR}')",
        "bucket": _string_or_null_expr("line.bucket"),
        "field": _string_or_null_expr("line.field"),
        "reading_type": _string_or_null_expr("line.type"),
        "value_str": _string_or_null_expr("line.value"),
        "value_num": f"double({_number_or_null_expr('line.value')})",
    }
    with_status = parsed.selectExpr(
        "*",
        f"""CASE WHEN line IS NULL THEN 'malformed'
                 WHEN double({epoch_ms}) BETWEEN 0 AND {_MAX_EPOCH_MS} THEN 'ok'
                 ELSE 'bad_time' END AS status""",
    )
    return with_status.selectExpr(
        "line_id",
        "home_id",
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
        "IF(status = 'ok', NULL, line_text) AS line_text",
    )
