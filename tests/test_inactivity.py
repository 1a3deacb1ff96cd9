"""Tests for finding the peers of an inactivity period, in normal and high-volume rooms."""

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.functions.clock import HOUR
from dwellwatch.operators.inactivity import detect_abnormal_inactivity
from tests.compare import rows


def abnormal(session: SparkSession) -> DataFrame:
    """Detect abnormal inactivity. Two periods start every five minutes, so some fall on each one-hour window boundary."""
    inactivity_df = session.range(200).selectExpr(
        "id AS seq",
        "IF(id < 180, 1L, 2L) AS home_id",
        "'kitchen' AS room",
        "timestamp_seconds(id div 2 * 300) AS silent_from",
        "false AS is_night",
        "IF(id % 50 = 49, 9000000L, id % 3) AS silent_us",
        "false AS is_open",
    )
    return detect_abnormal_inactivity(inactivity_df, HOUR)


def test_peer_lookup_does_not_explode_rows_for_normal_volume_rooms(
    spark, slicing_spark, capsys
):
    unsliced_df = abnormal(spark)
    sliced_df = abnormal(slicing_spark)
    unsliced_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert rows(unsliced_df, "seq", "n_peers") == [
        (49, 24),
        (99, 24),
        (149, 24),
        (199, 18),
    ]
    assert rows(unsliced_df) == rows(sliced_df)
