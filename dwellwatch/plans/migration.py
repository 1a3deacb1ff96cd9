"""Migration of single-home installations into a fleet warehouse."""

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.jobs.migration import import_saved_models
from dwellwatch.sources.warehouse import Warehouse


def migrate_model_store(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Import each home's latest two occupancy and motion models from JSON and return their records.

    `folder` contains one subfolder per home instead of raw tables. See `dwellwatch.sources.saved_models`
    for the layout.
    """
    return import_saved_models(Warehouse(spark, output), folder)
