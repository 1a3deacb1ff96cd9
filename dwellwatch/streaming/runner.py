"""Helpers for reading raw tables as streams and starting streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellwatch.sources.inputs import InputTables
from dwellwatch.sources.scratch import checkpoint
from dwellwatch.sources.warehouse import STREAMS, Warehouse

# Maximum input bytes per micro-batch, so that a backlog is processed in bounded batches.
BATCH_BYTES_SETTING = "spark.dwellwatch.batchBytes"
_BATCH_BYTES = 2**32


def read_input_stream(inputs: InputTables, table: str) -> DataFrame:
    """Read a raw table's files as a stream, oldest first."""
    reader = inputs.spark.readStream.schema(inputs.read_checked(table).schema)
    max_bytes = inputs.spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    # Use a glob pattern so that the path can also refer to a single file.
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(
        inputs.path(f"{{{table}}}")
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint of stream `name`.

    The query triggers every `trigger_interval`; without one, it processes the available data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/{STREAMS}/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(checkpoint(batch_df), batch_id)
        )
    )
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{trigger_interval // timedelta(milliseconds=1)} milliseconds"
    ).start()
