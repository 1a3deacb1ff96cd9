"""Persist intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

BROADCAST_LIMIT_BYTES = 16 * 2**20

_checkpointed: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dwellwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique folder path under `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark)}/dwellwatch-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, unless it is already checkpointed, so plans that reuse it do not recompute it."""
    if df not in _checkpointed:
        _get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpointed.add(df)
    return df


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but much smaller if values repeat. Files are not cleaned up, so avoid this in streaming."""
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame's estimated size is within the broadcast limit."""
    (size_bytes,) = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed join input if it is within the broadcast limit.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return df.hint("broadcast") if is_broadcastable(df) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a potentially skewed join and broadcast it if it fits.

    AQE cannot split a skewed join when one side is still an aggregate on the join key, so that
    side is materialized first even when it is too large to broadcast.
    """
    return broadcast_if_small(checkpoint(df))
