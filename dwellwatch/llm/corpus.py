"""Table helpers and SQL expressions shared by the text operators."""

import json
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.llm.batches import limit_batch_bytes

# Composite key that identifies and orders documents even with null or duplicate ids: by id, nulls last,
# then by text hash. Rows with the same id and text are the same document.
DOCUMENT_KEY = ("doc", "version")
DOCUMENT_KEY_EXPRS = (
    f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1}) AS doc",
    "xxhash64(coalesce(text, '')) AS version",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table for a predefined query or pipeline stage, applying `limit_batch_bytes` for that job."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so that reading it starts no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases ASCII letters and leaves other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `doc_id, good` row per labelled document. Only labels 0 and 1 are valid, and 0 wins conflicts."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.expr("min(quality) = 1 AS good"))
