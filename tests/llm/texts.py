"""Helpers for building small test corpora. All content is synthetic, and any malformed text is intentional."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "  leading and trailing  ",
    "no\u00a0break\u2003em\u0085next\u001cfile",
    "ÄÖÜ İstanbul \u212aelvin ß",
    "台所 🛁 𐍈 e\u0301",
    "nul\0inside and back\\slash 'quotes' \"too\" $1",
    "x" * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "anchor at doc fingerprint key labels original rest root score tokens version words a.b".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so that the order does not depend on partitioning."""
    return sort_rows(zip(*df.select(*columns or "*").toArrow().to_pydict().values()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[0], repr(row)))


def prose(seed: int, n_words: int) -> str:
    """Generate text from synthetic words and function words. Texts with different seeds share no long passage."""
    rng = random.Random(seed)
    synthetic_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        rng.choice(_FUNCTION_WORDS) if i % 3 == 1 else word
        for i, word in enumerate(synthetic_words)
    )


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text with excessive symbols, uppercase letters or repeated words."""
    words = prose(seed, n_words).split()
    repeated_words = sorted(words[:4] * (n_words // 4))
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        repeated_words,
    )
    return " ".join(variants[seed % 3])


def compute_reference_edit_distance(source: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix."""
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_item != target_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
