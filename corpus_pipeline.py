"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the `documents` schema. Every stage processes long texts without truncation,
passes through extra columns of any name (including their nulls), and returns empty output for empty input.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.llm import classifier, decontamination, pieces, simhash, substrings
from dwellwatch.llm.batches import limit_batch_bytes
from dwellwatch.llm.corpus import read_table
from dwellwatch.llm.queries import HOLDOUT_CONDITION
from dwellwatch.session import session_builder
from dwellwatch.sources.files import Files
from dwellwatch.sources.scratch import new_scratch_folder

# Keep batches small: workers are reused across stages and retain the memory that each stage allocates.
_BATCH_BYTES = 1_500_000
_TABLES = ("documents", "labels", "benchmark")
# Completion marker for a stage's output. Contains the fingerprint of the input tables.
_SOURCE = "_SOURCE"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the non-holdout labels.

    Null and empty texts are scored like out-of-vocabulary text, and a score equal to the threshold passes.
    Duplicate rows get the same prediction, and null ids are excluded from training. All rows are kept unless
    the labels contain both classes.
    """
    limit_batch_bytes(spark, _BATCH_BYTES)
    labels = read_table(spark, sf_dir, "labels").where(f"NOT ({HOLDOUT_CONDITION})")
    return classifier.drop_low_quality(
        docs, classifier.train_quality_model(docs, labels)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Clusters are connected components of SimHash fingerprints (3-word shingles) within Hamming distance 2.
    Null and empty texts form one cluster. Only one row is kept if rows or ids are duplicated; null ids sort last.
    """
    limit_batch_bytes(spark, _BATCH_BYTES)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, drop documents that become empty, and recompute `n_chars`.

    Null, empty and short texts are unchanged. Null ids sort last, and duplicate rows are not matched to each other.
    """
    limit_batch_bytes(spark, _BATCH_BYTES)
    return substrings.deduplicate_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain both the question and the answer of a benchmark item.

    Null and empty texts are kept, as are all rows if the benchmark is empty. Duplicate rows get the same result.
    """
    limit_batch_bytes(spark, _BATCH_BYTES)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether the encoding round-trips.

    Null and empty texts have no token ids. All rows are kept, and output columns overwrite any of the same name.
    """
    limit_batch_bytes(spark, _BATCH_BYTES)
    return pieces.encode(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Results are written to subdirectories of `output`, or of a new directory under `spark.checkpoint.dir`.
    Reusing the `output` of an interrupted run resumes after the last completed stage, provided the input
    tables are unchanged.
    """
    # Fail fast on a missing tokenizer instead of after four passes over the corpus.
    pieces.load_tokenizer()
    limit_batch_bytes(spark, _BATCH_BYTES)
    fingerprint = _fingerprint_tables(spark, sf_dir) if output else sf_dir
    output = output or new_scratch_folder(spark)
    files = Files(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = _resolve_stage_path(files, f"{output}/{name}")
        if not files.exists(stage_path):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
            files.create_text(stage_path, _SOURCE, fingerprint)
        elif (
            stored_fingerprint := files.read_text(f"{stage_path}/{_SOURCE}")
        ) != fingerprint:
            raise ValueError(
                f"{stage_path} was made from {stored_fingerprint}; choose another output for {fingerprint}"
            )
        docs = spark.read.parquet(stage_path)
    return docs


def _fingerprint_tables(spark: SparkSession, sf_dir: str) -> str:
    """Return the directory and a hash of each table's file paths, sizes and mtimes, without opening any files."""
    base_dir = sf_dir.rstrip("/")
    hash_expr = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    hashes = {
        name: reader.load(f"{base_dir}/{name}.parquet").selectExpr(hash_expr).first()[0]
        for name in _TABLES
    }
    return f"{base_dir} with {hashes}"


def _resolve_stage_path(files: Files, path: str) -> str:
    """Return the path of a stage's completed output, or else an unused path. Partial writes are skipped."""
    candidates = (path if attempt == 1 else f"{path}-{attempt}" for attempt in count(1))
    return next(
        folder
        for folder in candidates
        if files.exists(f"{folder}/{_SOURCE}") or not files.exists(folder)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; run again with the same one to resume",
    )
    args = parser.parse_args()
    encoded_df = run(
        session_builder("corpus pipeline").getOrCreate(), args.folder, args.output
    )
    encoded_df.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()


if __name__ == "__main__":
    main()
