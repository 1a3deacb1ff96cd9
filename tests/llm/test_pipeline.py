"""Test the corpus pipeline on synthetic documents, with a test case injected for each stage."""

import pytest

from corpus_pipeline import STAGES, run
from dwellwatch.llm.pieces import decode, load_tokenizer
from tests.llm.texts import junk, collect_sorted, prose, table, with_conflicting_columns
from tests.stops import SimulatedCrashError, stopping

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ITEM, SHARED = prose(9001, 30), prose(9002, 60)

CLEAN_DOCS = {n: prose(n, 100 + n) for n in range(150)} | {150: prose(150, 50_000)}
LOW_QUALITY_DOCS = {n: junk(n, 80) for n in range(200, 260)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[1],
    301: f"{CLEAN_DOCS[150]} more",
    302: f"{prose(302, 40)} {SHARED}",
    303: f"{SHARED}\n{prose(303, 40)}",
    304: f"{prose(304, 40)} {ITEM}",
}


def write_tables(spark, input_dir, texts) -> str:
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    labels = [(doc_id, 1) for doc_id in range(100)] + [
        (doc_id, 0) for doc_id in range(200, 245)
    ]
    with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "leaks", "n_words"
    ).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, "item_id BIGINT, text STRING", [(1, ITEM)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), (2, CLEAN_DOCS[2])],
    )
    encoded_df = run(spark, input_dir, f"{tmp_path}/stages")
    input_dtypes = spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    remaining_ids_by_stage = [
        [2, 300, 301, 302, 303, 304],
        [302, 303, 304],
        [302, 303, 304],
        [302, 303],
    ]
    for (name, _), injected_ids in zip(STAGES, remaining_ids_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert stage_df.dtypes == input_dtypes
        assert stage_df.where(
            "n_chars != length(text) OR leaks != 'leaks' OR n_words != 'n_words'"
        ).isEmpty()
        assert [doc_id for (doc_id,) in collect_sorted(stage_df, "doc_id")] == sorted(
            [*CLEAN_DOCS, *injected_ids]
        )
    assert dict(collect_sorted(decode(encoded_df), "doc_id", "text")) == CLEAN_DOCS | {
        302: INJECTED_DOCS[302],
        303: prose(303, 40),
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs_df, input_dir):
            started_stages.append(doc_id)
            return docs_df.where(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_drop_stage(doc_id) for doc_id in (1, 2, 3)]
    )
    input_dir = write_tables(spark, tmp_path, [(doc_id, "a") for doc_id in range(5)])
    output_dir = f"{tmp_path}/stages"
    with pytest.raises(SimulatedCrashError), stopping({output_dir: 1}):
        run(spark, input_dir, output_dir)
    for _ in range(2):
        assert collect_sorted(run(spark, input_dir, output_dir), "doc_id") == [
            (0,),
            (4,),
        ]
        assert started_stages == [1, 2, 2, 3]
    with pytest.raises(ValueError, match="choose another output"):
        run(spark, write_tables(spark, tmp_path / "other", []), output_dir)
    table(spark, "item_id BIGINT, text STRING", [(2, SHARED)]).write.parquet(
        f"{input_dir}/benchmark.parquet", "append"
    )
    with pytest.raises(ValueError, match="choose another output"):
        run(spark, input_dir, output_dir)


def test_missing_tokenizer_raises_before_reading_tables(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    load_tokenizer.cache_clear()
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        run(spark, "no such folder")


@pytest.mark.parametrize(
    "texts", [[], [(None, None)], [(1, "")]], ids=["no rows", "nulls", "empty text"]
)
def test_stages_pass_through_null_and_empty_input(spark, pool, tmp_path, texts):
    input_dir = write_tables(spark, tmp_path, texts)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = pool.map(
        lambda stage: stage[1](spark, docs_df, input_dir).collect(), STAGES
    )
    assert [[row.doc_id for row in rows] for rows in results] == [
        [doc_id for doc_id, _ in texts]
    ] * len(STAGES)
