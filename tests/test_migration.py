"""Tests for importing saved models. All files are synthetic, and some are intentionally corrupt."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from dwellwatch.functions.clock import HOUR
from dwellwatch.jobs.migration import QUARANTINED_MODEL_FILES, ModelImportError
from dwellwatch.plans.migration import migrate_model_store
from dwellwatch.plans.occupancy import emergency_check, train_occupancy_model
from dwellwatch.settings import DEFAULT_NOW as NOW
from dwellwatch.sources import saved_models
from dwellwatch.sources.warehouse import Warehouse
from tests.compare import rows
from tests.fleets import EDGE_CASE_TEXTS, motion

KITCHEN_RECORD = {"room": "kitchen", "mean": 120, "std": 30.0}
TRANSITION_RECORD = {
    "from": "kitchen",
    "to": "bathroom",
    "leave_time": "2026-03-30T08:00:00.250",
    "enter_time": "2026-03-30T08:01:00Z",
}


def save(home_dir: Path, model_type: str, contents_by_age: dict[int, object]) -> None:
    """Write model files, keyed by age in hours, and a pointer file referencing the first two.

    Strings are written verbatim, and no file is written for None.
    """
    home_dir.mkdir(parents=True, exist_ok=True)
    filenames = [
        f"model_{model_type}_{NOW - age_hours * HOUR:%Y%m%d%H%M%S}.json"
        for age_hours in contents_by_age
    ]
    for filename, content in zip(filenames, contents_by_age.values()):
        if content is not None:
            text = (
                content
                if isinstance(content, str)
                else json.dumps(content, ensure_ascii=False, indent=1)
            )
            (home_dir / filename).write_text(text, "utf-8")
    pointer = dict(zip(["latest", "second_latest"], [*filenames, None]))
    (home_dir / f"latest_{model_type}.json").write_text(json.dumps(pointer))


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_import_follows_pointers_and_preserves_records(slicing_spark, tmp_path):
    source_dir = tmp_path / "old homes"
    edge_case_records = [
        {"room": room, "mean": 0.1 + 0.2, "std": 0, "extra": [1]}
        for room in EDGE_CASE_TEXTS
    ]
    save(
        source_dir / "1",
        "occupancy",
        {12: edge_case_records, 36: [KITCHEN_RECORD], 24: "never read"},
    )
    save(source_dir / "-2", "motion", {48: [TRANSITION_RECORD, TRANSITION_RECORD]})
    save(source_dir / "3", "motion", {12: []})
    for ignored_dir in ("notes", "1/backup/4"):
        save(source_dir / ignored_dir, "occupancy", {12: [KITCHEN_RECORD]})
    original_contents = read_folder_contents(source_dir)
    imported_df = migrate_model_store(slicing_spark, f"{source_dir}/")

    def build_row_prefix(
        home_id: int, model_type: str, version: int, age_hours: int, record_no: int
    ) -> tuple:
        return (
            home_id,
            model_type,
            version,
            (NOW - age_hours * HOUR).replace(tzinfo=None),
            record_no,
        )

    transition_times = datetime(2026, 3, 30, 8, 0, 0, 250_000), datetime(
        2026, 3, 30, 8, 1
    )
    assert rows(imported_df) == [
        *(
            (
                *build_row_prefix(-2, "motion", 1, 48, n),
                None,
                None,
                None,
                "kitchen",
                "bathroom",
                *transition_times,
            )
            for n in (1, 2)
        ),
        *(
            (
                *build_row_prefix(1, "occupancy", 1, 12, n),
                room,
                0.1 + 0.2,
                0,
                *[None] * 4,
            )
            for n, room in enumerate(EDGE_CASE_TEXTS, 1)
        ),
        (*build_row_prefix(1, "occupancy", 2, 36, 1), "kitchen", 120, 30, *[None] * 4),
    ]
    assert read_folder_contents(source_dir) == original_contents


def test_corrupt_files_are_quarantined_without_blocking_valid_files(spark, tmp_path):
    valid_json = json.dumps([KITCHEN_RECORD, KITCHEN_RECORD])
    corrupt_contents = [
        None,
        "",
        valid_json[:-9],
        KITCHEN_RECORD,
        [KITCHEN_RECORD, {"room": "hall"}],
        [KITCHEN_RECORD | {"mean": "long"}],
        [TRANSITION_RECORD],
        [7],
    ]
    for home_id, content in enumerate(corrupt_contents):
        save(
            tmp_path / "saved" / str(home_id),
            "occupancy",
            {12: content, 24: [KITCHEN_RECORD]},
        )
    for home_id, pointer in enumerate(
        ['{"latest": "model_motion_20260401000000.json"', "", "[]"], start=20
    ):
        save(tmp_path / "saved" / str(home_id), "motion", {12: [TRANSITION_RECORD]})
        (tmp_path / "saved" / str(home_id) / "latest_motion.json").write_text(pointer)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with pytest.warns(ModelImportError, match="11 files"):
        imported_df = migrate_model_store(
            spark, f"{tmp_path}/saved", output=warehouse.root
        )
    assert rows(imported_df, "home_id", "version") == [
        (home_id, 2) for home_id in range(len(corrupt_contents))
    ]
    reasons = [
        reason
        for _, reason in rows(
            warehouse.table(QUARANTINED_MODEL_FILES).read(), "home_id", "reason"
        )
    ]
    assert (
        reasons
        == ["missing_model"] * 2 + ["unreadable_model"] * 6 + ["unreadable_pointer"] * 3
    )


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert rows(migrate_model_store(spark, str(tmp_path))) == []


def test_executor_file_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    save(tmp_path / "1", "occupancy", {12: [KITCHEN_RECORD], 24: ""})
    save(tmp_path / "2", "motion", {12: [TRANSITION_RECORD], 24: "["})
    save(tmp_path / "3", "motion", {12: None})
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "load",
            lambda *_, **__: pytest.fail("the driver listed the files"),
        )
        executor_results = [
            rows(df) for df in saved_models.read_saved_models(spark, str(tmp_path))
        ]
    monkeypatch.setattr(saved_models, "_uri_for_tasks", lambda *_: None)
    assert executor_results == [
        rows(df) for df in saved_models.read_saved_models(spark, str(tmp_path))
    ]
    assert list(map(len, executor_results)) == [2, 3]
