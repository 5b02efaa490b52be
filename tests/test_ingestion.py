"""Test landing file ingestion. The malformed lines are synthetic."""

import os
from unittest.mock import Mock

import pytest

from paysieve.errors import ValidationError
from paysieve.operators.lines import HEADER
from paysieve.plans import ingestion
from paysieve.sources.files import HadoopFileSystem
from paysieve.streaming import ingest
from tests.comparison import assert_matches_definition, assert_same_rows, values
from tests.samples import to_csv_line, make_record, write_tables


def test_rerun_is_idempotent_and_line_counts_reconcile(spark, awkward_dir, warehouse):
    ingestion.ingest_landing_files(spark, awkward_dir, warehouse.root)
    staged_df = ingestion.ingest_landing_files(spark, awkward_dir, warehouse.root)
    assert_matches_definition(staged_df, "ingest_landing_files", awkward_dir)
    assert_matches_definition(
        ingest.aggregate_file_counts(warehouse), "stream_file_ingest", awkward_dir
    )

    report = warehouse.reported("ingestion")
    assert report["staged_rows"] == staged_df.count()
    assert (
        report["rejected_lines"]
        == warehouse.table(ingest.REJECTED_TABLE).read().count()
    )
    assert len(report["examples"]) == 5


def test_handles_unusual_file_names_byte_order_marks_and_late_lines(
    spark, tmp_path, warehouse, monkeypatch
):
    file_names = ["g.csv._COPYING_", "n" * 254, ".hidden", "a b+c%20"]

    def run_ingestion(lines_per_file):
        lines = [
            {
                "file_name": name,
                "line_no": line_no,
                "line_text": to_csv_line(
                    make_record(transaction_id=f"\ufeff{line_no}")
                ),
            }
            for name in file_names
            for line_no in range(lines_per_file)
        ]
        return ingestion.ingest_landing_files(
            spark, write_tables(tmp_path / "in", landing_lines=lines), warehouse.root
        )

    assert values(run_ingestion(1), "transaction_id") == ["\ufeff0"] * 4
    assert (
        sorted(values(run_ingestion(2), "transaction_id"))
        == ["\ufeff0"] * 4 + ["\ufeff1"] * 4
    )
    assert sorted(
        values(ingest.aggregate_file_counts(warehouse), "file_name")
    ) == sorted(file_names)

    monkeypatch.setattr(ingestion, "land_lines", Mock())
    with pytest.raises(ValidationError, match="neither accepted"):
        run_ingestion(3)


def test_ignores_files_from_interrupted_landing_write(
    spark, awkward_dir, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(
            HadoopFileSystem, "reveal", Mock(side_effect=OSError("stopped on purpose"))
        )
        ingestion.ingest_landing_files(spark, awkward_dir, warehouse.root)
    staged_df = ingestion.ingest_landing_files(spark, awkward_dir, warehouse.root)
    assert_matches_definition(staged_df, "ingest_landing_files", awkward_dir)


def test_loads_csv_files_incrementally_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "drop box"
    landing_dir.mkdir()
    assert ingestion.load_landing_folder(warehouse, str(landing_dir)).isEmpty()

    valid_line = to_csv_line(make_record(transaction_id="first"))
    malformed_lines = {
        valid_line[:30]: "field_count",
        valid_line.replace("web", 'w"eb'): "stray_quote",
        valid_line.replace(",40,", ",forty,"): "bad_customer_age",
    }
    (landing_dir / "week 1+.csv").write_bytes(
        "\r\n".join([HEADER, valid_line, *malformed_lines]).encode()
    )
    assert values(
        ingestion.load_landing_folder(warehouse, str(landing_dir)), "transaction_id"
    ) == ["first"]

    (landing_dir / "week 2.csv").write_text(
        to_csv_line(make_record(transaction_id="second"))
    )
    staged_df = ingestion.load_landing_folder(warehouse, str(landing_dir))
    assert sorted(values(staged_df, "transaction_id")) == ["first", "second"]
    quarantined = [
        ("week 1+.csv", line, reason) for line, reason in malformed_lines.items()
    ]
    assert_same_rows(
        warehouse.table(ingest.REJECTED_TABLE).read().collect(), quarantined
    )


def test_loads_file_with_old_modification_time(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "new.csv").write_text(to_csv_line(make_record()))
    ingestion.load_landing_folder(warehouse, str(landing_dir))

    (landing_dir / "restored.csv").write_text(to_csv_line(make_record()))
    os.utime(landing_dir / "restored.csv", (10**9, 10**9))
    assert ingestion.load_landing_folder(warehouse, str(landing_dir)).count() == 2
