"""Tests for exports, the warehouse table and the daily job. The malformed lines are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reeltally.jobs import daily
from reeltally.jobs.export import export_changed_dates, export_table
from reeltally.jobs.warehouse import daily_totals, publish_export, publish_lines
from reeltally.session import default_settings
from reeltally.sources.catalog import WarehouseTable, query_database
from reeltally.sources.dated_folders import DatePartitionedFolder, read_export_lines
from tests.builders import (
    make_edge_case_videos,
    day,
    make_playlist_body,
    make_stored_df,
    make_video_body,
    make_video_item,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def export(spark, tmp_path):
    return DatePartitionedFolder(spark, str(tmp_path / "export"))


@pytest.fixture
def warehouse(spark, export):
    table = WarehouseTable(export, "test_warehouse")
    yield table
    spark.sql(f"DROP DATABASE IF EXISTS {table.database} CASCADE")


def list_csv_files(folder: DatePartitionedFolder) -> set[Path]:
    return set(Path(folder.path).glob("updated_at=*/*.csv"))


def test_exported_csv_has_five_fields_and_no_header(spark, export):
    export.write(make_stored_df(spark, [("v", 'a, "b"', 120, None, 7, day(0))]))
    (file,) = list_csv_files(export)
    assert file.parent.name == "updated_at=2024-03-10"
    assert file.read_text() == 'v,"a, ""b""",120,,7\n'


def test_text_is_not_misread_as_byte_order_mark_or_null(spark, export, warehouse):
    rows = [
        ("\N{BYTE ORDER MARK}a", 3 * chr(0xFDD0), 1, 2, 3, day(0)),
        ("#", "", 1, 2, 3, day(1)),
    ]
    export.write(make_stored_df(spark, rows))
    warehouse.register()
    assert_rows_equal(export.read(), rows)
    assert_rows_equal(warehouse.read(), rows)


def test_query_database_is_read_only_and_sees_only_registered_data(
    spark, export, warehouse
):
    export.write(make_stored_df(spark, make_edge_case_videos()))
    warehouse.register()
    export.write(make_stored_df(spark, [("unfinished", "t", 1, 2, 3, day(9))]))
    for database, statement in [
        (warehouse.database, "DROP TABLE videos"),
        (warehouse.database, "INSERT INTO videos TABLE videos"),
        (warehouse.database, "SELECT * FROM unknown"),
        ("unknown", "SELECT 1"),
    ]:
        with pytest.raises(AnalysisException):
            query_database(spark, database, statement)
    result_df = query_database(
        spark, warehouse.database, "SELECT * FROM videos;", "spark_catalog"
    )
    assert_rows_equal(result_df, make_edge_case_videos())
    assert spark.catalog.currentDatabase() == "default"


def test_date_range_query_prunes_partitions(spark, export, warehouse):
    rows = [("a", "low", 1, 1, None, day(0)), ("b", "top", 5, 1, None, day(0))]
    export.write(
        make_stored_df(
            spark, [*rows, ("c", "t", 9, 9, 9, day(1)), ("d", "t", 9, 9, 9, None)]
        )
    )
    for file in list_csv_files(export):
        if file.parent.name != "updated_at=2024-03-10":
            file.write_text("reading this file would fail")
    warehouse.register()
    assert_rows_equal(
        daily_totals(warehouse, day(-1), day(0)), [(day(0), 2, 6, 2, None, "b", "top")]
    )


def test_malformed_lines_are_quarantined_with_line_numbers(spark, warehouse, tmp_path):
    reason_by_line = {
        'a,"x, \\"y\\" \\\\",1,,"3"': None,
        'b,"cut': "bad_quoting",
        'c,"x""y",1,2,3': "bad_quoting",
        "": "wrong_field_count",
        "d,x,y,1,2,3": "wrong_field_count",
        ",t,1,2,3": "no_video_id",
        "video_id,title,views,comments,likes": "bad_counter",
        'e,"' + "long, " * 20_000 + '",1,2,3': None,
    }
    legacy_partition_dir = tmp_path / "old" / "updated_at=2024-03-10"
    legacy_partition_dir.mkdir(parents=True)
    (legacy_partition_dir / "part.csv").write_text("\n".join(reason_by_line))
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        publish_lines(
            read_export_lines(spark, str(legacy_partition_dir.parent)),
            warehouse,
            quarantine_path,
        )

    assert_rows_equal(
        warehouse.read(),
        [
            ("a", 'x, "y" \\', 1, None, 3, day(0)),
            ("e", "long, " * 20_000, 1, 2, 3, day(0)),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("line_no", "reason"),
        [
            (line_no, reason)
            for line_no, reason in enumerate(reason_by_line.values(), 1)
            if reason
        ],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "part.csv").write_text("\n".join(map(str, range(1, 3001))))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_export_lines(spark, str(tmp_path)).select(
            "line_no", "line_text"
        )
        assert_rows_equal(
            lines_df, [(line_no, str(line_no)) for line_no in range(1, 3001)]
        )
