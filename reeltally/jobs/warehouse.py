"""Load exports into the warehouse and query it."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from reeltally.operators.export_lines import (
    LINE_KEY,
    get_malformed_lines,
    good_lines,
    newest_exported,
    parse_export_lines,
)
from reeltally.schemas import STORED_VIDEO
from reeltally.scratch import cached
from reeltally.sources.catalog import WarehouseTable
from reeltally.sources.dated_folders import DatePartitionedFolder
from reeltally.sources.folders import append_missing

COMPACTED_VIDEO_SCHEMA = f"{STORED_VIDEO}, copies bigint"

# min(struct(...)) selects the most viewed video: views descending, nulls last, ties broken by id.
_DAILY_TOTALS_SQL = """
SELECT updated_at, videos, views, comments, likes,
       top.video_id AS top_video_id, top.title AS top_title
FROM (
    SELECT updated_at, count(*) AS videos,
           sum(views) AS views, sum(comments) AS comments, sum(likes) AS likes,
           min(struct(views IS NULL, ~views, video_id, title)) AS top
    FROM IDENTIFIER(:table)
    WHERE updated_at BETWEEN :first_date AND :last_date
    GROUP BY updated_at
)
"""


def publish_export(export: DatePartitionedFolder, warehouse: WarehouseTable) -> None:
    """Register an export as the warehouse table, copying the data if their locations differ."""
    if warehouse.files.full_path() != export.full_path():
        warehouse.files.write(export.read())
    warehouse.register()


def publish_lines(lines: DataFrame, warehouse: WarehouseTable, quarantine: str) -> None:
    """Load valid lines from legacy exports into the warehouse and quarantine malformed ones.

    Every date partition in the input is overwritten, so ``lines`` must be complete for those dates.
    """
    _load_export_lines(lines, good_lines, warehouse, quarantine)


def compact_lines(lines: DataFrame, warehouse: WarehouseTable, quarantine: str) -> None:
    """Load the latest valid line per video into a new table and quarantine malformed lines.

    A table using ``COMPACTED_VIDEO_SCHEMA`` also records the number of ``copies`` of each video.
    """
    _load_export_lines(lines, newest_exported, warehouse, quarantine)


def _load_export_lines(
    lines: DataFrame,
    select_rows: Callable[[DataFrame], DataFrame],
    warehouse: WarehouseTable,
    quarantine: str,
) -> None:
    with cached(parse_export_lines(lines)) as parsed_df:
        append_missing(get_malformed_lines(parsed_df), quarantine, LINE_KEY)
        warehouse.files.write(select_rows(parsed_df))
    warehouse.register()


def daily_totals(
    warehouse: WarehouseTable, first_date: date, last_date: date
) -> DataFrame:
    """Return totals and the most viewed video per date, scanning only partitions in the range."""
    return warehouse.sql(
        _DAILY_TOTALS_SQL,
        table=warehouse.name,
        first_date=first_date,
        last_date=last_date,
    )
