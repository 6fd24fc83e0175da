"""Export the keyed table to date-partitioned files."""

from datetime import date

from pyspark.sql import functions as F

from reeltally.operators.pruning import collect_distinct_dates, is_in_dates
from reeltally.scratch import materialize
from reeltally.sources.console import PREVIEW_ROWS, show_preview
from reeltally.sources.dated_folders import DatePartitionedFolder, WriteMode
from reeltally.sources.keyed_tables import KeyedTable
from reeltally.sources.stores import VersionedTable

_DATE_COUNT_SCHEMA = "updated_at date, count bigint"


def export_table(
    table: KeyedTable,
    target: DatePartitionedFolder,
    mode: WriteMode = "overwrite",
    as_of: date | None = None,
    console_rows: int = PREVIEW_ROWS,
) -> None:
    """Preview and export the table, excluding rows dated after ``as_of`` if it is set.

    ``overwrite`` mode is idempotent. In ``append`` mode every run adds another copy of each row and
    leaves existing files unchanged.
    """
    df = table.read()
    if as_of is not None:
        df = df.filter(F.col("updated_at").isNull() | (F.col("updated_at") <= as_of))
    if console_rows:
        show_preview(df, console_rows)
    target.write(df, mode)


def export_changed_dates(
    table: KeyedTable, target: DatePartitionedFolder
) -> list[date | None]:
    """Overwrite only the partitions with new rows since the last run and return their dates.

    Stored rows are immutable, so a partition has changed if and only if its row count has. Counts
    are saved alongside the export after its files are written, so if a run fails before then, the
    next run exports those partitions again.
    """
    exported_counts = VersionedTable(
        target.spark, f"{target.path}/.counts", _DATE_COUNT_SCHEMA
    )
    df = table.read()
    counts_df = materialize(df.groupBy("updated_at").count())
    changed_dates = collect_distinct_dates(
        counts_df.subtract(exported_counts.read()), "updated_at"
    )
    if changed_dates:
        target.write(df.filter(is_in_dates("updated_at", changed_dates)))
        exported_counts.replace(counts_df)
    return changed_dates
