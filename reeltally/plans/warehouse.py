"""Plans that export the keyed table and publish it as a warehouse table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.jobs import daily, export, maintenance, warehouse
from reeltally.operators.export_lines import parse_export_lines, rejoin_split_records
from reeltally.operators.messages import decode_snapshots
from reeltally.operators.pruning import collect_distinct_dates, is_in_dates
from reeltally.plans.workspace import (
    copy_keyed_table,
    create_scratch_topic,
    create_scratch_warehouse,
)
from reeltally.reports import exports
from reeltally.schemas import STORED_COLUMNS
from reeltally.scratch import new_scratch_path
from reeltally.sources.catalog import WarehouseTable
from reeltally.sources.console import show_preview
from reeltally.sources.dated_folders import DatePartitionedFolder
from reeltally.sources.keyed_tables import FolderTable
from reeltally.sources.tables import read_table, get_table_path

WEEKLY_EXPORTS = (date(2024, 3, 1), date(2024, 3, 8), date(2024, 3, 15))


def _open_keyed_table(spark: SparkSession, data_dir: str) -> FolderTable:
    return FolderTable(spark, get_table_path(data_dir, "stored_videos"))


def _publish_export(spark: SparkSession, data_dir: str) -> WarehouseTable:
    table = create_scratch_warehouse(spark)
    export.export_table(_open_keyed_table(spark, data_dir), table.files, console_rows=0)
    warehouse.publish_export(table.files, table)
    return table


def export_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed table as date-partitioned CSV twice to the same path, and read it back."""
    target = DatePartitionedFolder(spark, new_scratch_path(spark, "export"))
    export.export_table(_open_keyed_table(spark, data_dir), target)
    export.export_table(_open_keyed_table(spark, data_dir), target, console_rows=0)
    return target.read()


def export_append_runs(
    spark: SparkSession, data_dir: str, export_dates: tuple[date, ...] = WEEKLY_EXPORTS
) -> DataFrame:
    """Export in append mode as of each date, and return distinct rows with a ``copies`` count.

    Append mode never modifies existing files, but writes the whole table again on every run.
    """
    target = DatePartitionedFolder(spark, new_scratch_path(spark, "export"))
    for as_of in export_dates:
        export.export_table(
            _open_keyed_table(spark, data_dir), target, "append", as_of, console_rows=0
        )
    return target.read().groupBy(*STORED_COLUMNS).agg(F.count("*").alias("copies"))


def export_changed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed table, backfill the topic's new videos, and re-export changed partitions.

    Returns the warehouse's totals per date, and whether the second export rewrote that partition.
    """
    keyed_table = copy_keyed_table(spark, data_dir, by_date=True)
    warehouse_table = create_scratch_warehouse(spark)
    export.export_changed_dates(keyed_table, warehouse_table.files)
    warehouse_table.register()

    maintenance.backfill(
        decode_snapshots(read_table(spark, data_dir, "topic_messages")), keyed_table
    )
    rewritten_dates = export.export_changed_dates(keyed_table, warehouse_table.files)
    warehouse_table.refresh()

    original_rows = (
        _open_keyed_table(spark, data_dir)
        .read()
        .select("updated_at", F.lit(True).alias("is_old"))
    )
    video_count = F.count("video_id")
    return (
        warehouse_table.read()
        .unionByName(original_rows, allowMissingColumns=True)
        .groupBy("updated_at")
        .agg(
            video_count.alias("videos"),
            (video_count - F.count("is_old")).alias("new_videos"),
            F.sum("views").alias("views"),
        )
        .withColumn(
            "rewritten",
            F.coalesce(is_in_dates("updated_at", rewritten_dates), F.lit(False)),
        )
    )


def warehouse_select_all(
    spark: SparkSession, data_dir: str, registered_on: date = date(2024, 2, 1)
) -> DataFrame:
    """Register the initial partitions as an external table, add the rest, and return all rows."""
    stored_videos = read_table(spark, data_dir, "stored_videos")
    table = create_scratch_warehouse(spark)
    is_before_registration = F.col("updated_at") < registered_on
    table.files.write(stored_videos.filter(is_before_registration))
    table.register()
    table.files.write(
        stored_videos.filter(~is_before_registration | F.col("updated_at").isNull())
    )
    table.refresh()
    df = table.read()
    show_preview(df)
    return df


def warehouse_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2024, 2, 1),
    last_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Query the warehouse with SQL for totals and the most viewed video on each date in a range.

    Partitions outside the range are pruned.
    """
    return warehouse.daily_totals(
        _publish_export(spark, data_dir), first_date, last_date
    )


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an export and return its column and storage metadata from the catalog."""
    return _publish_export(spark, data_dir).describe()


def copy_export_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the keyed table as CSV, and copy the export to a separate Parquet warehouse table."""
    csv_export = DatePartitionedFolder(spark, new_scratch_path(spark, "export"))
    export.export_table(_open_keyed_table(spark, data_dir), csv_export, console_rows=0)
    table = create_scratch_warehouse(spark, file_format="parquet")
    warehouse.publish_export(csv_export, table)
    return table.read()


def publish_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical export lines into the warehouse twice, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "export_lines")
    table = create_scratch_warehouse(spark)
    quarantine_path = new_scratch_path(spark, "quarantine")
    warehouse.publish_lines(lines, table, quarantine_path)
    warehouse.publish_lines(lines, table, quarantine_path)
    return table.read()


def warehouse_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact historical exports into a Parquet table of each video's latest row, and return it.

    ``copies`` is the number of valid lines the row replaces. Malformed lines are quarantined.
    """
    table = create_scratch_warehouse(
        spark, file_format="parquet", schema=warehouse.COMPACTED_VIDEO_SCHEMA
    )
    lines = read_table(spark, data_dir, "export_lines")
    warehouse.compact_lines(lines, table, new_scratch_path(spark, "quarantine"))
    return table.read().select(*STORED_COLUMNS, "copies")


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that are ``not_exported``, ``not_stored`` or ``different`` in the exports.

    ``differing`` lists the columns that differ between the latest exported line and the table.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return exports.reconcile(read_table(spark, data_dir, "stored_videos"), lines)


def export_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each historical export run and flag incomplete runs."""
    return exports.audit_export_runs(read_table(spark, data_dir, "export_lines"))


def recover_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover exported records that were split across two lines by a newline in the title."""
    return rejoin_split_records(
        parse_export_lines(read_table(spark, data_dir, "export_lines"))
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each input run date, oldest first, and return the warehouse table."""
    playlist_pages = read_table(spark, data_dir, "playlist_pages")
    video_pages = read_table(spark, data_dir, "video_pages")
    locations = daily.OutputLocations(
        topic=create_scratch_topic(spark),
        table=copy_keyed_table(spark, data_dir, by_date=True),
        warehouse=create_scratch_warehouse(spark),
        state_folder=new_scratch_path(spark, "daily"),
    )
    run_dates = collect_distinct_dates(playlist_pages, "run_date")
    for run_date in run_dates:
        daily.run_day(run_date, playlist_pages, video_pages, locations)
    return (
        locations.warehouse if run_dates else _publish_export(spark, data_dir)
    ).read()
