"""Jobs that ingest uploaded exports, corrections and late-arriving labels into the visit tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.common import resolve_output_location
from riskloom.operators.frames import spread
from riskloom.operators.revisions import align_labels
from riskloom.presets import TARGET
from riskloom.sources import csv_exports
from riskloom.sources.csv_files import number_lines, scan_lines
from riskloom.sources.export_store import ExportStore
from riskloom.sources.tables import VISIT_TYPES, read_table
from riskloom.sources.visit_store import VisitStore


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the target column, expected features, malformed lines and valid labels."""
    return csv_exports.validate(read_table(spark, data_dir, "export_lines"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types, to find numeric columns that invalid values turn into strings."""
    return csv_exports.infer_types(spread(read_table(spark, data_dir, "export_lines")))


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load uploaded files with differing headers into one typed table, quarantining invalid files and lines.

    Files are read from `csv_folder` if given, otherwise from the `export_lines` table.
    """
    if csv_folder:
        lines = number_lines(scan_lines(spark.read, csv_folder))
    else:
        lines = spread(read_table(spark, data_dir, "export_lines"))
    store = ExportStore(resolve_output_location(spark, output))
    store.ingest(lines)
    return store.visits()


def merge_visit_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected visits into the stored visit table, which is initialized from the core export."""
    store = VisitStore(resolve_output_location(spark, output))
    store.start_from(read_table(spark, data_dir, "core_visits"))
    store.merge(read_table(spark, data_dir, "incoming_visits"))
    return store.records().select(
        "row_id", "action", "message_id", *VISIT_TYPES, TARGET
    )


def align_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exported visit to its current label in the outcome reports, which arrive separately and may be revised."""
    return align_labels(
        read_table(spark, data_dir, "core_visits"),
        read_table(spark, data_dir, "outcome_reports"),
    )
