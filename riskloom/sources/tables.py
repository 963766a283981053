"""Schemas and readers for a data directory, which holds one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

# The features of the core export, in model input order.
CORE_FEATURES = (
    "age",
    "ptgender",
    "pteducat",
    "adas13",
    "moca",
    "cdrsb",
    "faq",
    "apoe4_count",
    "gdtotal",
)

# The columns of a clinic visit record and their Spark types.
VISIT_TYPES = {
    "rid": "bigint",
    "viscode": "string",
    "examdate": "string",
    "diagnosis": "string",
    **{name: "string" if name == "ptgender" else "double" for name in CORE_FEATURES},
}

# Schemas of the tables that are also read as streams. Timestamps are UTC, stored without a time zone.
FEED_SCHEMAS = {
    "incoming_visits": (
        "message_id bigint, row_id bigint, recorded_at timestamp_ntz, sent_at timestamp_ntz, "
        + ", ".join(f"{name} {data_type}" for name, data_type in VISIT_TYPES.items())
    ),
    "outcome_reports": "report_id bigint, row_id bigint, target_2yr double, reported_at timestamp_ntz",
    "holdout_scores": (
        "run_id bigint, model string, row_id bigint, label int, prediction int, score double, "
        "scored_at timestamp_ntz"
    ),
}

# A backlog is processed in micro-batches of this many input bytes per core.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream, which also picks up files added later."""
    reader = spark.readStream.schema(FEED_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )
    # The file source requires a directory or a glob; the braces make the path a glob, so a single file works too.
    return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")


def batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
