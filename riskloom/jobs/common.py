"""Helpers shared by the job modules."""

from contextlib import AbstractContextManager
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.labels import filter_labelled
from riskloom.plans.training_set import Cohort, select_features
from riskloom.presets import BASIC, EXTENDED
from riskloom.sources.folders import Location
from riskloom.sources.releases import Releases
from riskloom.sources.scratch import scratch_path
from riskloom.sources.tables import read_table


def resolve_output_location(spark: SparkSession, output: str | None) -> Location:
    return Location(spark, output or scratch_path(spark, "output"))


def publish_version(
    spark: SparkSession, output: str | None, name: str
) -> AbstractContextManager[Location]:
    """Publish the files written in the `with` block as a new version of `name`. Earlier versions are retained."""
    return Releases(resolve_output_location(spark, output) / name).publish()


def load_core_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    """Load the labelled visits from `core_visits`, cleaned with the basic preset."""
    return Cohort.from_visits(read_table(spark, data_dir, "core_visits"), BASIC)


def load_labelled_wide_visits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the uncleaned labelled visits from `extended_visits` and their feature names."""
    visits = read_table(spark, data_dir, "extended_visits")
    return filter_labelled(visits), select_features(visits, EXTENDED)


def get_reference_sql(job_name: str) -> str:
    """Return the reference DuckDB query that tests use to verify the job's result on the same tables."""
    return (files("riskloom.jobs") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
