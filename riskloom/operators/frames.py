"""Helpers for creating, reshaping and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Record values may be columns or literals."""
    records = list(records)
    values = (lit(record[name]) for record in records for name in records[0])
    return stack(lit(len(records)), *values).alias(*records[0])


def explode_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Explode `features` into one row per element, replacing it with `feature_no`, `value` and `feature`."""
    # Plain posexplode adds a filter for empty arrays, which would evaluate the array twice.
    exploded_df = df.select(
        "*", posexplode_outer("features").alias("feature_no", "value")
    ).drop("features")
    return exploded_df.withColumn(
        "feature", lit(list(feature_names))[col("feature_no")]
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use for compute-heavy stages."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialized input only if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)
