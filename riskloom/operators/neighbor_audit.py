"""Measure approximate nearest neighbour recall against an exact search that takes a single scan."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from riskloom.functions.arrays import to_list_array, to_matrix
from riskloom.operators.cells import CellSearch
from riskloom.operators.neighbors import EXACT_REACH, DEFAULT_NEIGHBORS
from riskloom.operators.splitting import sample_rows
from riskloom.presets import SEED
from riskloom.sources.scratch import materialize

# At this sample size, the standard error is at most about 0.004 for a recall of 0.9 or higher.
AUDIT_ROWS = 6_000

# Absolute tolerance for treating two distances as equal.
TOLERANCE = 1e-6


def audit_recall(
    df: DataFrame,
    pairs_df: DataFrame,
    k: int = DEFAULT_NEIGHBORS,
    sample_size: int = AUDIT_ROWS,
    seed: int = SEED,
) -> float:
    """Return the fraction of pairs whose `neighbor_id` is within the exact k-th neighbour distance of `row_id`.

    Both IDs reference rows of `df`, which must have `features`. Each row has at most `k` distinct neighbours,
    and duplicate pairs are all counted. Recall is measured on `sample_size` query rows, so it is exact
    when there are no more rows than that. Returns 1 if there are no pairs.
    """
    df = df.select("row_id", "features")
    pair_counts_df = materialize(pairs_df.groupBy("row_id", "neighbor_id").count())
    sampled_ids_df = broadcast(
        sample_rows(
            pair_counts_df.select("row_id").distinct(), sample_size, seed
        ).select("row_id")
    )
    queries_df = materialize(df.join(sampled_ids_df, "row_id"))
    if queries_df.isEmpty():
        return 1.0
    sampled_pairs_df = pair_counts_df.join(
        broadcast(queries_df.join(_exact_kth_distances(df, queries_df, k), "row_id")),
        "row_id",
    )
    pair_features_df = df.toDF("neighbor_id", "neighbor").join(
        broadcast(materialize(sampled_pairs_df)), "neighbor_id"
    )
    squared_diffs = zip_with("features", "neighbor", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    is_hit = distance <= col("reach") + TOLERANCE
    hits, total = pair_features_df.agg(
        F.sum(col("count") * is_hit.cast("int")), F.sum("count")
    ).first()
    return hits / total


def _exact_kth_distances(df: DataFrame, queries_df: DataFrame, k: int) -> DataFrame:
    """Compute each query's distance to its k-th nearest other row, broadcasting queries to avoid shuffling `df`."""
    query_table = queries_df.toArrow()
    broadcast_queries = df.sparkSession.sparkContext.broadcast(
        (query_table["row_id"].to_numpy(), to_matrix(query_table["features"]))
    )

    # Search for k + 1 neighbours because each query also matches itself.
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = broadcast_queries.value
        sq_distances = np.full((len(ids), k + 1), np.inf)
        for batch in batches:
            search = CellSearch(
                batch["row_id"].to_numpy(),
                to_matrix(batch["features"]),
                k + 1,
                EXACT_REACH,
            )
            sq_distances = np.sort(
                np.hstack(
                    [sq_distances, search.nearest(points, sq_distances[:, -1]).squared]
                )
            )[:, : k + 1]
        yield pa.record_batch(
            {"row_id": ids.astype(np.int64), "squared": to_list_array(sq_distances)}
        )

    return (
        df.mapInArrow(search_partition, "row_id bigint, squared array<double>")
        .withColumn("squared", explode("squared"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("row_id").orderBy("squared"))
        )
        .filter(col("place") == k + 1)
        .select("row_id", sqrt("squared").alias("reach"))
    )
