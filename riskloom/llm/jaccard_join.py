"""Exact metric-space Jaccard self-join on word-shingle sets, and near-duplicate grouping.

Documents with identical sets are deduplicated first. `seed_regions` finds pivots and their regions,
and `region_join` partitions the regions into Voronoi cells until all similar pairs are found.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    min_by,
    struct,
    to_json,
    when,
)

from riskloom.llm.batches import limit_arrow_batch_size
from riskloom.llm.columns import pack_row, unpack_row
from riskloom.llm.components import connected_components
from riskloom.llm.region_join import RegionJoin
from riskloom.llm.seed_regions import seed_regions
from riskloom.llm.shingles import Similarity
from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.operators.joins import lookup
from riskloom.sources.scratch import Workspace, materialize


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns the pairs of representatives (`doc_id` < `other_id`) and, per input row, `doc_id`, `n_shingles`
    and `representative_id`: the smallest id with the same non-empty set, defaulting to the row's own id.
    """
    with Workspace(docs.sparkSession) as workspace:
        pairs, membership = _similarity_join(
            docs, similarity, workspace, every_link=True
        )
        ordered = pairs.select(
            least(*pairs.columns).alias("doc_id"),
            greatest(*pairs.columns).alias("other_id"),
        )
        return materialize(ordered.distinct()), materialize(membership)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null texts and texts with no words match nothing. Rows with a null `doc_id` also match nothing and get
    a null component. Rows that share a `doc_id` form one node with the edges of all their texts. Empty input
    produces no rows. Each text must fit in a single task.
    """
    with Workspace(docs.sparkSession) as workspace:
        pairs, membership = _similarity_join(
            docs, similarity, workspace, every_link=False
        )
        components = connected_components(
            pairs.union(membership.select("doc_id", "representative_id"))
        )
        joined = lookup(membership, components, ["doc_id"], "left")
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return materialize(joined.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first row per near-duplicate group, ordered by `doc_id`, then text. Rows with a null id are all kept."""
    groups = find_near_duplicate_groups(docs, similarity).dropna()
    id_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("leads")
    ).count()
    duplicate_ids = materialize(id_counts.filter(~col("leads") | (col("count") > 1)))
    joined = bloom_filtered_lookup(
        pack_row(docs, doc_id=col("doc_id").cast("long")),
        duplicate_ids,
        ["doc_id"],
        "left",
    )
    deduplicated = joined.filter(isnull("leads")).select("row")
    if not duplicate_ids.filter("leads").isEmpty():
        first_row = min_by("row", struct("row.text", to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            joined.filter("leads").groupBy("doc_id").agg(first_row).select("row")
        )
    return unpack_row(deduplicated)


def _similarity_join(
    docs: DataFrame, similarity: Similarity, workspace: Workspace, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    sketched = texts.select(
        "doc_id", similarity.sketch("text", whole=False).alias("set")
    )
    sketches = workspace.store(sketched.select("doc_id", "set.*"))
    set_counts = sketches.groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    rows = lookup(
        sketches,
        workspace.store(set_counts.filter(col("copies") > 1)),
        ["set_hash"],
        "left",
        counted_in="copies",
    )
    is_matchable = (col("size") > 0) & col("doc_id").isNotNull()
    rows = rows.withColumn(
        "representative_id", coalesce(when(is_matchable, col("first_id")), "doc_id")
    )
    prefixes = rows.filter(is_matchable & (col("doc_id") == col("representative_id")))
    region_members, full_sets = seed_regions(texts, prefixes, similarity, workspace)
    pairs = RegionJoin(full_sets, similarity, every_link, workspace).links(
        region_members
    )
    return pairs, rows.select(
        "doc_id", col("size").alias("n_shingles"), "representative_id"
    )
