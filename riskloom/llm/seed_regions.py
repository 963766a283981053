"""Build the initial regions for the Jaccard similarity join.

Unrelated texts are all at distance 1 from each other, so the triangle inequality cannot separate them
and pivots sampled from the whole corpus would replicate each text to every region. The initial pivots
are therefore chosen by prefix filtering. Similar sets share shingles in their prefixes (Chaudhuri et al.,
2006; Wang et al., 2012), so each set is assigned to regions by its prefix shingles, using the smallest
`doc_id` that contains each shingle as the pivot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.shingles import Similarity
from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.operators.joins import LARGE_SIZE_BYTES, lookup
from riskloom.sources.scratch import Workspace

# A shingle that occurs in more prefixes than this does not seed a region. Sets that rely on such frequent
# shingles get new prefixes, ordered by each shingle's actual document frequency among those sets.
MAX_HOLDERS = 64

# Regions with up to this many members are too cheap to be worth merging with overlapping regions.
SMALL_REGION = 64


def seed_regions(
    texts: DataFrame, prefixes: DataFrame, similarity: Similarity, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Assign shingle sets to regions so that every similar pair shares at least one region.

    `prefixes` contains the sketches of the distinct shingle sets of `texts`.

    Returns the members (`region`, `doc_id`, `size`, `oddity`) and their full sets (`doc_id`, `shingles`).
    `oddity` is an upper bound on the number of shingles unique to a set; a low value indicates a good pivot.
    """
    candidates = workspace.store(_find_candidates(prefixes, workspace))
    candidate_ids = candidates.select("doc_id", "in_crowd")
    candidate_texts = bloom_filtered_lookup(texts, candidate_ids, ["doc_id"]).distinct()
    sketches = candidate_texts.select(
        "doc_id", "in_crowd", similarity.sketch("text", whole=True).alias("set")
    )
    sets = workspace.store(sketches.select("doc_id", "in_crowd", "set.*"))

    assignments = candidates.select(
        "doc_id", "size", col("size").alias("oddity"), "pivots"
    )
    if not candidate_ids.filter("in_crowd").isEmpty():
        assignments = assignments.unionByName(
            _find_rarest_shingle_pivots(sets.filter("in_crowd"), similarity, workspace)
        )
    members = assignments.withColumn("region", explode("pivots")).groupBy(
        "region", "doc_id"
    )
    members = workspace.store(
        members.agg(F.max("size").alias("size"), F.min("oddity").alias("oddity"))
    )
    return _deduplicate_regions(members, workspace), sets.select("doc_id", "shingles")


def _find_candidates(prefixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the sets with enough shared prefix shingles to have a match, with `pivots` and an `in_crowd` flag.

    Similar sets have `needed` prefix shingles in common, but one is enough to put them in the same region.
    After allowing for its frequent shingles, each set can therefore skip just under half of that number,
    and it skips the pivots with the lowest support. These are mostly chance matches, which would otherwise
    replicate it to many regions. `in_crowd` flags the sets that rely on frequent shingles.
    """
    shared = _add_shared_shingle_stats(
        prefixes.select("doc_id", explode("shingles").alias("shingle")), workspace
    )
    support = shared.groupBy(
        "doc_id", when(col("holders") <= MAX_HOLDERS, col("pivot")).alias("pivot")
    ).count()
    thresholds = prefixes.groupBy("doc_id").agg(
        F.min("needed").alias("needed"), F.max("size").alias("size")
    )
    is_frequent = isnull("pivot")
    count = col("count")
    min_shared = col("needed")
    doc_window = Window.partitionBy("doc_id")
    budget_used = F.sum(when(is_frequent, count).otherwise(2 * count)).over(
        doc_window.orderBy(~is_frequent, count, "pivot")
    )
    return (
        support.join(thresholds, "doc_id")
        .withColumn(
            "essential", least(F.sum(count).over(doc_window), budget_used) >= min_shared
        )
        .filter("essential")
        .groupBy("doc_id", "size")
        .agg(
            collect_list("pivot").alias("pivots"),
            bool_or(is_frequent).alias("in_crowd"),
        )
    )


def _add_shared_shingle_stats(
    df: DataFrame, workspace: Workspace, *extra_aggs: Column
) -> DataFrame:
    """Keep rows with a repeated `shingle`, adding its count (`holders`), minimum id (`pivot`) and `extra_aggs`."""
    stats = df.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("pivot"), *extra_aggs
    )
    shared_stats = workspace.store(stats.filter(col("holders") > 1))
    return lookup(
        df,
        shared_stats,
        ["shingle"],
        table_bytes=LARGE_SIZE_BYTES,
        counted_in="holders",
    )


def _find_rarest_shingle_pivots(
    sets: DataFrame, similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Return the `pivots` of the shingles that could be the rarest one a set shares with a similar set.

    Applies positional filtering (Xiao et al., 2008): the shingle and those after it must be enough to reach
    the overlap required by the smallest set that contains it.
    """
    size = col("size")
    percent = similarity.percent
    shared_count = F.size("rarest_first")

    def passes_positional_filter(shingle: Column, index: Column) -> Column:
        min_match_size = greatest(shingle.smallest, ceil(size * percent / 100))
        return (shared_count - index).cast("long") * (100 + percent) >= percent * (
            size + min_match_size
        )

    variant = xxhash64("set_hash").alias("variant")
    exploded = sets.select(
        "doc_id", "size", variant, explode("shingles").alias("shingle")
    )
    shared = _add_shared_shingle_stats(
        exploded, workspace, F.min("size").alias("smallest")
    )
    rarest_first = sort_array(
        collect_list(struct("holders", "shingle", "pivot", "smallest"))
    )
    sorted_sets = shared.groupBy("doc_id", "size", "variant").agg(
        rarest_first.alias("rarest_first")
    )
    pivots = array_distinct(F.filter("rarest_first", passes_positional_filter)["pivot"])
    return sorted_sets.select(
        "doc_id", "size", (size - shared_count).alias("oddity"), pivots.alias("pivots")
    )


def _deduplicate_regions(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop single-member regions, deduplicate regions with identical members, and merge overlapping ones."""
    signature = {
        "members": F.count("*"),
        "first": F.min("doc_id"),
        "last": F.max("doc_id"),
        "checksum": bit_xor(xxhash64("doc_id")),
    }
    regions = members.groupBy("region").agg(
        *(expr.alias(name) for name, expr in signature.items())
    )
    unique_regions = (
        regions.filter(col("members") > 1)
        .groupBy(*signature)
        .agg(F.min("region").alias("region"))
    )
    unique_regions = workspace.store(unique_regions.select("region", "members"))
    deduped = lookup(members, unique_regions, ["region"], counted_in="members")
    is_large = col("members") > SMALL_REGION
    if unique_regions.filter(is_large).count() < 2:
        return deduped.drop("members")
    return (
        deduped.filter(~is_large)
        .drop("members")
        .unionByName(
            _merge_overlapping_regions(
                workspace.store(deduped.filter(is_large)), workspace
            )
        )
    )


def _merge_overlapping_regions(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge each family of overlapping regions when doing so reduces the number of pairs to compare.

    Pages built from one template each belong to many regions, and a pair is compared in every region it
    shares. Each set votes for its largest region, and regions with the same top-voted region form a family,
    so a few shared sets do not chain two clusters together. Merging preserves every pair of the original regions.
    """
    size = col("members").cast("double")
    largest_region = F.max(struct("members", "region")).over(
        Window.partitionBy("doc_id")
    )["region"]
    votes = (
        members.withColumn("family", largest_region)
        .groupBy("region", "members", "family")
        .count()
    )
    top_family = max_by("family", struct("count", "family")).alias("family")
    families = workspace.store(votes.groupBy("region", "members").agg(top_family))
    family_members = lookup(
        members.drop("members"), families, ["region"], counted_in="members"
    )
    merged_sizes = family_members.groupBy("family").agg(
        count_distinct("doc_id").alias("members")
    )
    unmerged_costs = families.groupBy("family").agg(F.sum(size * size).alias("pairs"))
    merge_flags = merged_sizes.join(unmerged_costs, "family").select(
        "family", (size * size < col("pairs")).alias("saves")
    )
    target = (
        when(col("saves"), xxhash64("family", lit("union")))
        .otherwise(col("region"))
        .alias("target")
    )
    region_mapping = workspace.store(
        lookup(families, workspace.store(merge_flags), ["family"]).select(
            "region", "members", target
        )
    )
    remapped = lookup(
        members.drop("members"), region_mapping, ["region"], counted_in="members"
    )
    merged = remapped.groupBy(col("target").alias("region"), "doc_id")
    return workspace.store(
        merged.agg(F.max("size").alias("size"), F.min("oddity").alias("oddity"))
    )
