"""Join texts to a sparse lookup table, using a Bloom filter to avoid shuffling unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm.bloom import BlockedBloomFilter, estimate_filter_bytes
from riskloom.operators import joins

# Gives a false positive rate of about 3%.
BITS_PER_KEY = 8


def bloom_filtered_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide `df` to a materialized `lookup_df`, returning the same rows as `joins.lookup`.

    The first join key must have the same type on both sides. If `lookup_df` is too large to broadcast, a
    Bloom filter on that key is broadcast instead, and only the rows that pass it are shuffled. A left join
    then scans `df` twice. Above about 19 million keys the filter is also too large to broadcast, and all
    rows are shuffled.
    """
    size_bytes = joins.measure(lookup_df)
    if (
        size_bytes <= joins.BROADCAST_BYTES
        or estimate_filter_bytes(lookup_df.count(), BITS_PER_KEY)
        > joins.BROADCAST_BYTES
    ):
        return joins.lookup(df, lookup_df, keys, how, size_bytes)
    probed = BlockedBloomFilter.build(lookup_df, keys[0], BITS_PER_KEY).probe(
        df, keys[0], "_possible"
    )
    joined = joins.lookup(probed.filter("_possible"), lookup_df, keys, how, size_bytes)
    if how == "left":
        joined = joined.unionByName(
            probed.filter(~col("_possible")), allowMissingColumns=True
        )
    return joined.drop("_possible")
