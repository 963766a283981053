from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskloom.llm.sparse_join import bloom_filtered_lookup
from riskloom.operators import joins
from tests.llm.rows import make_documents_df

RECORDS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(3000)),
    (None, "no id"),
    (30, None),
    (30, None),
]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "joined_rows"),
    [(2**20, [len(RECORDS)]), (2_000, range(302, 500)), (100, [len(RECORDS)])],
    ids=["table broadcast", "filter broadcast", "all shuffled"],
)
def test_bloom_filtered_lookup_matches_plain_join(
    spark, monkeypatch, how, limit, joined_rows
):
    docs = make_documents_df(spark, RECORDS)
    lookup_df = spark.range(0, 4000, 10).select(col("id").alias("doc_id"), "id")
    row_counts, original_lookup = [], joins.lookup

    def lookup_spy(df, *args):
        row_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "lookup", lookup_spy)
    result_df = bloom_filtered_lookup(docs, lookup_df, ["doc_id"], how)
    expected_df = docs.join(lookup_df, "doc_id", how)
    assert result_df.dtypes == expected_df.dtypes
    assert Counter(result_df.collect()) == Counter(expected_df.collect())
    assert sum(row_counts) in joined_rows
