from itertools import combinations
from random import Random

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from riskloom.llm.pigeonhole import compute_partition_signatures
from riskloom.llm.region_join import RegionJoin
from riskloom.llm.shingles import Similarity
from riskloom.llm.voronoi import PivotDistances, find_region_links
from riskloom.operators.frames import create_small_df
from riskloom.sources.scratch import Workspace
from tests.helpers import assert_same_rows, duckdb_over
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    with_clashing_columns,
)


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def brute_force_links(texts, similarity):
    shingle_sets = enumerate(get_shingles(text, similarity.words) for text in texts)
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def connected_component_ids(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        for node in (merged := components[left] | components[right]):
            components[node] = merged
    return [min(component) for component in components]


def make_overlapping_texts(count, seed=1):
    """Return shuffled, overlapping excerpts of one text, forming a chain where only nearby excerpts are similar."""
    rng = Random(seed)
    source = generate_words(rng, 2 * count + 60)
    return [
        " ".join(source[start : start + 60])
        for start in rng.sample(range(2 * count), count)
    ]


def make_near_duplicate_texts():
    """Return near-duplicates around the threshold, similarity chains, exact duplicates and short boilerplate-heavy texts."""
    rng = Random(2)
    source = generate_words(rng, 120)
    boilerplate = generate_words(rng, 40)
    texts = [replace_random_words(rng, source, rng.randrange(5)) for _ in range(130)]
    texts += [boilerplate + generate_words(rng, rng.randrange(30)) for _ in range(100)]
    texts += [generate_words(rng, rng.randrange(8), 2) for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        *make_overlapping_texts(60),
        " ".join(source).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("riskloom.llm.region_join.TASK_WEIGHT", 80_000)


def test_voronoi_partitioning_finds_all_pairs_with_fewer_comparisons(monkeypatch):
    texts = make_overlapping_texts(600)
    similarity = Similarity(3, 90)
    comparisons = []
    original = PivotDistances.between

    def between_spy(sets, pivots, similarity):
        comparisons.append(len(sets) * len(pivots))
        return original(sets, pivots, similarity)

    monkeypatch.setattr(PivotDistances, "between", between_spy)
    shingle_sets = similarity.shingle_sets([text.encode() for text in texts])
    pairs = np.concatenate(
        list(
            find_region_links(
                shingle_sets, np.ones(len(shingle_sets), bool), similarity
            )
        )
    )
    assert {
        (min(pair), max(pair)) for pair in pairs.tolist() if pair[0] != pair[1]
    } == brute_force_links(texts, similarity)
    assert sum(comparisons) < 0.7 * len(texts) ** 2 / 2


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(1, 50)], ids=str)
@pytest.mark.parametrize("homes", [1, 16, 17, 150, 1_000])
def test_tile_join_finds_all_pairs_between_left_and_right_sides(similarity, homes):
    texts = [
        text
        for text in make_near_duplicate_texts()
        if get_shingles(text, similarity.words)
    ]
    shingle_sets = similarity.shingle_sets([text.encode() for text in texts])
    batches = find_region_links(
        shingle_sets, np.arange(len(shingle_sets)) < homes, similarity, only_across=True
    )
    actual = {
        (min(pair), max(pair))
        for pairs in batches
        for pair in pairs.tolist()
        if pair[0] != pair[1]
    }
    similar_pairs = brute_force_links(texts, similarity)
    assert (
        {(left, right) for left, right in similar_pairs if left < homes <= right}
        <= actual
        <= similar_pairs
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)], ids=str
)
def test_similar_pairs_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    pairs, membership = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), similarity
    )
    sets = [get_shingles(text, similarity.words) for text in texts]
    rep_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert sorted(membership.collect()) == [
        (i, len(shingles), rep_ids[i]) for i, shingles in enumerate(sets)
    ]
    assert sorted(pairs.collect()) == sorted(
        pair
        for pair in brute_force_links(texts, similarity)
        if set(pair) <= set(rep_ids)
    )


def test_groups_match_brute_force_when_regions_exceed_task_size(
    spark, as_if_large, small_tasks
):
    texts = make_near_duplicate_texts()
    similarity = Similarity(3, 90)
    groups = (
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), similarity
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == connected_component_ids(
        len(texts), brute_force_links(texts, similarity)
    )


def test_splitting_large_region_across_tasks_preserves_all_pairs(spark, small_tasks):
    texts = make_overlapping_texts(200)
    similarity = Similarity(3, 90)
    sketches = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", similarity.sketch("text", whole=True).alias("set")
    )
    with Workspace(spark) as workspace:
        shingle_sets = workspace.store(
            sketches.select("doc_id", "set.size", "set.shingles")
        )
        members = shingle_sets.selectExpr(
            "0L AS region", "doc_id", "size", "size AS oddity"
        )
        pairs = RegionJoin(
            shingle_sets.drop("size"), similarity, True, workspace
        ).links(members)
        assert {tuple(sorted(pair)) for pair in pairs.collect()} == brute_force_links(
            texts, similarity
        )


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = Random(5)
    comparisons = spark.sparkContext.accumulator(0)
    original = PivotDistances.between
    source = generate_words(rng, 200)
    texts = [
        " ".join(replace_random_words(rng, source, doc_id % 8))
        for doc_id in range(8_000)
    ]

    def between_spy(sets, pivots, similarity):
        comparisons.add(len(sets) * len(pivots))
        return original(sets, pivots, similarity)

    monkeypatch.setattr(PivotDistances, "between", between_spy)
    groups = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), Similarity(3, 90)
    )
    expected_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if brute_force_links([texts[0], text], Similarity(3, 90))
    }
    assert {
        row.doc_id for row in groups.filter("component_id = 0").collect()
    } == expected_ids
    assert len(expected_ids) < comparisons.value < 200 * len(texts)


@pytest.mark.parametrize(
    ("similarity", "differing_slots", "share_of_pairs"),
    [(Similarity(3, 90), 3, 0.5), (Similarity(5, 80), 4, 1.1)],
)
def test_templated_pages_are_grouped_exactly_without_redundant_comparisons(
    spark, monkeypatch, similarity, differing_slots, share_of_pairs
):
    num_docs = 4_000
    comparisons = spark.sparkContext.accumulator(0)
    original = PivotDistances.between
    slot_values = np.random.default_rng(6).integers(4, size=(num_docs, 20))
    for source_id in range(0, 400, 2):
        slot_values[source_id + 1, source_id % 5 :] = slot_values[
            source_id, source_id % 5 :
        ]
    texts = [
        " ".join(f"w{i}-{slots[i // 10] if i % 10 == 5 else ''}" for i in range(200))
        for slots in slot_values
    ]

    def between_spy(sets, pivots, similarity):
        comparisons.add(len(sets) * len(pivots))
        return original(sets, pivots, similarity)

    monkeypatch.setattr(PivotDistances, "between", between_spy)
    groups = (
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), similarity
        )
        .orderBy("doc_id")
        .collect()
    )
    # Every slot appears in the same number of shingles, so the count of differing slots determines whether pages match.
    match_masks = (
        (slot_values != slots).sum(1) <= differing_slots for slots in slot_values
    )
    edges = [
        (left, right)
        for left, mask in enumerate(match_masks)
        for right in np.flatnonzero(mask)
    ]
    assert [row.component_id for row in groups] == connected_component_ids(
        num_docs, edges
    )
    assert comparisons.value < share_of_pairs * num_docs * (num_docs - 1) / 2


def test_merging_regions_preserves_all_pairs(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("riskloom.llm.seed_regions.SMALL_REGION", 2)
    texts = make_near_duplicate_texts()
    similarity = Similarity(5, 80)
    pairs, membership = find_similar_pairs(
        make_documents_df(spark, enumerate(texts)), similarity
    )
    rep_ids = {row.representative_id for row in membership.collect()}
    assert sorted(pairs.collect()) == sorted(
        pair for pair in brute_force_links(texts, similarity) if set(pair) <= rep_ids
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)], ids=str
)
def test_similar_sets_share_a_partition_signature(similarity):
    texts = [
        text
        for text in make_near_duplicate_texts()
        if get_shingles(text, similarity.words)
    ]
    shingle_sets = similarity.shingle_sets([text.encode() for text in texts])
    signatures = compute_partition_signatures(
        shingle_sets, shingle_sets[:16], max(map(len, shingle_sets)), similarity
    )
    assert all(
        (signatures[left] == signatures[right]).any()
        for left, right in brute_force_links(texts, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(num_words))) for num_words in (100, 90, 80)]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), Similarity(1, 90)
    )
    assert sorted(groups.collect()) == [(0, 100, 0), (1, 90, 0), (2, 80, 2)]


def test_connected_components_on_long_path_and_star_graphs(spark):
    nodes = Random(3).sample(range(300), 300)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:290]),
        (5, 5),
    ]
    expected = connected_component_ids(300, edges)
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "doc_id long, other_id long")
        ).collect()
    )
    assert (
        [actual.get(node, node) for node in range(300)]
        == expected
        == list(find_local_roots(300, np.array(edges)))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = " ".join(generate_words(Random(4), 100_000))
    expected = [
        (-(2**62), "a b"),
        (1, None),
        (2, None),
        (3, ""),
        (4, long_text),
        (7, "p"),
        (None, "a b"),
        (None, "a b"),
    ]
    duplicates = [
        (0, "A\nB"),
        (1, None),
        (4, long_text),
        (5, long_text + " more"),
        (7, "q"),
        (8, "q"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, duplicates + expected), "leads", "size", "set"
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = duckdb_over(medium_dir).sql(jobs.NEAR_COPY_GROUPS_SQL).to_arrow_table()
    assert_same_rows(jobs.near_copy_groups(spark, medium_dir), expected)
