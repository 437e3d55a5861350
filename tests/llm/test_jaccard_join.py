"""Tests that the metric-space Jaccard join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from crosstally.llm.jaccard_join import drop_near_duplicates, jaccard_join
from crosstally.llm.jobs import near_duplicate_components
from crosstally.llm.metric_regions import JaccardSpace
from crosstally.llm.shared_keys import shared_keys
from crosstally.sql_twins import twin
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.texts import documents, lower_ascii, random_words, with_typos, words_of


def shingles(text):
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets, threshold_percent):
    return [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= threshold_percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]


def brute_force(rows, threshold_percent):
    sets = [shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for pair in find_similar_pairs(sets, threshold_percent):
        degrees.update(pair)
        merged = components[pair[0]] | components[pair[1]]
        for i in merged:
            components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(sets[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    ]


def make_edge_case_corpus():
    rng = random.Random(1)
    original, passage, sliding_words, boundary_words = (
        random_words(rng, count) for count in (90, 60, 200, 16)
    )
    texts = [with_typos(rng, original, rng.randint(0, 3)) for _ in range(60)]
    texts += [sliding_words[start : start + 70] for start in range(0, 130, 6)]
    for _ in range(8):
        variant = passage + random_words(rng, 45)
        texts += [with_typos(rng, variant, rng.randint(0, 2)) for _ in range(5)]
    texts += [passage + random_words(rng, count) for count in range(25)]
    # An overlap of 9/12 shingles is exactly at the threshold; 8/12 is below it.
    texts += [boundary_words, boundary_words[:13], boundary_words[4:]]
    long_doc = random_words(rng, 30_000)
    texts += [
        long_doc,
        with_typos(rng, long_doc, 200),
        long_doc[:15_000] + random_words(rng, 15_000),
    ]
    rng.shuffle(texts)
    edge_cases = [None, None, "", " \n\t", "One two", "oNE\x0btwo"]
    edge_cases += ["É b", "é b", "a\xa0b", "a b", "a " * 9]
    rows = list(enumerate([*map(" ".join, texts), *edge_cases], start=10))
    return [
        *rows,
        rows[0],
        (10, "same id"),
        (None, "no id"),
        (None, "no id"),
        (None, rows[1][1]),
    ]


@pytest.mark.parametrize(("percent", "capacity"), [(75, 512), (75, 6), (40, 20)])
def test_components_and_pairs_match_brute_force(spark, percent, capacity):
    rows = make_edge_case_corpus()
    join_result = jaccard_join(
        documents(spark, rows, "set_id", "size"), percent, 5, capacity
    )
    components_df = join_result.components().select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_same_rows(components_df, brute_force(rows, percent))

    sets = list({shingles(text) for _, text in rows})
    pairs = [
        (sets[left], sets[right]) for left, right in find_similar_pairs(sets, percent)
    ]
    expected = [(len(left & right) / len(left | right),) for left, right in pairs]
    assert_same_rows(join_result.pairs().select("similarity"), expected)


def test_sample_components_match_reference_sql(spark, sample_dir):
    components_df = near_duplicate_components(spark, sample_dir)
    assert_matches_sql(components_df, twin("near_duplicate_components"), sample_dir)


def test_splitting_oversized_region_keeps_similar_pairs_colocated(spark):
    common_shingles = list(range(40))
    sets = [
        frozenset(
            common_shingles
            + [1000 * (1 + cluster) + i for i in range(offset, offset + 30)]
        )
        for cluster in range(6)
        for offset in range(12)
    ]
    sets_df = spark.createDataFrame(
        [
            (set_id, len(shingle_set), list(shingle_set))
            for set_id, shingle_set in enumerate(sets)
        ],
        "set_id bigint, size bigint, shingles array<bigint>",
    )
    members = JaccardSpace(sets_df, 90, 16).regions().collect()
    primary_regions = [(row.set_id, row.region) for row in members if row.is_resident]
    assert (
        sorted(dict(primary_regions))
        == list(range(len(primary_regions)))
        == list(range(len(sets)))
    )
    assert max(row.resident_load for row in members) < len(sets)
    assignments = {(row.set_id, row.region) for row in members}
    assert all(
        (right, dict(primary_regions)[left]) in assignments
        for left, right in find_similar_pairs(sets, 90)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a B"),
        (2, "other"),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row", "text_hash"))
    expected = [(2, "A b"), (2, "other"), (4, None), (5, None)]
    assert_same_rows(deduplicated_df, [(*row, "extra", "extra") for row in expected])


@pytest.mark.parametrize(("shortest_parcel", "shuffles"), [(0, 1), (100, 2)])
def test_finds_shared_keys_across_tasks(spark, monkeypatch, shortest_parcel, shuffles):
    monkeypatch.setattr("crosstally.llm.shared_keys._SHORTEST_PARCEL", shortest_parcel)
    rng = random.Random(2)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    postings = [(rng.randrange(40), rng.choice(keys)) for _ in range(700)]
    postings += postings[:200] + [(owner, keys[0]) for owner in range(400)]
    rng.shuffle(postings)
    owners_by_key = defaultdict(set)
    for owner, key in postings:
        owners_by_key[key].add(owner)
    shared_keys_df = shared_keys(
        make_df(spark, "owner bigint, key bigint", postings),
        lambda batch: [tuple(column.to_numpy() for column in batch.columns)],
        len(postings),
        per_task=100,
    )
    assert get_physical_plan(shared_keys_df).count("Exchange") == shuffles
    counts = Counter(map(tuple, shared_keys_df.collect()))
    assert counts.keys() == {
        (owner, key) for owner, key in postings if len(owners_by_key[key]) > 1
    }
    assert max(counts.values()) <= 2**shuffles
