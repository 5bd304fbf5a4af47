import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from pitchside.llm import queries
from pitchside.llm.components import connected_components
from pitchside.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint_components,
)
from pitchside.operators.joins import BROADCAST_BYTES_CONF
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    make_edge_case_documents,
    generate_prose,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    """Map each fingerprint to its connected component using all-pairs Hamming distances."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def make_near_duplicates():
    original = generate_prose(1, 900)
    variants = [original.replace(" ", f" extra{i} ", i % 5 + 1) for i in range(25)]
    texts = [
        *variants,
        original,
        original.replace("B", "b"),
        generate_prose(2, 300),
        "two words",
        "Two\nwords",
    ]
    return [
        *make_edge_case_documents(),
        *[(100 - i, text, "a") for i, text in enumerate(texts)],
    ]


@pytest.mark.parametrize("radius", range(5))
def test_covering_masks_guarantee_a_collision_within_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_simhash_groups_match_all_pairs_reference(spark, tmp_path):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, _ in make_near_duplicates()
    ]
    components = reference_components([fingerprint for _, fingerprint in rows])
    assert max(map(len, components.values())) > 5

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(
        queries.simhash_groups(
            spark, write_data_dir(tmp_path, documents=make_near_duplicates())
        ),
        expected,
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(300)
    }
    expected = [
        (node, min(group))
        for node, group in reference_components(fingerprints, radius=3).items()
        if node != min(group)
    ]
    assert 100 < len(expected) < len(fingerprints) - 10
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    assert_same_rows(
        fingerprint_components(fingerprints_df, radius=3, max_bucket=24), expected
    )


def test_connected_components_of_chain_and_star_without_broadcast_joins(
    spark, settings
):
    settings({BROADCAST_BYTES_CONF: "0"})
    chain = random.Random(1).sample(range(20), 20)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(100, 400)] * 2,
        (7000, 7000),
        (7001, None),
    ]
    expected = [
        *[(node, 0) for node in range(1, 20)],
        *[(node, 100) for node in (*range(101, 400), 500)],
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(create_test_df(spark, make_near_duplicates()))
    components = reference_components(
        [reference_fingerprint(text) for _, text, _ in make_near_duplicates()]
    )
    rows = deduped_df.collect()
    assert sorted(
        min(components[reference_fingerprint(row.text)]) for row in rows
    ) == sorted(set(map(min, components.values())))
    assert {9000, 9007, 71, None} < {row.doc_id for row in rows}
    assert_extra_columns_preserved(deduped_df)
