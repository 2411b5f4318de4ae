"""Tests for SimHash fingerprints, tiled edge search and connected components against brute force."""

import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from tallyweir.llm import queries, simhash
from tallyweir.llm.components import connected_components, local_connected_components
from tallyweir.sources.tables import create_small_df
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def reference_hamming_pairs(fingerprints, radius=3):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(reference_hamming_pairs(set(fingerprints)))
    component_ids = {}
    for (doc_id, _), fingerprint in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0] or 0)
    ):
        component_ids.setdefault(roots.get(fingerprint, fingerprint), doc_id)
    return Counter(
        (doc_id, fingerprint, component_ids[roots.get(fingerprint, fingerprint)])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 4), (10**6, 4), (10**9, 4), (10**11, 10), (10**13, 20)]
)
def test_bucket_masks_bound_bucket_size_and_tolerate_any_three_bit_flips(count, tables):
    masks = simhash.bucket_masks(count, 3)
    assert len(masks) == tables and max(masks) < 2**64
    assert all(count / 2 ** mask.bit_count() <= simhash.BUCKET_SIZE for mask in masks)
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    ("radius", "bucket_size"),
    [*((radius, simhash.BUCKET_SIZE) for radius in (0, 3, 6)), (3, 0.01), (3, 1e-6)],
)
def test_small_tiles_preserve_connected_components(spark, radius, bucket_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    signed_fingerprints = (
        np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()
    )
    edges_df = simhash.find_near_duplicate_edges(
        create_small_df(spark, zip(signed_fingerprints), "fingerprint long"),
        radius,
        4,
        bucket_size,
    )
    assert reference_connected_components(
        edges_df.collect()
    ) == reference_connected_components(
        reference_hamming_pairs(signed_fingerprints, radius)
    )


def test_fully_connected_tile_uses_bounded_memory():
    tile = np.arange(2048)
    tracemalloc.start()
    nodes, roots = simhash.compare_tiles(tile, tile, 11)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        nodes.tolist() == tile[1:].tolist()
        and not roots.any()
        and peak_bytes < 64 << 20
    )


def test_prunes_tile_pairs_whose_popcounts_differ_by_more_than_radius(spark):
    cells_df = create_small_df(
        spark,
        [(0, 10, 2), (0, 13, 1), (0, 17, 1), (1, 11, 1)],
        "bucket long, ones int, slices long",
    )
    pairs = collect_row_counts(
        simhash.candidate_tile_pairs(cells_df, 3), "ones", "other_ones"
    )
    assert pairs == {(10, 10): 3, (10, 13): 2, (13, 13): 1, (17, 17): 1, (11, 11): 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 50), 100)
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        *random_edges,
        (7000, 7000),
    ]
    assert dict(
        zip(*local_connected_components(*np.array(edges).T))
    ) == reference_connected_components(edges)
    assert dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    ) == reference_connected_components(edges)


def test_groups_match_brute_force_on_edge_case_rows_and_edited_copies(spark):
    words = generate_text(random.Random(2), 400).split()
    edited_rows = [
        (400 - offset, " ".join(["EDIT"] * (offset % 2) + words[offset:]))
        for offset in range(30)
    ]
    rows = (
        make_edge_case_rows(70_000)
        + edited_rows
        + [(500, "Hot  TEXT")] * 30
        + [(None, "hot text")]
    )
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_duplicate_groups(rows)
    assert len({row.fingerprint for row in actual}) > len(
        {row.leader for row in actual}
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_documents_df(
        spark,
        [
            (2, "A b c d"),
            (1, "a B c  d"),
            (1, "a B c  d"),
            (1, "other"),
            (None, "x"),
            (4, None),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, "a B c  d"), (1, "other"), (None, "x"), (4, None)]
    )
    assert deduped_df.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    docs = pd.read_parquet(f"{get_test_data_dir()}/documents.parquet")
    expected = reference_duplicate_groups(list(zip(docs["doc_id"], docs["text"])))
    actual = collect_row_counts(
        queries.group_near_duplicates(spark, get_test_data_dir()), "*"
    )
    assert actual == Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
