"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from adclick.functions.literals import create_literal_df
from adclick.llm.simhash import SimHash
from tests.comparing import get_physical_plan
from tests.llm.corpus import make_documents_df, prose


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_component_labels(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    return {node: min(group) for node, group in groups.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    near_duplicates = [prose(rng, 600).split()]
    for _ in range(40):
        near_duplicates.append([*near_duplicates[-1][1:], prose(rng, 1)])
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "one",
        "Éa b",
        "éa b",
        "a\xa0b c\x1cd",
    ]
    unrelated = [prose(rng, n_words) for n_words in (2, 3, 4, 50, 50, 20_000)] + [
        "a b c a b c"
    ]
    return dict(
        enumerate([*map(" ".join, near_duplicates), *edge_cases, *unrelated], start=-5)
    )


def test_groups_match_brute_force_comparison(spark, texts):
    hashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        pair
        for pair in combinations(hashes, 2)
        if hamming_distance(*map(hashes.get, pair)) <= 3
    ]
    roots = connected_component_labels(hashes, edges)
    assert any(
        hamming_distance(hashes[doc_id], hashes[root]) > 3
        for doc_id, root in roots.items()
    )

    actual = SimHash().groups(make_documents_df(spark, list(texts.items()))).collect()
    assert sorted(actual) == [
        (doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_list"), [(3, 2048), (3, 1), (3, 12), (7, 2048)]
)
def test_splitting_long_candidate_lists_preserves_components(
    spark, max_distance, max_list
):
    rng, values = random.Random(max_list), set()
    # Add one pair per combination of differing bytes, plus a dense cluster sharing most bytes.
    for n_bytes in (1, 3, 4, 7, 8):
        for positions in combinations(range(8), n_bytes):
            base = rng.getrandbits(64)
            values |= {
                base,
                base ^ sum(1 << 8 * pos + rng.randrange(8) for pos in positions),
            }
    values |= {rng.getrandbits(64) & 0x0303_0707_0303_0707 for _ in range(150)}
    signed = [value - 2**63 for value in values]

    df = create_literal_df(spark, [(value,) for value in signed], "fingerprint BIGINT")
    edges = SimHash(max_distance=max_distance, max_list=max_list).links(df).collect()
    expected = [
        pair
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert connected_component_labels(signed, edges) == connected_component_labels(
        signed, expected
    )


def test_drop_duplicates_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A b c"),
        (9, "a  b c"),
        (5, "x y"),
        (None, "z"),
    ]
    docs = make_documents_df(spark, [*rows, (2, None), (1, "")])
    deduplicated_df = SimHash().drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    by_text = sorted((row.text, row.doc_id) for row in deduplicated_df.collect())
    assert by_text == [("", 1), ("a b c", 5), ("x y", 5), ("z", None)]


def test_drop_duplicates_shuffles_texts_once(spark, no_broadcasts):
    plan = get_physical_plan(
        SimHash().drop_duplicates(
            make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b")])
        )
    )
    # Expect two exchanges by key: one for the texts and one for the keys to keep.
    assert len(re.findall(r"Exchange hashpartitioning\([^,]*key", plan)) == 2, plan


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(make_documents_df(spark, [])).collect() == []


def test_rejects_max_distance_too_large_to_guarantee_shared_byte():
    with pytest.raises(ValueError, match="max_distance"):
        SimHash(max_distance=8)
