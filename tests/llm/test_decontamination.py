"""Tests for containment search against a brute-force, all-pairs reference implementation."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from adclick.functions.literals import create_literal_df
from adclick.llm.decontamination import ContainmentSearch, _ItemIndex, _words
from adclick.llm.queries_sql import CONTAINED_ITEMS_SQL
from tests.llm.corpus import make_documents_df, prose, with_clashing_columns


def shingles(text, lengths=None):
    words = re.findall(r"\w+", (text or "").lower())
    lengths = lengths or [min(len(words), 5) or 5]
    return {tuple(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)}


def find_all_matches(docs, items):
    matches = Counter()
    for doc_id, doc_shingles in (
        (doc_id, shingles(text, range(1, 6))) for doc_id, text in docs
    ):
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in set(items)
        ):
            if (
                item_shingles
                and (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                )
                >= 0.8
            ):
                matches[
                    doc_id,
                    item_id,
                    len(item_shingles),
                    len(item_shingles & doc_shingles),
                    containment,
                ] += 1
    return matches


def make_items_df(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id BIGINT, text STRING")
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = [prose(rng, n_words) for n_words in (5, 6, 9, 14, 21, 37, 54, 70, 300)]
    docs = []
    for text in texts:
        words = text.split()
        midpoint = len(words) // 2
        cutoff = 4 + (len(words) - 4) * 4 // 5
        split_item = [*words[: midpoint + 4], prose(rng, 500), *words[midpoint:]]
        for injected in (
            words,
            [text.upper()],
            split_item,
            words[:cutoff],
            words[: cutoff + 1],
        ):
            docs.append(
                " ".join([prose(rng, rng.randrange(200)), *injected, prose(rng, 30)])
            )
    docs += [f"{prose(rng, 40_000)} {texts[3]}", prose(rng, 5_000), "", None, "ka ri"]
    edge_case_docs = [
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[1]),
        (1, "clean"),
        (None, "clean"),
    ]
    edge_case_items = [
        (0, texts[0]),
        (None, texts[2]),
        (20, None),
        (21, ""),
        (22, "ka ri"),
    ]
    return [*enumerate(docs), *edge_case_docs], [*enumerate(texts), *edge_case_items]


@pytest.mark.parametrize(
    "block_bytes", [2**20, 7_000], ids=["one block", "several blocks"]
)
def test_matches_equal_brute_force_results(spark, corpus, block_bytes):
    docs, items = corpus
    search = ContainmentSearch(block_bytes=block_bytes)
    matches = search.matches(
        make_documents_df(spark, docs), make_items_df(spark, items)
    ).collect()
    assert Counter(map(tuple, matches)) == find_all_matches(docs, items)
    assert min(row.containment for row in matches) == 0.8


def test_drops_only_contaminated_rows_regardless_of_doc_id(spark, corpus):
    docs, items = corpus
    docs_df = make_documents_df(spark, docs)
    clean_df = ContainmentSearch().drop_contaminated(
        docs_df, make_items_df(spark, items)
    )
    assert clean_df.columns == docs_df.columns
    expected = [doc for doc in docs if not find_all_matches([doc], items)]
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(expected)


def test_item_shorter_than_shingle_requires_full_phrase_match(spark):
    items = [
        *enumerate(
            ["Zog", "pim wex", "fu da gol", "bex nu, jil op", "PIM wex!", "?!", None]
        )
    ]
    hits = [
        "zog",
        "ka Pim-Wex",
        "fu da gol ka ri to mu",
        f"{'ka ' * 20_000}zog bex nu jil op",
    ]
    docs = [*enumerate([*hits, "zogs wex pim", "fu da ka gol bex nu jil", "?!", None])]
    expected = [
        (*pair, 1, 1, 1.0) for pair in [(0, 0), (1, 1), (1, 4), (2, 2), (3, 0), (3, 3)]
    ]
    search = ContainmentSearch()
    input_dfs = (make_documents_df(spark, docs), make_items_df(spark, items))
    assert sorted(map(tuple, search.matches(*input_dfs).collect())) == expected
    assert sorted(
        row.doc_id for row in search.drop_contaminated(*input_dfs).collect()
    ) == [4, 5, 6, 7]
    with duckdb.connect() as connection:
        for name, df in zip(["documents", "benchmark"], input_dfs, strict=True):
            connection.register(name, df.toArrow())
        assert sorted(connection.sql(CONTAINED_ITEMS_SQL).fetchall()) == expected


def test_signatures_find_all_items_at_threshold_without_false_positives():
    rng = random.Random(6)
    texts = [prose(rng, 4 + 5 * rng.randint(1, 14)) for _ in range(600)]
    index = _ItemIndex(
        pa.table({"item_id": range(600), "text": texts}), ContainmentSearch()
    )
    for item_id, words in enumerate(map(str.split, texts)):
        doc_text = " ".join(
            [prose(rng, 300), *words[: 4 + (len(words) - 4) * 4 // 5], "end"]
        )
        assert index._candidates(index._shingle_hashes(_words(doc_text))) == [item_id]


@pytest.mark.parametrize("n_characters", [128, 0xD800])
def test_tokenization_matches_word_regex(n_characters):
    text = "x".join(map(chr, range(n_characters)))
    assert [word.decode() for word in _words(text)] == re.findall(
        r"\w+", text.casefold()
    )


def test_empty_input_returns_no_matches(spark, corpus):
    docs, items = corpus
    for doc_rows, item_rows in [([], items), (docs, [])]:
        input_dfs = make_documents_df(spark, doc_rows), make_items_df(spark, item_rows)
        assert ContainmentSearch().matches(*input_dfs).collect() == []
