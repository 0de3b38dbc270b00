"""Tests for token ID parity with the tokenizers library and for token file round trips."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adclick.llm import stream_vbyte
from adclick.llm.token_files import (
    input_order_columns,
    read_token_files,
    write_token_files,
)
from adclick.llm.tokenizing import TextEncoder
from tests.comparing import settings
from tests.llm.corpus import make_documents_df, prose

EOS_TOKEN_ID = 2


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([*range(1, 11), 255, 0, 0, 0])


@pytest.mark.parametrize("n_numbers", [0, 1, 4, 1_003])
def test_stream_vbyte_round_trip(n_numbers):
    boundary_values = [0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1]
    numbers = np.random.default_rng(1).choice(boundary_values, n_numbers)
    assert stream_vbyte.decode(
        *stream_vbyte.encode(numbers), n_numbers
    ).tolist() == list(numbers)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = tokenizer_file.with_name(name).read_text()
    encoder = TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *"  \n\n..,!?'aZ@1é中—😀\0",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "\u180e",
        "\ufeff",
    ]
    rng = random.Random(1)
    for n_texts in (3_000, 0, 1, 3_000):
        sizes = rng.choices(range(12), k=n_texts)
        texts = [
            "".join(rng.choices(fragments * 3 + whitespace, k=size)) for size in sizes
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert lengths.tolist() == [len(tokens) for tokens in expected]
        assert ids.tolist() == [token for tokens in expected for token in tokens]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, tokenizer_file):
    rng = random.Random(2)
    rows = [
        (-4, None),
        (-3, ""),
        (-2, prose(rng, 150_000)),
        (-1, "twice"),
        (-1, "twice"),
    ]
    rows += [(i, prose(rng, rng.randrange(50), "cc")) for i in range(200)] + [
        (None, "no id")
    ]
    output_dir = f"{tmp_path}/tokens"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs = make_documents_df(spark, rng.sample(rows, len(rows)))
        write_token_files(
            docs, output_dir, str(tokenizer_file), EOS_TOKEN_ID, max_file_bytes=1_000
        )

    reference = Tokenizer.from_file(str(tokenizer_file))
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), start, tokens in zip(rows, starts, ids, strict=False)
    ]
    counts = Counter(token for tokens in ids for token in tokens)
    ids_by_rank = np.fromfile(f"{output_dir}/ids_by_rank.u32", "<u4")[: len(counts)]
    assert ids_by_rank.tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    files = list(tmp_path.glob("tokens/*.svb"))
    assert (
        len(files) > 8
        and sum(path.stat().st_size for path in files) < 1.3 * counts.total()
    )


def test_preserves_input_order_and_detects_truncated_file(
    spark, tmp_path, tokenizer_file
):
    # Spark reads larger files first, and here the later files are larger.
    source_df = spark.range(0, 90, numPartitions=3).selectExpr(
        "-id doc_id", "repeat(uuid(), id) text"
    )
    source_df.write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        docs, output_dir, str(tokenizer_file), EOS_TOKEN_ID, input_order_columns(docs)
    )
    written = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in written] == list(range(0, -90, -1))

    # Simulate corruption by truncating one file.
    corrupt_file = next(tmp_path.glob("tokens/*.svb"))
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-1])
    with pytest.raises(Exception, match="cut short"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_readable_empty_output(spark, tmp_path, tokenizer_file):
    docs = make_documents_df(spark, [])
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        docs, output_dir, str(tokenizer_file), EOS_TOKEN_ID, input_order_columns(docs)
    )
    assert read_token_files(spark, output_dir).collect() == []
