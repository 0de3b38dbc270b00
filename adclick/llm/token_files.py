"""Read and write a tokenized corpus as compact binary files.

Token ids are remapped to their corpus-wide frequency rank, so the 256 most frequent take one byte,
and encoded with Stream VByte. A folder contains `ids_by_rank.u32`, the `*.svb` files, and
`manifest.json`, which is written last and lists the files in order with their token counts.
Each file is a sequence of blocks with this layout (all numbers are little-endian):

    header: "SVB1", then the document, token and data byte counts as uint64
    per document: id as int64, non-null flag as a byte, token count as uint32
    payload: the control bytes, then the data bytes
"""

import io
import struct
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, monotonically_increasing_id, xxhash64

from adclick.llm import stream_vbyte
from adclick.llm.arrays import bounded_slices
from adclick.llm.documents import sanitize_text
from adclick.llm.task_files import read_exactly, read_files, write_files
from adclick.llm.tasks import Batches, map_batches, broadcast_value, text_slices
from adclick.llm.tokenizing import TextEncoder
from adclick.sources import folders

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sQQQ")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RANKS_FILE = "ids_by_rank.u32"
_MANIFEST_FILE = "manifest.json"

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_TOKENS_PER_BLOCK = 2**18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    order_by: Sequence[Column] = (),
    max_file_bytes: int = 256 * 2**20,
) -> None:
    """Tokenize each row's full text, append `eos_id`, and write the tokens to a new folder.

    Rows are sorted by `order_by`, then doc_id with nulls last, then a hash of the text. Null or
    empty text produces only the EOS token, and duplicate rows are kept. Empty input produces a
    folder with no token files. `tokenizer_file` is a JSON file from the `tokenizers` library.
    Texts are tokenized twice, to count and to write, to avoid materializing all token ids.
    """
    spark = docs.sparkSession
    folders.require_absent(spark, folder)
    encoder = broadcast_value(
        spark, TextEncoder(folders.read_bytes(spark, tokenizer_file).decode())
    )
    doc_id = col("doc_id").cast("long")
    sort_key = F.struct(*order_by, doc_id.isNull(), doc_id, xxhash64(sanitize_text()))
    keyed_df = docs.select(
        doc_id, sanitize_text().alias("text"), sort_key.alias("place")
    )
    ids_by_rank = np.argsort(-_count_ids(keyed_df, encoder, eos_id), kind="stable")
    ranks_by_id = np.argsort(ids_by_rank).astype(np.uint32)

    def encode(batches: Batches) -> Iterator[tuple[bytes, int]]:
        for batch, ids, lengths in _tokenize_batches(batches, encoder.value, eos_id):
            offsets = np.cumulative_sum(lengths, include_initial=True)
            for chunk in bounded_slices(lengths, _TOKENS_PER_BLOCK):
                ranks = ranks_by_id.take(
                    ids[offsets[chunk.start] : offsets[chunk.stop]]
                )
                yield _encode_block(batch["doc_id"][chunk], lengths[chunk], ranks), len(
                    ranks
                )

    sorted_df = (
        keyed_df.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    )
    file_token_counts = write_files(sorted_df, encode, folder, ".svb", max_file_bytes)
    encoder.destroy()
    folders.write_bytes(
        spark, f"{folder}/{_RANKS_FILE}", ids_by_rank.astype("<u4").tobytes()
    )
    folders.write_json(
        spark,
        f"{folder}/{_MANIFEST_FILE}",
        {"end_id": eos_id, "files": file_token_counts},
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with doc_id, start (global token offset), n_tokens and ids.

    `ids` holds the original token ids as little-endian uint32. Fails on a missing or corrupt file.
    """
    file_token_counts = folders.read_json(spark, f"{folder}/{_MANIFEST_FILE}")["files"]
    ids_by_rank = np.frombuffer(
        folders.read_bytes(spark, f"{folder}/{_RANKS_FILE}"), "<u4"
    )
    end_offsets = dict(
        zip(file_token_counts, accumulate(file_token_counts.values()), strict=True)
    )

    def decode(path: str, stream: io.BufferedReader) -> Batches:
        file_name = path.rpartition("/")[2]
        start = end_offsets[file_name] - file_token_counts[file_name]
        while stream.peek(1):
            documents, ranks = _read_block(stream)
            lengths = documents["n_tokens"].astype(np.int64)
            offsets = np.cumulative_sum(lengths, include_initial=True)
            buffers = map(
                pa.py_buffer, ((4 * offsets).astype(np.int32), ids_by_rank.take(ranks))
            )
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": start + offsets[:-1],
                "n_tokens": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(documents), [None, *buffers]
                ),
            }
            yield pa.record_batch(columns)
            start += len(ranks)
        if start != end_offsets[file_name]:
            raise ValueError("it does not hold the tokens that the manifest lists")

    ddl = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return read_files(
        spark, [f"{folder}/{name}" for name in file_token_counts], decode, ddl
    )


def input_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort keys that preserve input order, by file and row index for file-based sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return [monotonically_increasing_id()]
    return [length(metadata["file_name"]), metadata["file_name"], metadata["row_index"]]


def _tokenize_batches(
    batches: Batches, encoder: TextEncoder, eos_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with their token ids and per-row token counts, including EOS tokens."""
    for batch in batches:
        for chunk in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, lengths = encoder.encode(batch["text"][chunk])
            yield batch[chunk], np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1


def _count_ids(df: DataFrame, encoder: Broadcast, eos_id: int) -> np.ndarray:
    """Count occurrences of each token id. The collected result is bounded by vocabulary size."""
    n_ids = max(encoder.value.n_ids, eos_id + 1)

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(n_ids, dtype=np.int64)
        for _, ids, _ in _tokenize_batches(batches, encoder.value, eos_id):
            counts += np.bincount(ids, minlength=n_ids)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = map_batches(
        df.select("text"), count_tokens, "id BIGINT, n BIGINT"
    )
    id_counts = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_ids, dtype=np.int64)
    totals[id_counts["id"].to_numpy()] = id_counts["n"].to_numpy()
    return totals


def _encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.empty(len(lengths), dtype=_DOCUMENT)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["has_id"] = doc_ids.is_valid()
    documents["n_tokens"] = lengths
    control, data = stream_vbyte.encode(ranks)
    header = _HEADER.pack(_MAGIC, len(documents), len(ranks), len(data))
    return b"".join([header, documents.tobytes(), control, data])


def _read_block(stream: io.BufferedReader) -> tuple[np.ndarray, np.ndarray]:
    magic, n_documents, n_tokens, n_data_bytes = _HEADER.unpack(
        read_exactly(stream, _HEADER.size)
    )
    if magic != _MAGIC:
        raise ValueError("it is not a token file")
    documents = np.frombuffer(
        read_exactly(stream, n_documents * _DOCUMENT.itemsize), _DOCUMENT
    )
    if documents["n_tokens"].sum() != n_tokens:
        raise ValueError("a block's documents do not add up to its tokens")
    control = read_exactly(stream, stream_vbyte.n_control_bytes(n_tokens))
    return documents, stream_vbyte.decode(
        control, read_exactly(stream, n_data_bytes), n_tokens
    )
