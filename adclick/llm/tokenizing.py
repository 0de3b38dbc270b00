"""Batch text encoding with a `tokenizers` vocabulary and a per-word cache.

A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it. Texts
can therefore be split at those boundaries and each segment's ids cached, which gives identical
output several times faster. Other tokenizers fall back to encoding whole texts.
"""

import json
import re
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adclick.llm.arrays import bounded_slices
from adclick.llm.memo import ArrowStringCache

_IDS = pa.list_(pa.uint32())
_BYTES_PER_CALL = 4096


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` without truncation."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        # Byte-level tokens represent each byte as one character.
        self._n_bytes = np.zeros(self.n_ids, dtype=np.int64)
        self._n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._memo = (
            ArrowStringCache(self._encode_pieces)
            if _supports_splitting(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._memo is None:
            ids_by_text = pa.array(
                [self._ids(text) for text in texts.to_pylist()], _IDS
            )
            return (
                ids_by_text.flatten().to_numpy(),
                ids_by_text.value_lengths().to_numpy(),
            )
        offsets, data = _get_offsets_and_bytes(texts)
        is_boundary = _find_token_boundaries(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        cache_indices, cached_ids = self._memo.look_up(segments)
        ids_by_segment = cached_ids.take(cache_indices)
        token_offsets = ids_by_segment.offsets.to_numpy()[bounds.searchsorted(offsets)]
        return ids_by_segment.flatten().to_numpy(), np.diff(token_offsets)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Concatenate segments at safe boundaries, encode in chunks, and split ids by segment."""
        offsets, data = _get_offsets_and_bytes(segments)
        can_concat = _find_token_boundaries(data)[offsets]
        can_concat[
            [chunk.start for chunk in bounded_slices(np.diff(offsets), _BYTES_PER_CALL)]
        ] = False
        bounds = offsets[~can_concat]
        chunks = pa.StringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        ids = pa.array(
            map(self._ids, chunks.to_pylist()), _IDS, size=len(chunks)
        ).flatten()
        token_byte_offsets = np.cumulative_sum(
            self._n_bytes[ids.to_numpy()], include_initial=True
        )
        return pa.ListArray.from_arrays(token_byte_offsets.searchsorted(offsets), ids)


def _supports_splitting(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE and no added token can span a split."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' byte offsets, including the end offset, and their concatenated UTF-8."""
    lengths = pc.binary_length(texts).to_numpy()
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string()))
    data = np.frombuffer(pc.binary_join(text_list, "")[0].as_buffer(), np.uint8)
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), data


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a token, plus a False for the end offset."""
    padded = np.pad(data, (3, 1))
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    after_word = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    after_letter = (prev1 | 0x20) - ord("a") < 26
    return (
        _is_one_of(current, b" \n") & after_word
        | _is_one_of(current, b".,!?") & after_letter
    )


def _is_one_of(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == value for value in values))
