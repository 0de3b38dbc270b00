"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, two bits per value and four values per control byte.
Each control byte therefore determines which of the next sixteen little-endian bytes are stored, so
a 256-row lookup table is enough to vectorize decoding.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def n_control_bytes(n_values: int) -> int:
    """Return the control byte count: one per four values, with the last group zero-padded."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as (control bytes, data bytes)."""
    padded = np.zeros(4 * n_control_bytes(len(values)), dtype="<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[offset::4] << shift for offset, shift in enumerate(_SHIFTS)
    )
    byte_mask = _STORED_BYTES.take(control, axis=0).ravel()
    return control.tobytes(), padded.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, n_values: int) -> np.ndarray:
    """Decode the output of `encode` into the original integers."""
    positions = np.flatnonzero(
        _STORED_BYTES.take(np.frombuffer(control, np.uint8), axis=0)
    )
    if len(positions) != len(data):
        raise ValueError("the control bytes do not fit the data")
    padded = np.zeros(16 * len(control), dtype=np.uint8)
    padded[positions] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")[:n_values]
