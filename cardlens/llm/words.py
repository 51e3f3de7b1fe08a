"""Words of a text: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: White space is 0x20 and 0x09 to 0x0D. ``bytes.split`` cuts at just these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text, None for null."""
    return column.cast(pa.binary()).to_pylist()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
