"""Text as flat UTF-8 bytes, so that numpy works on a whole Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Byte table that lower-cases A-Z and leaves every other byte alone.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Byte table that also turns every ASCII byte other than a letter or digit into a space.
WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER)


def flat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the ``len(texts) + 1`` offsets
    between them; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, bounds - bounds[0]


def row_blocks(bounds: np.ndarray, size: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``size`` bytes of text each, one row at least."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def each_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8, a null one as no bytes."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""
