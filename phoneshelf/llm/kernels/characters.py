"""Conversion of text to code point arrays, in chunks that bound per-task memory."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1 << 16
_BATCH_BYTES = 2 << 20

# Unicode has no letters beyond its fourth plane.
_MAX_CODE_POINT = 0x3FFFF


def _lowercase_code_point(point: int) -> int:
    return (
        ord(chr(point).lower()[0]) if unicodedata.category(chr(point))[0] in "LM" else 0
    )


_LOWERCASE_TABLE = np.fromiter(
    map(_lowercase_code_point, range(_MAX_CODE_POINT + 1)), np.uint32
)


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into consecutive sub-batches, each at most 2 MiB plus one more text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    sub_batch_ids = (np.cumsum(sizes) - sizes) // _BATCH_BYTES
    _, starts, counts = np.unique(sub_batch_ids, return_index=True, return_counts=True)
    return map(texts.slice, starts, counts)


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode UTF-8 values, treating null as empty and replacing invalid sequences with U+FFFD."""
    return (
        (text or b"").decode(errors="replace")
        for text in texts.to_numpy(zero_copy_only=False)
    )


def iter_chunks(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, chunk)`` for chunks up to ``CHUNK_CHARS``, preferring word boundaries."""
    start = 0
    while len(text) - start > CHUNK_CHARS:
        limit = start + CHUNK_CHARS
        end = (
            max(text.rfind(" ", start, limit), text.rfind("\n", start, limit)) + 1
            or limit
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def to_letter_codes(chunk: str) -> np.ndarray:
    """Map letters and accents to lowercase code points and all else to 0; zero-pad both ends."""
    code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), np.uint32)
    return _LOWERCASE_TABLE.take(code_points, mode="clip")
