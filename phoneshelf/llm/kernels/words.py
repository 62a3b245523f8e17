"""Pre-tokenization: splitting text into words before BPE merges are applied."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from phoneshelf.llm.kernels.characters import decode_texts

# Default word pattern for byte-level tokenizers whose config does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters that are stable across Unicode versions. Others fall back to the tokenizer's tables.
_LATIN = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x20, 0x7F), *range(0xA1, 0x250)])
)

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = [0xC2, 0x9A, 0x80, 0x81]
_SPACE = 0x20

# Latin and Cyrillic letters that lowercase to a single character. A run of them is a plain word.
_PLAIN_LETTERS = "".join(
    letter
    for letter in (*_LATIN, *map(chr, [*range(0x400, 0x460), *range(0x1EA0, 0x1EFA)]))
    if letter.isalpha() and len(letter.lower()) == 1
)

# Byte lookup tables for ASCII letters and for delimiters that end a run of letters.
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and its offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries and return the chunks and each text's chunk offsets.

    Splits occur before a space that follows a visible character or a delimiter after a letter.
    """
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[2:] == _SPACE) + 2
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = (data[spaces - 1] > _SPACE) & ~np.isin(
        data[spaces - 2], _WIDE_SPACE_BYTES
    )
    delimiters = np.flatnonzero(_IS_DELIMITER[data[1:]]) + 1
    is_split[delimiters] = _IS_LETTER[data[delimiters - 1]]
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return cut(data, split_offsets), np.searchsorted(split_offsets, offsets)


class PreTokenizer:
    """Applies a tokenizer's normaliser and word pattern. Each special token is a separate word."""

    def __init__(self, tokenizer: Tokenizer, specials: list[str]):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [])
        patterns = [
            step["pattern"]["Regex"] for step in steps if step["type"] == "Split"
        ]
        self.word = regex.compile([*patterns, _BYTE_LEVEL_PATTERN][0])
        special_regex = (
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )
        self.special = re.compile(f"({special_regex})")
        self.unusual = re.compile(f"[^{re.escape(_LATIN)}]|{special_regex}")
        self.lowers = self._normal("A") == "a"
        self.keeps_space = self._own_words("a b")[-1] == " b"

        probe = f"{_LATIN} {_PLAIN_LETTERS}, It's  12.5\n\n we'LL a.b;c:d!e?'s\nf  "
        probe_chunks, _ = split_into_chunks(pa.array([probe]))
        if self.split(probe_chunks).flatten().to_pylist() != self._own_words(probe):
            raise ValueError(
                "This tokenizer's normaliser or word pattern is not supported."
            )
        if len(split_into_chunks(pa.array(specials, pa.string()))[0]) > len(specials):
            raise ValueError(
                "Special tokens that span several words are not supported."
            )

    def _normal(self, text: str) -> str:
        return text if self.normalizer is None else self.normalizer.normalize_str(text)

    def _own_words(self, raw_text: str) -> list[str]:
        text = self._normal(raw_text)
        return [
            text[slice(*span)] for _, span in self.pre_tokenizer.pre_tokenize_str(text)
        ]

    def words(self, chunk: str) -> list[str]:
        """Split a chunk into normalised words."""
        if not self.unusual.search(chunk):
            return self.word.findall(chunk.lower() if self.lowers else chunk)
        words = []
        for i, part in enumerate(self.special.split(chunk)):
            words += [part] if i % 2 else self._own_words(part)
        return words

    def split(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into ``words``. Most are one plain word and take an Arrow fast path."""
        texts = chunks.view(pa.large_string())
        is_plain = np.asarray(
            pc.match_substring_regex(texts, rf"\A ?[{_PLAIN_LETTERS}]+\z")
        )
        plain = texts.filter(is_plain)
        plain = plain if self.keeps_space else pc.ascii_ltrim(plain, " ")
        plain = pc.utf8_lower(plain) if self.lowers else plain
        fast = pa.LargeListArray.from_arrays(np.arange(len(plain) + 1), plain)
        slow = pa.array(
            list(map(self.words, decode_texts(chunks.filter(~is_plain)))), fast.type
        )
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([fast, slow]).take(indices)
