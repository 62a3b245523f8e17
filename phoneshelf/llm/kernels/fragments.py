"""Byte-pair encoding of fragments between forced boundaries.

Two bytes that are not adjacent in any vocabulary token can never be merged, regardless of context.
Words are split there, each fragment is encoded independently, and the results are concatenated.
"""

import heapq
import json
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from phoneshelf.llm.kernels.characters import decode_texts
from phoneshelf.llm.kernels.words import (
    PreTokenizer,
    split_into_chunks,
    cut,
    flatten_bytes,
)

_GAP = -1
# Merging is vectorised for fragments up to this length; longer ones use a heap, one at a time.
_SHORT_FRAGMENT_LENGTH = 48
_CHUNK_BATCH_SIZE = 1 << 19


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character, remapping space and non-printable bytes to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _concat_lists(lists: pa.Array, offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class MergeRules:
    """BPE merge rules for a vocabulary. A rule's rank is its index in the list."""

    def __init__(self, vocabulary: dict[str, int], rules: list[list[str]]):
        self.pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in rules], np.int64
        )
        self.results = np.array([vocabulary[a + b] for a, b in rules], np.int64)

    def apply(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge the symbols between consecutive ``bounds``, marking removed ones with ``_GAP``.

        Each fragment is a doubly linked list whose ends point to a shared trailing sentinel. Each
        iteration merges the lowest-rank pair of every fragment and ranks only the two new pairs.
        """
        merged = np.append(symbols, _GAP)
        end = len(symbols)
        prev_pos = np.arange(-1, end)
        next_pos = np.arange(1, end + 2)
        prev_pos[bounds] = next_pos[bounds - 1] = end

        def rank_pairs(positions: np.ndarray) -> np.ndarray:
            ranks = self.pairs.get_indexer(
                merged[positions] << 32 | merged[next_pos[positions]]
            )
            return ranks << 32 | positions

        ranked = rank_pairs(np.arange(end + 1))
        spans = np.column_stack([bounds[:-1], bounds[1:]])
        is_long = np.diff(bounds) > _SHORT_FRAGMENT_LENGTH
        for start, stop in spans[is_long]:
            merged[start:stop] = self._merge_long(symbols[start:stop].tolist())
        spans = spans[~is_long]
        while len(spans):
            # Compare as unsigned so that pairs without a rule (rank -1) sort last.
            best = np.minimum.reduceat(ranked.view(np.uint64), spans.ravel()).view(
                np.int64
            )[::2]
            spans = spans.compress(best >= 0, axis=0)
            best = best[best >= 0]
            positions = best & 0xFFFFFFFF
            removed = next_pos[positions]
            merged[positions], next_pos[positions] = (
                self.results[best >> 32],
                next_pos[removed],
            )
            merged[removed] = ranked[removed] = _GAP
            prev_pos[next_pos[positions]] = positions
            changed = np.append(prev_pos[positions], positions)
            ranked[changed] = rank_pairs(changed)
        return merged[:-1]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def pair_at(pos: int) -> int:
            has_pair = pos >= 0 and next_pos[pos] < end
            return symbols[pos] << 32 | symbols[next_pos[pos]] if has_pair else _GAP

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), pos, pair))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair_at(pos) == pair:
                symbols[pos], symbols[next_pos[pos]] = int(self.results[rank]), _GAP
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols


class BPECodec:
    """A byte-level BPE tokenizer built from a ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        alphabet = _build_byte_alphabet()
        variants = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, variants))
            or not config["pre_tokenizer"]
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.splitter = PreTokenizer(tokenizer, list(self.specials))
        self.merges = MergeRules(vocabulary, model["merges"])
        self.inner_ids = np.array([vocabulary[char] for char in alphabet])
        self.final_ids = np.array([vocabulary[char + word_suffix] for char in alphabet])

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            token: token.removesuffix(word_suffix)
            .translate(char_to_byte)
            .encode("latin-1")
            for token in vocabulary.keys() - self.specials
        }
        self.can_join = np.zeros((256, 256), bool)
        for pair in {
            pair for raw_bytes in token_bytes.values() for pair in pairwise(raw_bytes)
        }:
            self.can_join[pair] = True

        # Without a decoder, a tokenizer decodes to its token strings joined by spaces.
        self.restores_bytes = config["decoder"] is not None
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        decoded = token_bytes if self.restores_bytes else {}
        self.texts = pa.array(
            [decoded.get(token, token) for token in tokens], pa.large_binary()
        )

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span."""
        return np.flatnonzero(~self.can_join[data[:-1], data[1:]]) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self.inner_ids[data]
        last_pos = offsets[1:] - 1
        symbols[last_pos] = self.final_ids[data[last_pos]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[self.forced_boundaries(data)] = True
        ids = self.merges.apply(symbols, np.flatnonzero(is_boundary))
        valid = np.flatnonzero(ids != _GAP)
        return pa.LargeListArray.from_arrays(
            valid.searchsorted(offsets), ids[valid].astype("<i4")
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, deduplicating chunks and then words before encoding."""
        unique_chunks = chunks.dictionary_encode()
        words = self.splitter.split(unique_chunks.dictionary)

        num_specials = len(self.specials)
        special_words = pa.array(list(self.specials), pa.large_string())
        unique_words = pa.concat_arrays(
            [special_words, words.values]
        ).dictionary_encode()
        normal_ids = self._encode_words(unique_words.dictionary[num_specials:])
        special_ids = pa.array(
            [[token_id] for token_id in self.specials.values()], normal_ids.type
        )
        by_word = pa.concat_arrays([special_ids, normal_ids])
        by_chunk = _concat_lists(
            by_word.take(unique_words.indices[num_specials:]), words.offsets
        )
        return by_chunk.take(unique_chunks.indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        chunks, offsets = split_into_chunks(texts)
        starts = range(0, len(chunks) + 1, _CHUNK_BATCH_SIZE)
        batches = [
            self._encode_chunks(chunks.slice(start, _CHUNK_BATCH_SIZE))
            for start in starts
        ]
        return _concat_lists(pa.concat_arrays(batches), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(_GAP).to_numpy()
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        unknown = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self.texts)))
        tokens = self.texts.take(np.delete(flat_ids, unknown))
        offsets = np.append(0, ends - unknown.searchsorted(ends))
        separator = pa.scalar(b"" if self.restores_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return (
            pa.array(list(decode_texts(joined)))
            if self.restores_bytes
            else joined.cast(pa.string())
        )

    def round_trip(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids, packed as little-endian int32, and their decoded text."""
        ids = self.encode(texts)
        return cut(ids.values.to_numpy(), 4 * ids.offsets.to_numpy()), self.decode(ids)
