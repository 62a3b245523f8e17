"""Sentence-level toxicity scores learnt from document-level labels.

A sentence's toxicity probability is logistic in the weights of its *cues*: words and word stems.
A document is toxic if any sentence is, or otherwise through a small ``leak`` term. Probabilities
are represented as hazards, -log(1 - p), which turns this noisy-OR into a sum.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd

from phoneshelf.llm.kernels.characters import CHUNK_CHARS, to_letter_codes, iter_chunks

_SENTENCE_END = re.compile(r"[.!?…][\"')\]»”]*\s+|[。！？\n]\s*")
_STEM_LENGTHS = np.array([4, 5, 6, 7, CHUNK_CHARS])
_HASH_BASE = 0x9E3779B97F4A7C15

# The log-odds of a sentence without cues. Its hazard is subtracted from that of every sentence, so
# that length alone never makes a document toxic.
_BIAS = -2.0
_LEAK_RANGE = (1e-4, 0.25)
_L1_PENALTY = 0.1
_L2_PENALTY = 0.5
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.2


class StemHashes:
    """Computes 64-bit hashes of each word and of its four- to seven-letter prefixes."""

    def __init__(self):
        bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 1 << 64)]], np.uint64)
        self.powers, self.inverses = np.cumprod(
            np.repeat(bases, CHUNK_CHARS + 2, axis=1), axis=1
        )

    def of(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word offset of each stem in a chunk of text."""
        codes = to_letter_codes(chunk)
        boundaries = np.flatnonzero(np.diff(codes != 0))
        # Include the trailing separator to distinguish a whole word from a longer word's stem.
        word_starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + 1
        word_idx, stem_idx = np.nonzero(
            lengths[:, None] > np.append(0, _STEM_LENGTHS[:-1])
        )
        starts = word_starts[word_idx]
        ends = starts + np.minimum(lengths[word_idx], _STEM_LENGTHS[stem_idx])
        sums = np.cumsum((codes + 1) * self.powers[: len(codes)])
        return ((sums[ends] - sums[starts]) * self.inverses[starts]).view(
            np.int64
        ), starts

    def distinct(self, text: str) -> tuple[np.ndarray]:
        """Return the distinct stem hashes of the full text."""
        return (
            pd.unique(
                np.concatenate([self.of(chunk)[0] for _, chunk in iter_chunks(text)])
            ),
        )


class CueVocabulary:
    """Maps stem hashes to cue ids."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = pd.Index(hashes, np.int64)
        self.stems = StemHashes()

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cue id, sentence start and sentence end of each cue occurrence."""
        cue_ids, offsets = [], []
        for start, chunk in iter_chunks(text):
            hashes, word_offsets = self.stems.of(chunk)
            indices = self.hashes.get_indexer(hashes)
            cue_ids.append(indices[indices >= 0])
            offsets.append(word_offsets[indices >= 0] + start)
        cue_ids = np.concatenate(cue_ids)
        offsets = np.concatenate(offsets)
        matches = _SENTENCE_END.finditer(text) if len(cue_ids) else ()
        boundaries = np.array([0, *(match.end() for match in matches), len(text)])
        sentence_ids = np.searchsorted(boundaries, offsets, side="right")
        return cue_ids, boundaries[sentence_ids - 1], boundaries[sentence_ids]


def _compute_hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with positive cue ``weights`` and a baseline document hazard, ``leak``."""

    cues: CueVocabulary
    weights: np.ndarray
    leak: float

    def judge(self, text: str) -> tuple[float, int, list[tuple[int, int, float]]]:
        """Return the text's score, label and, if toxic, the spans and scores of flagged sentences.

        A sentence is flagged if its score is at least half the highest sentence score.
        """
        cue_ids, starts, ends = self.cues.find(text)
        starts, first_idx, sentence_ids = np.unique(
            starts, return_index=True, return_inverse=True
        )
        hazards = _compute_hazard(np.bincount(sentence_ids, self.weights[cue_ids]))
        score = float(-np.expm1(-self.leak - hazards.sum()))
        if score < 0.5:
            return score, 0, []
        probs = -np.expm1(-hazards)
        is_flagged = probs >= probs.max() / 2
        spans = zip(
            starts[is_flagged],
            ends[first_idx][is_flagged],
            probs[is_flagged],
            strict=True,
        )
        return (
            score,
            1,
            [(pos, pos + len(text[pos:end].rstrip()), p) for pos, end, p in spans],
        )


@dataclass(frozen=True)
class SentenceBags:
    """Labelled documents as bags of sentences, for multiple-instance learning.

    ``cues`` and ``sentences`` have one entry per cue occurrence, ``documents`` has one per
    sentence, and ``is_toxic`` and ``importance`` have one per document.
    """

    cues: np.ndarray
    sentences: np.ndarray
    documents: np.ndarray
    is_toxic: np.ndarray
    importance: np.ndarray


def fit(bags: SentenceBags, candidates: np.ndarray) -> ToxicityModel:
    """Maximise document label likelihood with adaptive gradient steps and an elastic net penalty.

    Weights stay non-negative, so benign words cannot offset toxic ones. The leak is updated from
    the responsibility not assigned to any sentence, as in expectation maximisation.
    """
    weights = np.zeros(len(candidates))
    leak = _LEAK_RANGE[1]
    momentum = np.zeros_like(weights)
    sq_avg = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        evidence = np.bincount(bags.sentences, weights[bags.cues])
        hazards = leak + np.bincount(
            bags.documents, _compute_hazard(evidence), len(bags.is_toxic)
        )
        label_ratio = bags.is_toxic / -np.expm1(-hazards)
        document_grad = bags.importance * (1 - label_ratio)
        sentence_grad = document_grad[bags.documents] / (1 + np.exp(-_BIAS - evidence))
        gradient = np.bincount(bags.cues, sentence_grad[bags.sentences], len(weights))
        gradient = gradient + _L1_PENALTY + _L2_PENALTY * weights
        momentum += 0.1 * (gradient - momentum)
        sq_avg += 0.1 * (gradient**2 - sq_avg)
        update = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * momentum
            / (np.sqrt(sq_avg) + 1)
        )
        weights = np.maximum(weights - update, 0)
        leak = float(
            np.clip(
                leak * np.average(label_ratio, weights=bags.importance), *_LEAK_RANGE
            )
        )
    return ToxicityModel(
        CueVocabulary(candidates[weights > 0]), weights[weights > 0], leak
    )
