"""A linear softmax over the averaged embeddings of hashed subwords (Joulin et al., 2017)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from phoneshelf.llm.kernels.characters import to_letter_codes, iter_chunks

UNDETERMINED = "und"

_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_LEARNING_RATE = 0.5
_PASSAGE_CHARS = (8, 512)
_LOGIT_SCALE_GRID = np.geomspace(1 / 8, 32, 49)
# Predictions below 50% probability are always rejected; high-confidence ones never are.
_THRESHOLD_RANGE = (0.5, 0.9)

Example = tuple[str, int]


def has_letter(text: str) -> bool:
    """Return whether the text contains a character in Unicode category L."""
    return any(map(str.isalpha, text))


def hash_subwords(chunk: str) -> np.ndarray:
    """Return the hash buckets of each word's character 2- to 4-grams, including word boundaries."""
    codes = to_letter_codes(chunk)
    is_letter = codes != 0
    hashes = (codes[:-1] * _HASH_MULTIPLIER + codes[1:] + 1) * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter[:-1] | is_letter[1:]]]
    is_within_word = np.ones(len(hashes), bool)
    for offset in range(2, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        is_within_word = is_within_word[:-1] & is_letter[offset - 1 : -1]
        ngram_hashes.append(hashes[is_within_word])
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one ``embeddings`` row per bucket and one ``output`` column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float = _THRESHOLD_RANGE[0]

    def logits(self, text: str) -> np.ndarray:
        """Compute the logits from the mean embedding of the text's subwords."""
        total, count = np.zeros(len(self.output)), 0
        for _, chunk in iter_chunks(text):
            vectors = self.embeddings.take(hash_subwords(chunk), axis=0)
            total += np.ones(len(vectors), np.float32) @ vectors
            count += len(vectors)
        return total @ self.output / max(count, 1)

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether it is rejected."""
        if not (self.languages and has_letter(text)):
            return UNDETERMINED, 0.0, not has_letter(text)
        probs = _softmax(self.logits(text))
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score < self.threshold


def _sample_passage(text: str, rng: np.random.Generator) -> str:
    """Sample a substring with a random start and a log-uniform length."""
    min_chars, max_chars = _PASSAGE_CHARS
    length = int(min_chars * (max_chars / min_chars) ** rng.random())
    start = int(rng.random() * max(len(text) - length + 1, 1))
    return text[start : start + length]


def train_sgd(
    examples: Sequence[Example],
    languages: Sequence[str],
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train with SGD on the cross-entropy loss, sampling one passage of one example per step.

    Embeddings are initialised to zero, so unseen subwords do not favour any language.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    output = rng.standard_normal((_EMBEDDING_DIM, len(languages)), np.float32)
    for step, example_idx in enumerate(rng.integers(len(examples), size=steps)):
        text, label = examples[example_idx]
        buckets, counts = np.unique(
            hash_subwords(_sample_passage(text, rng)), return_counts=True
        )
        weights = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = embeddings[buckets]
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(weights, output @ error)
        output -= np.outer(hidden, error)
    if len(languages) < _EMBEDDING_DIM:
        # Both layers are linear, so their product gives the same logits from a narrower table.
        embeddings = embeddings @ output
        output = np.eye(len(languages))
    return LanguageModel(tuple(languages), embeddings, output)


def calibrate(
    model: LanguageModel,
    holdout: Sequence[Example],
    reject_rate: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Calibrate probabilities with temperature scaling and set the rejection threshold.

    The scale minimises cross entropy on the full holdout texts and passages sampled from them. The
    threshold is conformal: a new in-distribution text is rejected with probability ``reject_rate``.
    """
    texts, labels = zip(*holdout, strict=True)
    passages = [_sample_passage(text, rng) for text in texts]
    logits = np.array([model.logits(text) for text in (*texts, *passages)])
    # Smooth labels as in Platt scaling: n examples cannot show an error rate below about 1 in n.
    smoothing = 1 / (len(logits) + 2)
    num_classes = len(model.languages)
    targets = (
        np.eye(num_classes)[[*labels, *labels]] * (1 - smoothing)
        + smoothing / num_classes
    )

    def cross_entropy(scale: float) -> float:
        scaled = scale * logits
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    scale = min(_LOGIT_SCALE_GRID, key=cross_entropy)
    scores = [0.0, *np.sort(_softmax(scale * logits[: len(texts)]).max(axis=1))]
    threshold = np.clip(
        scores[math.floor(reject_rate * len(scores))], *_THRESHOLD_RANGE
    )
    return replace(model, output=scale * model.output, threshold=float(threshold))
