"""A sentence classifier trained on document-level labels using multiple-instance learning.

A sentence is toxic with probability ``sigmoid(bias + sum of feature weights)``, and a document is toxic if any of
its sentences is: the noisy-OR model of Maron and Lozano-Pérez (1998). Features are words and word prefixes, which
generalise to unseen inflections. Weights are sparse and non-negative, so benign text neither accumulates into a
high score nor cancels out toxic content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deskmetrics.llm.batches import sizes_to_offsets, concat_ranges
from deskmetrics.llm.words import SENTENCE_END, tokenize_alphanumeric

# Split longer sentences into chunks so that unpunctuated text is scored consistently.
_SENTENCE_WORDS = 64
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_MIN_LIFT, _MIN_EVIDENCE = 3, 6
_TRAINING_STEPS = 300


class Sentences:
    """Sentence boundaries for a batch of texts, with the features of each distinct word."""

    def __init__(self, texts: pa.Array):
        self.words = words = tokenize_alphanumeric(texts)
        is_start = np.zeros(len(words.hashes) + 1, bool)
        is_start[words.offsets] = is_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == SENTENCE_END))
        ] = True
        bounds = np.flatnonzero(is_start)
        n_chunks = -(-np.diff(bounds) // _SENTENCE_WORDS)
        self.first = (
            np.repeat(bounds[:-1], n_chunks)
            + concat_ranges(0, n_chunks) * _SENTENCE_WORDS
        )
        self.sizes = np.diff(self.first, append=len(words.hashes))
        self.owners = words.owners[self.first]

        encoded = pa.array(words.hashes).dictionary_encode()
        self._terms = encoded.indices.to_numpy()
        term_positions = np.empty(len(encoded.dictionary), np.int64)
        term_positions[self._terms] = np.arange(len(self._terms))
        starts = words.starts[term_positions]
        self._n_terms = len(term_positions)
        n_stems = (
            np.clip(
                words.ends[term_positions] - starts, _SHORTEST_STEM, _LONGEST_STEM + 1
            )
            - _SHORTEST_STEM
        )
        stems = words.hash_bytes(
            np.repeat(starts, n_stems), concat_ranges(_SHORTEST_STEM, n_stems)
        )
        self.features = np.append(~words.hashes[term_positions], stems)
        self._feature_terms = np.append(
            np.arange(len(term_positions)),
            np.repeat(np.arange(len(term_positions)), n_stems),
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired sentence indices and feature indices into the sorted ``vocabulary``.

        A pair appears once per distinct word with that feature, so several words sharing a stem outweigh a single
        word that may match it by chance.
        """
        vocab_indices = np.searchsorted(vocabulary, self.features)
        in_vocab = np.flatnonzero(
            np.append(vocabulary, np.uint64(0))[vocab_indices] == self.features
        )
        in_vocab = in_vocab[np.argsort(self._feature_terms[in_vocab])]
        counts = np.bincount(self._feature_terms[in_vocab], minlength=self._n_terms)
        matched_words = np.flatnonzero(counts[self._terms])
        sentences, terms = _distinct_pairs(
            np.searchsorted(self.first, matched_words, "right") - 1,
            self._terms[matched_words],
        )
        features = vocab_indices[in_vocab][
            concat_ranges(sizes_to_offsets(counts)[terms], counts[terms])
        ]
        return np.repeat(sentences, counts[terms]), features


@dataclass(frozen=True)
class NoisyOrModel:
    """Model parameters: sorted hashes of the selected ``features``, their ``weights`` and the sentence ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def hazards(self, sentences: Sentences) -> np.ndarray:
        """Return ``-log(1 - p)`` for each sentence. A document's score is ``1 - exp(-sum)`` over its sentences."""
        rows, features = sentences.occurrences(self.features)
        return np.logaddexp(
            0,
            self.bias + np.bincount(rows, self.weights[features], len(sentences.first)),
        )


def fit_noisy_or(
    examples: Sequence[pa.RecordBatch], max_features: int, penalty: float
) -> NoisyOrModel:
    """Fit by penalised maximum likelihood on ``examples``, which have ``text`` and a boolean ``toxic`` label.

    Each weight's L2 penalty is ``penalty`` divided by its feature's evidence. This shrinks spurious features while
    letting a well-supported one grow until a single occurrence flags a document.
    """
    labels = np.concatenate([np.empty(0, bool), *map(_get_labels, examples)])
    if labels.all() or not labels.any():
        return NoisyOrModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    features, evidence = _select_features(examples, labels.mean(), max_features)
    doc_indices, rows, columns = [], [], []
    for batch, doc_offset in zip(examples, sizes_to_offsets(list(map(len, examples)))):
        sentences = Sentences(batch["text"])
        batch_rows, batch_columns = sentences.occurrences(features)
        rows.append(batch_rows + sum(map(len, doc_indices)))
        columns.append(batch_columns)
        doc_indices.append(sentences.owners + doc_offset)
    weights, bias = _run_gradient_ascent(
        labels, *map(np.concatenate, (doc_indices, rows, columns)), penalty / evidence
    )
    return NoisyOrModel(features[weights > 0], weights[weights > 0], bias)


def _select_features(
    examples: Sequence[pa.RecordBatch], prior: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly over-represented in toxic documents, sorted, with their evidence.

    Evidence is the log-likelihood ratio of a feature's observed toxic rate against the ``prior``.
    """
    toxic_features = np.concatenate(
        [Sentences(batch["text"].filter(batch["toxic"])).features for batch in examples]
    )
    features = np.sort(pa.array(toxic_features).unique().to_numpy())
    counts = np.zeros((2, len(features)), np.int64)
    for batch in examples:
        sentences = Sentences(batch["text"])
        rows, columns = sentences.occurrences(features)
        doc_indices, columns = _distinct_pairs(sentences.owners[rows], columns)
        np.add.at(counts, (_get_labels(batch)[doc_indices].astype(int), columns), 1)
    expected = np.outer([1 - prior, prior], counts.sum(axis=0))
    evidence = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    meets_min_lift = counts[1] / prior >= _MIN_LIFT * counts[0] / (1 - prior)
    candidates = np.flatnonzero(
        meets_min_lift & (counts[1] > 1) & (evidence >= _MIN_EVIDENCE)
    )
    selected = np.sort(
        candidates[np.argsort(-evidence[candidates], kind="stable")[:max_features]]
    )
    return features[selected], evidence[selected]


def _run_gradient_ascent(
    labels: np.ndarray,
    doc_indices: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by gradient ascent on a sparse sentence-feature matrix.

    ``rows`` and ``columns`` are the matrix coordinates, and ``doc_indices`` maps each sentence to its document.

    Toxic documents contribute positive gradients and non-toxic ones negative gradients. Updates use the normalised
    difference of the two, so rare features train as fast as common ones. A document's featureless sentences have
    identical scores and are collapsed into one weighted row.
    """
    weights, bias = np.zeros(len(penalties)), np.log(
        labels.sum() / (len(doc_indices) + labels.sum())
    )
    nonempty_rows, rows = np.unique(rows, return_inverse=True)
    sentence_counts = np.append(
        np.ones(len(nonempty_rows)),
        np.bincount(np.delete(doc_indices, nonempty_rows), minlength=len(labels)),
    )
    doc_indices = np.append(doc_indices[nonempty_rows], np.arange(len(labels)))
    for learning_rate in np.linspace(0.5, 0, _TRAINING_STEPS):
        hazards = np.logaddexp(
            0, bias + np.bincount(rows, weights[columns], len(doc_indices))
        )
        expected_toxic = -np.expm1(-hazards) * sentence_counts
        odds = np.expm1(
            np.clip(np.bincount(doc_indices, hazards * sentence_counts), 1e-12, 500)
        )
        pos_grad, neg_grad = (
            expected_toxic * (labels / odds)[doc_indices],
            expected_toxic * ~labels[doc_indices],
        )
        feature_pos_grad, feature_neg_grad = (
            np.bincount(columns, grad[rows], len(weights))
            for grad in (pos_grad, neg_grad)
        )
        weights = np.maximum(
            weights
            + learning_rate
            * _normalized_difference(
                feature_pos_grad, feature_neg_grad + penalties * weights
            ),
            0,
        )
        bias += learning_rate * _normalized_difference(pos_grad.sum(), neg_grad.sum())
    return weights, float(bias)


def _normalized_difference(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    return (positive - negative) / np.maximum(positive + negative, 1e-300)


def _get_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["toxic"].to_numpy(zero_copy_only=False)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = pa.array(first << 32 | second).unique().to_numpy()
    return packed >> 32, packed & 0xFFFFFFFF
