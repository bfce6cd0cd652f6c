"""A semi-Markov conditional random field over segments of bounded length.

Based on Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004).
A token sequence is split into segments. Each is either a single non-entity token with label 0, or a
candidate segment labelled with an entity type. A segmentation's score is the sum of its entities'
segment-level feature weights and the transition weights between adjacent labels.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
FEATURE_BITS = 18

Entity = tuple[int, int, int]


class Candidates(NamedTuple):
    """Token spans from `starts` to `ends` (exclusive), each with a row of feature indices below `2 ** FEATURE_BITS`."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Model(NamedTuple):
    """CRF parameters: `weights` by feature and entity type (label 1 is column 0), and label-to-label `transitions`.

    The outside-to-outside transition is fixed at 0 so that text without entities scores 0 regardless of length.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def decode(self, candidates: Iterable[Candidates]) -> list[Entity]:
        """Return the (start, end, label) of each entity in the best segmentation, using Viterbi decoding."""
        transitions = self.transitions
        # Prune a segment if labelling its tokens as outside scores higher regardless of the adjacent labels.
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        segments_by_end: dict[int, list[tuple[int, int, float]]] = {}
        for starts, ends, features in candidates:
            scores = self.scores(features)
            for row, column in zip(*np.nonzero(scores + max_gain[1:] > 0), strict=True):
                segments_by_end.setdefault(int(ends[row]), []).append(
                    (int(starts[row]), int(column) + 1, scores[row, column])
                )
        if not segments_by_end:
            return []
        bounds = sorted(
            {
                *segments_by_end,
                max(segments_by_end) + 1,
                *(
                    start
                    for segments in segments_by_end.values()
                    for start, _, _ in segments
                ),
            }
        )

        best_scores = {bound: np.full(len(transitions), -np.inf) for bound in bounds}
        best_scores[bounds[0]][OUTSIDE] = 0
        backpointers = {}
        for prev_bound, end in pairwise(bounds):
            for start, label, score in [
                (prev_bound, OUTSIDE, 0.0),
                *segments_by_end.get(end, ()),
            ]:
                path_scores = best_scores[start] + transitions[:, label] + score
                if path_scores.max() > best_scores[end][label]:
                    best_scores[end][label], backpointers[end, label] = (
                        path_scores.max(),
                        (start, int(path_scores.argmax())),
                    )

        entities, end, label = [], bounds[-1], OUTSIDE
        while end != bounds[0]:
            start, prev_label = backpointers[end, label]
            if label != OUTSIDE:
                entities.append((start, end, label))
            end, label = start, prev_label
        return entities[::-1]

    def expectations(
        self, batch: Sequence[Candidates]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability of each (candidate, type) pair and the expected transition counts.

        Runs the forward-backward algorithm, vectorised over a batch of short sequences.
        """
        starts, ends, features = map(np.concatenate, zip(*batch, strict=True))
        seq_indices = np.repeat(
            np.arange(len(batch)), [len(candidates.starts) for candidates in batch]
        )
        n_tokens = ends.max() + 1
        max_span = (ends - starts).max()
        n_labels = len(self.transitions)
        exp_transitions = np.exp(self.transitions)
        exp_scores = np.exp(self.scores(features).astype(np.float64))
        potentials = np.zeros((n_tokens, max_span, len(batch), n_labels))
        potentials[:, 0, :, OUTSIDE] = 1
        potentials[starts, ends - starts - 1, seq_indices, 1:] = exp_scores

        forward, backward, incoming, outgoing = np.zeros(
            (4, n_tokens + max_span + 1, len(batch), n_labels)
        )
        forward[0, :, OUTSIDE] = backward[n_tokens] = 1
        for pos in range(n_tokens):
            incoming[pos] = forward[pos] @ exp_transitions
            forward[pos + 1 : pos + 1 + max_span] += incoming[pos] * potentials[pos]
        for pos in reversed(range(n_tokens)):
            outgoing[pos] = (
                potentials[pos] * backward[pos + 1 : pos + 1 + max_span]
            ).sum(axis=0)
            backward[pos] = outgoing[pos] @ exp_transitions.T
        normalizers = backward[0, :, OUTSIDE, None]
        marginals = (
            incoming[starts, seq_indices, 1:]
            * exp_scores
            * backward[ends, seq_indices, 1:]
            / normalizers[seq_indices]
        )
        return marginals, exp_transitions * (
            (forward / normalizers).reshape(-1, n_labels).T
            @ outgoing.reshape(-1, n_labels)
        )


def train(
    examples: Sequence[tuple[Candidates, Sequence[Entity]]],
    n_types: int,
    epochs: int = 4,
    batch_size: int = 32,
    learning_rate: float = 0.5,
) -> Model:
    """Fit a maximum-likelihood model with AdaGrad. Each gold entity must be among its example's candidates."""
    model = Model(
        np.zeros((2**FEATURE_BITS, n_types), np.float32),
        np.zeros((n_types + 1, n_types + 1)),
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    encoded = [
        (candidates, *_encode_gold_segmentation(candidates, entities, n_types))
        for candidates, entities in examples
    ]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(encoded))
        for start in range(0, len(order), batch_size):
            batch, targets, gold_transitions = zip(
                *(encoded[i] for i in order[start : start + batch_size]), strict=True
            )
            marginals, expected_transitions = model.expectations(batch)
            errors = np.concatenate(targets) - marginals
            needs_update = np.abs(errors).max(axis=1) > 1e-4
            features = np.concatenate([candidates.features for candidates in batch])[
                needs_update
            ]
            active_features, inverse_indices = np.unique(
                features.reshape(-1), return_inverse=True
            )
            errors_by_type = np.repeat(
                errors[needs_update], features.shape[1], axis=0
            ).T
            gradient = np.stack(
                [
                    np.bincount(inverse_indices, column, len(active_features))
                    for column in errors_by_type
                ],
                axis=1,
            )
            weight_accumulator[active_features] += gradient**2
            model.weights[active_features] += (
                learning_rate * gradient / np.sqrt(weight_accumulator[active_features])
            )

            gradient = sum(gold_transitions) - expected_transitions
            gradient[OUTSIDE, OUTSIDE] = 0
            transition_accumulator += gradient**2
            model.transitions[:] += (
                learning_rate * gradient / np.sqrt(transition_accumulator)
            )
    return model


def _encode_gold_segmentation(
    candidates: Candidates, entities: Sequence[Entity], n_types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the gold segmentation as candidate indicators and transition counts, matching `Model.expectations`."""
    targets = np.zeros((len(candidates.starts), n_types), np.int8)
    transition_counts = np.zeros((n_types + 1, n_types + 1))
    labels, prev_end = [], -1
    for start, end, label in sorted(entities):
        targets[(candidates.starts == start) & (candidates.ends == end), label - 1] = 1
        labels += [label] if start == prev_end else [OUTSIDE, label]
        prev_end = end
    for transition in pairwise([*labels, OUTSIDE]):
        transition_counts[transition] += 1
    return targets, transition_counts
