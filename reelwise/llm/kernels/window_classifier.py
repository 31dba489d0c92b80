"""A text classifier that scores overlapping windows of words and takes the maximum as the score of the text.

Words are represented by hashed features: the word itself and its character n-grams. Each feature has a learned
embedding and an evidence score, which measures how confidently it is more frequent in positive texts. The evidence
lets the network learn which window of a long text matters from only a few labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.llm.kernels.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)
from reelwise.llm.kernels.shingle_sets import shingle_sets
from reelwise.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    expand_group_indices,
)

WINDOW_WORDS, STRIDE_WORDS = 32, 24
NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 19
EMBEDDING_SIZE, HIDDEN_SIZE = 4, 8
N_INPUTS = 2 * EMBEDDING_SIZE + 3
WINDOWS_PER_BATCH = 256
DEDUP_SHINGLE_WORDS = 5

N_FOLDS = 10
N_EPOCHS = 3
STEPS_PER_EPOCH = 80
BATCH_WINDOWS = 64
NETWORK_RATE, EMBEDDING_RATE = 0.02, 0.05
# Label noise: the probability that a text with no positive window is labelled positive. Avoids memorizing such texts.
UNEXPLAINED_SHARE = 0.05

WEIGHTS_SCHEMA = "name string, shape array<bigint>, values binary"


class Classifier(NamedTuple):
    network: Weights
    embeddings: np.ndarray
    evidence: np.ndarray


class WindowedTexts:
    """A block of texts as ``windows`` of dictionary-encoded word ids. Short windows are padded with -1.

    Every text has at least one window, and the windows of text ``i`` start at ``first_windows[i]``.
    """

    def __init__(self, texts: Sequence[bytes | None]):
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.counts = words.counts
        self.word_features = _hash_features(encoded.dictionary.to_numpy())

        occurrences = np.empty(len(self.word_features), np.int64)
        occurrences[self.numbers] = np.arange(len(self.numbers))
        starts = words.starts[occurrences] - 1
        ends = words.ends[occurrences] + 1
        word_ids, offsets = expand_group_indices(ends - starts - 2)
        ngram_starts = starts[word_ids] + offsets
        ngrams = [
            _hash_features(
                words.load(
                    ngram_starts, np.minimum(size, ends[word_ids] - ngram_starts)
                )
            )
            for size in NGRAM_SIZES
        ]
        self.gram_features = np.stack(ngrams, axis=1).ravel()
        self.n_grams = (ends - starts - 2) * len(NGRAM_SIZES)
        self.first_grams = np.cumsum(self.n_grams) - self.n_grams

        n_windows = -(-np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS) + 1
        self.first_windows = np.cumsum(n_windows) - n_windows
        text_ids, offsets = expand_group_indices(n_windows)
        positions = (words.bounds[text_ids] + offsets * STRIDE_WORDS)[
            :, None
        ] + np.arange(WINDOW_WORDS)
        positions[positions >= words.bounds[text_ids + 1, None]] = -1
        self.windows = np.append(self.numbers, np.int32(-1))[positions]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return two parallel arrays: the index into ``word_ids`` and the hashed feature of each n-gram."""
        word_indices, offsets = expand_group_indices(self.n_grams[word_ids])
        return (
            word_indices,
            self.gram_features[self.first_grams[word_ids][word_indices] + offsets],
        )

    def inputs(self, model: Classifier, word_ids: np.ndarray) -> np.ndarray:
        """Return one input vector per word, plus a trailing zero vector for padding."""
        vectors = np.zeros((len(word_ids) + 1, N_INPUTS), np.float32)
        if len(word_ids):
            features = self.word_features[word_ids]
            ngrams = self.grams_of(word_ids)[1]
            sizes = self.n_grams[word_ids]
            offsets = np.cumsum(sizes) - sizes
            evidence = model.evidence[ngrams]
            vectors[:-1] = np.column_stack(
                [
                    model.embeddings.take(features, axis=0),
                    np.add.reduceat(model.embeddings.take(ngrams, axis=0), offsets)
                    / sizes[:, None],
                    model.evidence[features],
                    np.maximum.reduceat(evidence, offsets),
                    np.log1p(np.add.reduceat(evidence, offsets)),
                ]
            )
        return vectors

    def logits(self, model: Classifier) -> np.ndarray:
        """Return the logit of every window."""
        vectors = self.inputs(model, np.arange(len(self.word_features)))
        batches = np.array_split(
            self.windows, -(-len(self.windows) // WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                ForwardPass(model.network, vectors.take(batch.T, axis=0)).logits
                for batch in batches
            ]
        )

    def best_windows(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring window of each text."""
        return self.windows[
            self.first_windows
            + [group.argmax() for group in np.split(scores, self.first_windows[1:])]
        ]

    def feature_counts(self, labels: np.ndarray) -> np.ndarray:
        """Return the document frequency of each feature per class."""
        counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for label, word_ids in zip(
            labels, np.split(self.numbers, np.cumsum(self.counts)[:-1])
        ):
            counts[
                label,
                np.append(
                    self.word_features[word_ids], self.grams_of(np.unique(word_ids))[1]
                ),
            ] += 1
        return counts


def score_texts(model: Classifier, texts: Sequence[bytes | None]) -> np.ndarray:
    """Return the maximum window probability of each text, or 0 for a text with no words."""
    windowed = WindowedTexts(texts)
    max_logits = np.maximum.reduceat(windowed.logits(model), windowed.first_windows)
    return np.where(windowed.counts > 0, sigmoid(max_logits.astype(np.float64)), 0.0)


def fit_sample(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Fit a classifier on ``text, label`` rows sorted by ``place``, and yield one row per weight array."""
    if batches := list(batches):
        sample = pa.Table.from_batches(batches).sort_by("place")
        network, embeddings, evidence = fit_classifier(
            sample["text"].to_pylist(), sample["label"].to_pylist(), seed
        )
        for name, values in (
            network | {"embeddings": embeddings, "evidence": evidence}
        ).items():
            yield pa.record_batch(
                {"name": [name], "shape": [values.shape], "values": [values.tobytes()]}
            )


def classifier_from_rows(
    rows: Sequence[tuple[str, list[int], bytes]], seed: int
) -> Classifier:
    """Deserialize the output of :func:`fit_sample`. No rows (an empty sample) give an always-negative classifier."""
    if not rows:
        return fit_classifier([], [], seed)
    arrays = {
        name: np.frombuffer(values, np.float32).reshape(shape)
        for name, shape, values in rows
    }
    return Classifier(
        embeddings=arrays.pop("embeddings"),
        evidence=arrays.pop("evidence"),
        network=arrays,
    )


def fit_classifier(
    texts: Sequence[bytes | None], labels: Sequence[int], seed: int
) -> Classifier:
    """Fit on texts labelled 0 or 1, with balanced classes. If only one class is present, always predict that class.

    The loss uses each text's highest-scoring window, selected by evidence in the first epoch and by logit in each
    later one. Training always uses out-of-fold evidence, so the evidence is as reliable as it will be on unseen texts.
    """
    rng, (texts, labels) = np.random.default_rng(seed), _deduplicate_texts(
        texts, labels
    )
    embeddings = np.zeros((1 << FEATURE_BITS, EMBEDDING_SIZE), np.float32)
    zero_evidence = np.zeros(len(embeddings), np.float32)
    model = Classifier(
        init_weights(N_INPUTS, HIDDEN_SIZE, rng), embeddings, zero_evidence
    )
    class_sizes = np.bincount(labels, minlength=2)
    if not class_sizes.all():
        model.network["output"][:], model.network["output_bias"][:] = 0, (
            5 if class_sizes[1] else -5
        )
        return model

    label_order = np.argsort(labels, kind="stable")
    fold_rows = [
        label_order[fold::N_FOLDS] for fold in range(min(N_FOLDS, len(labels)))
    ]
    folds = [
        (WindowedTexts([texts[row] for row in rows]), labels[rows])
        for rows in fold_rows
    ]
    fold_counts = [
        windowed.feature_counts(fold_labels) for windowed, fold_labels in folds
    ]
    total_counts = sum(fold_counts)
    fold_models = [
        model._replace(
            evidence=_feature_log_ratios(
                total_counts - fold_counts.pop(0),
                class_sizes - np.bincount(fold_labels, minlength=2),
            )
        )
        for _, fold_labels in folds
    ]
    optimizer = Adam(model.network)
    for epoch in range(N_EPOCHS):
        top_windows = [
            windowed.best_windows(
                windowed.logits(fold_model)
                if epoch
                else _sum_window_evidence(windowed, fold_model)
            )
            for (windowed, _), fold_model in zip(folds, fold_models)
        ]
        for step in range(STEPS_PER_EPOCH):
            fold = step % len(folds)
            windowed, fold_labels = folds[fold]
            sample_weights = 1 / class_sizes[fold_labels]
            rows = rng.choice(
                len(fold_labels), BATCH_WINDOWS, p=sample_weights / sample_weights.sum()
            )
            _train_step(
                fold_models[fold],
                optimizer,
                windowed,
                top_windows[fold][rows],
                fold_labels[rows],
                1 - epoch / N_EPOCHS,
            )
    return model._replace(evidence=_feature_log_ratios(total_counts, class_sizes))


def _deduplicate_texts(
    texts: Sequence[bytes | None], labels: Sequence[int]
) -> tuple[list[bytes | None], np.ndarray]:
    """Keep one text per label and minimum shingle hash, so that duplicates do not inflate their words' evidence."""
    texts_by_key = {
        (label, *shingle_sets([text], DEDUP_SHINGLE_WORDS)[0][:1]): text
        for text, label in zip(texts, labels)
    }
    return list(texts_by_key.values()), np.array(
        [label for label, *_ in texts_by_key], np.int64
    )


def _train_step(
    model: Classifier,
    optimizer: Adam,
    windowed: WindowedTexts,
    windows: np.ndarray,
    labels: np.ndarray,
    lr_scale: float,
):
    """Take one gradient step on the cross-entropy of a batch of windows, updating the network and their embeddings."""
    word_ids = np.unique(windows[windows >= 0])
    input_indices = np.where(windows.T >= 0, np.searchsorted(word_ids, windows.T), -1)
    forward = ForwardPass(
        model.network, windowed.inputs(model, word_ids)[input_indices]
    )
    probs = sigmoid(forward.logits)
    soft_targets = labels * probs / (probs + UNEXPLAINED_SHARE * (1 - probs))
    weight_grads, input_grads = forward.gradients(
        ((probs - soft_targets) / len(labels)).astype(np.float32)
    )
    optimizer.update(weight_grads, lr_scale * NETWORK_RATE)

    updates = np.zeros((len(word_ids) + 1, 2 * EMBEDDING_SIZE), np.float32)
    np.add.at(
        updates,
        input_indices,
        -lr_scale * EMBEDDING_RATE * input_grads[..., : 2 * EMBEDDING_SIZE],
    )
    word_updates, ngram_updates = np.split(updates[:-1], 2, axis=1)
    word_indices, ngrams = windowed.grams_of(word_ids)
    np.add.at(model.embeddings, windowed.word_features[word_ids], word_updates)
    np.add.at(
        model.embeddings,
        ngrams,
        (ngram_updates / windowed.n_grams[word_ids, None]).astype(np.float32)[
            word_indices
        ],
    )


def _feature_log_ratios(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return each feature's positive-to-negative log rate ratio minus two standard errors, clipped at 0 and halved."""
    smoothed = counts.astype(np.float32) + 0.5
    log_negative, log_positive = np.log(
        smoothed / (class_sizes[:, None] + 1).astype(np.float32)
    )
    return (
        np.maximum(
            log_positive - log_negative - 2 * np.sqrt((1 / smoothed).sum(axis=0)), 0
        )
        * (counts[1] > 1)
        / 2
    )


def _sum_window_evidence(windowed: WindowedTexts, model: Classifier) -> np.ndarray:
    word_scores = (
        windowed.inputs(model, np.arange(len(windowed.word_features)))[
            :, 2 * EMBEDDING_SIZE :
        ]
        ** 2
    ).sum(axis=1)
    return word_scores[windowed.windows].sum(axis=1)


def _hash_features(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(GOLDEN_RATIO_64)) >> (64 - FEATURE_BITS)).astype(
        np.int32
    )
