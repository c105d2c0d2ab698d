"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Learned filters are convolved over
each chunk and max-pooled, a hidden layer maps the pooled activations to a chunk logit, and the
length-weighted mean of these gives the document logit. Pooling per chunk lets the network detect
features that a passage lacks, such as variety, as well as those it contains.

The network is trained on a bounded sample. Scoring a corpus takes one scan and no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tidelake.llm.arrays import (
    PADDING,
    chunk_texts,
    expand_runs,
    counts_to_offsets,
    iter_sub_batches,
    sigmoid,
    unpack_binary,
)
from tidelake.llm.corpus import (
    sample_labelled_docs,
    configure_arrow_batch_size,
    sanitised_text,
)

CHUNK_BYTES = 96
FILTER_BYTES = 4
N_FILTERS = 64
N_HIDDEN = 32

# This overlap ensures that every filter window lies entirely within some chunk.
_OVERLAP = FILTER_BYTES - 1
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


class Network(NamedTuple):
    """Model parameters. ``filters[j, b]`` holds each filter's weight for byte ``b`` at offset ``j``."""

    filters: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    vote_weights: np.ndarray
    vote_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialise a network that scores every text 0.5."""
        params = (
            # This mean puts the maximum activation in a chunk of typical text near zero.
            rng.normal(-1.1, 1, (FILTER_BYTES, 256, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logit_sums, total_lengths = np.zeros((2, len(texts)))
        for chunks in chunk_texts(texts, CHUNK_BYTES, _OVERLAP, at_once=1024):
            pooled = np.full(
                (len(chunks.values), N_FILTERS), -np.inf, self.filters.dtype
            )
            for activations in self._responses(chunks.values):
                np.maximum(pooled, activations, out=pooled)
            lengths = np.maximum(chunks.lengths, 1.0)
            # Multiply per chunk: in a single matmul, rounding would depend on the chunk's batch position.
            chunk_logits = (self._hidden(pooled[:, None]) @ self.vote_weights)[:, 0]
            np.add.at(logit_sums, chunks.owners, chunk_logits * lengths)
            np.add.at(total_lengths, chunks.owners, lengths)
        return sigmoid(logit_sums / total_lengths + self.vote_bias)

    def gradient(
        self, chunks: np.ndarray, doc_idx: np.ndarray, labels: np.ndarray
    ) -> "Network":
        """Compute the gradient of the mean cross-entropy loss over the documents in a batch."""
        activations = np.stack(list(self._responses(chunks)))
        pooled = activations.max(axis=0)
        positions = np.arange(len(activations), dtype=np.uint8)[:, None, None]
        max_positions = ((activations == pooled) * positions).max(axis=0)
        hidden = self._hidden(pooled)
        lengths = np.maximum((chunks != PADDING).sum(axis=1), 1)
        chunk_weights = lengths / np.bincount(doc_idx, lengths)[doc_idx]
        doc_logits = (
            np.bincount(doc_idx, (hidden @ self.vote_weights) * chunk_weights)
            + self.vote_bias
        )

        grad_doc_logits = (sigmoid(doc_logits) - labels) / len(labels)
        grad_chunk_logits = grad_doc_logits[doc_idx] * chunk_weights
        grad_hidden = np.outer(grad_chunk_logits, self.vote_weights) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden_weights.T
        grad_filters = []
        for offset in range(FILTER_BYTES):
            input_bytes = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_idx = input_bytes * N_FILTERS + np.arange(N_FILTERS)
            grad_filters.append(
                np.bincount(flat_idx.ravel(), grad_pooled.ravel(), 256 * N_FILTERS)
            )
        return Network(
            np.reshape(grad_filters, self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ hidden,
            grad_doc_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the activations of all filters for all chunks, one window position at a time."""
        columns = np.ascontiguousarray(chunks.T, np.intp)
        for start in range(CHUNK_BYTES - _OVERLAP):
            activations = self.filters[0].take(columns[start], axis=0)
            for offset in range(1, FILTER_BYTES):
                activations += self.filters[offset].take(
                    columns[start + offset], axis=0
                )
            yield activations

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden_weights + self.hidden_bias, 0)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    chunks_per_document: int = 12,
    steps: int = 900,
) -> Network:
    """Fit a network to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Trains on at most ``sample_size`` documents, using up to ``chunks_per_document`` evenly spaced
    chunks from each. Null labels are ignored. With no labels, every score is 0.5.
    """

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        text_slices = (texts.slice(i, 1) for i in range(len(texts)))
        return pa.array(
            [
                _sample_chunks_evenly(text, chunks_per_document).tobytes()
                for text in text_slices
            ]
        )

    configure_arrow_batch_size(docs.sparkSession)
    sample = sample_labelled_docs(docs, labels, sample_size).withColumn(
        "text", sample_chunks("text")
    )
    examples = sample.toArrow().sort_by("doc_id")
    data, offsets = unpack_binary(examples["text"].combine_chunks())
    chunk_counts = np.diff(offsets) // CHUNK_BYTES
    return _fit_network(
        data.reshape(-1, CHUNK_BYTES), chunk_counts, examples["label"].to_numpy(), steps
    )


def quality_score(network: Network) -> Column:
    """Return the predicted probability of label 1 for the ``text`` column, without truncation.

    Null text is scored as empty. No other column is read, so identical texts get identical scores.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for sub_batch in iter_sub_batches(texts):
                yield pa.array(network.probabilities(sub_batch))

    return score(sanitised_text())


def _sample_chunks_evenly(text: pa.Array, max_chunks: int) -> np.ndarray:
    chunks = np.concatenate(
        [batch.values for batch in chunk_texts(text, CHUNK_BYTES, _OVERLAP)]
    )
    n_samples = min(max_chunks, len(chunks))
    return chunks[(2 * np.arange(n_samples) + 1) * len(chunks) // (2 * n_samples)]


def _fit_network(
    chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray, steps: int
) -> Network:
    """Train with Adam on random mini-batches of documents, decaying the learning rate to zero."""
    rng = np.random.default_rng(0)
    network = Network.untrained(rng)
    if not len(labels):
        return network
    offsets = counts_to_offsets(chunk_counts)
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        doc_idx, chunk_idx = expand_runs(chunk_counts[batch])
        grads = network.gradient(
            chunks[offsets[batch][doc_idx] + chunk_idx], doc_idx, labels[batch]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        learning_rate *= (1 - _VARIANCE_DECAY**step) ** 0.5 / (
            1 - _MOMENTUM_DECAY**step
        )
        for param, grad, (mean, variance) in zip(network, grads, moments, strict=True):
            mean += (1 - _MOMENTUM_DECAY) * (grad - mean)
            variance += (1 - _VARIANCE_DECAY) * (grad**2 - variance)
            param -= learning_rate * mean / (np.sqrt(variance) + 1e-8)
    return network
