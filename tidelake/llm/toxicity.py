"""Toxicity scoring that is robust to leetspeak, spacing and repetition.

Texts are first deobfuscated by :mod:`tidelake.llm.deobfuscation`. A word's score is the smoothed
fraction of toxic documents among those containing the word or one of its stems. A logistic
regression over the top few word scores gives the document score. Text length is also a feature,
because long texts contain high-scoring words by chance. It is scaled to a bounded range so that
padding cannot mask real insults.

The lexicon and the regression are fitted on a bounded sample. Scoring a corpus takes one scan and
no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from tidelake.llm.arrays import (
    expand_runs,
    normalise_letters,
    build_list_array,
    iter_sub_batches,
    iter_paired_sub_batches,
    run_start_mask,
    sigmoid,
    hash_strings,
    dictionary_encode_words,
)
from tidelake.llm.corpus import sample_labelled_docs, sanitised_text
from tidelake.llm.deobfuscation import train_character_model, restore, deobfuscate_text
from tidelake.session import Scratch

# A word's features are the full word and its prefixes of these byte lengths.
STEM_BYTES = (4, 5, 6, 7, 8)
N_STRONGEST = 4

# Pseudocount of non-toxic documents added to every feature.
_SMOOTHING = 5
_REFERENCE_LENGTH = 2000
_L2_PENALTY = 0.05
_NEWTON_STEPS = 30


class Lexicon(NamedTuple):
    """Hashes of predictive ``features``, with total and toxic document counts for each."""

    features: np.ndarray
    n_documents: np.ndarray
    n_toxic: np.ndarray

    def evidence(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's top distinct-word scores in descending order, and its scaled length.

        For texts used to build the lexicon, pass ``training_labels`` to get leave-one-out scores.
        """
        words = dictionary_encode_words(normalise_letters(texts))
        hashes = hash_strings(words.distinct, STEM_BYTES).view(np.int64)
        feature_idx = (
            pc.index_in(hashes.ravel(), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        feature_idx = feature_idx.reshape(hashes.shape)
        in_lexicon = (feature_idx >= 0).any(axis=1)[words.places]
        text_idx, word_idx = _distinct_pairs(
            expand_runs(words.counts)[0][in_lexicon], words.places[in_lexicon]
        )
        feature_idx = feature_idx[word_idx]
        n_toxic = self.n_toxic[feature_idx]
        n_documents = self.n_documents[feature_idx]
        if training_labels is not None:
            n_toxic = n_toxic - training_labels[text_idx, None]
            n_documents = n_documents - 1
        word_scores = (n_toxic / (n_documents + _SMOOTHING) * (feature_idx >= 0)).max(
            axis=1
        )

        _, ranks = expand_runs(np.bincount(text_idx))
        is_top = ranks < N_STRONGEST
        top_scores = np.zeros((len(texts), N_STRONGEST))
        top_scores[text_idx[is_top], ranks[is_top]] = word_scores[
            np.lexsort((-word_scores, text_idx))[is_top]
        ]
        lengths = pc.utf8_length(texts).to_numpy()
        return np.column_stack([top_scores, lengths / (lengths + _REFERENCE_LENGTH)])


class ToxicityModel(NamedTuple):
    """The character model, lexicon and logistic regression coefficients used for scoring."""

    characters: np.ndarray
    lexicon: Lexicon
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    lexicon_size: int = 50_000,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    The character model is trained on all ``docs``. The lexicon and regression are fitted on at most
    ``sample_size`` labelled documents, keeping the top ``lexicon_size`` features. Null labels are
    ignored. If there are no positive labels, every score is 0.
    """
    character_model = train_character_model(docs)
    sample = sample_labelled_docs(docs, labels, sample_size)
    with Scratch() as scratch:
        # Deduplicate so that copies of a text cannot leak its label into leave-one-out scores.
        deduplicated = sample.select("label", "text").distinct()
        sample = scratch.table(
            deduplicated.withColumn("text", deobfuscate_text(character_model))
        )
        lexicon = _build_lexicon(sample, lexicon_size)

        @arrow_udf("array<double>")
        def extract_features_udf(
            texts: pa.Array, training_labels: pa.Array
        ) -> pa.Array:
            sub_batches = iter_paired_sub_batches(texts, training_labels)
            features = np.concatenate(
                [
                    lexicon.evidence(sub_texts, y.to_numpy())
                    for sub_texts, y in sub_batches
                ]
            )
            return build_list_array(
                np.full(len(texts), features.shape[1]), features.ravel()
            )

        examples = sorted(
            sample.select("label", extract_features_udf("text", "label")).collect()
        )
    if not any(label for label, _ in examples):
        return ToxicityModel(
            character_model, lexicon, np.zeros(N_STRONGEST + 1), -np.inf
        )
    *weights, bias = _fit_logistic_regression(
        *map(np.array, zip(*examples, strict=True))
    )
    return ToxicityModel(character_model, lexicon, np.array(weights), bias)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the ``text`` column is toxic, considering all of its words.

    Null or empty text is scored as text with no lexicon matches. No other column is read, so
    identical texts get identical scores.
    """

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for sub_batch in iter_sub_batches(texts):
                features = model.lexicon.evidence(restore(sub_batch, model.characters))
                yield pa.array(
                    sigmoid((features * model.weights).sum(axis=1) + model.bias)
                )

    return score_udf(sanitised_text())


def _build_lexicon(sample: DataFrame, max_features: int) -> Lexicon:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels in iter_paired_sub_batches(batch["text"], batch["label"]):
                words = dictionary_encode_words(normalise_letters(texts))
                hashes = hash_strings(words.distinct, STEM_BYTES).view(np.int64)
                features, inverse = np.unique(hashes, return_inverse=True)
                text_idx, word_idx = _distinct_pairs(
                    expand_runs(words.counts)[0], words.places
                )
                text_idx, feature_idx = _distinct_pairs(
                    text_idx[:, None], inverse[word_idx]
                )
                n_toxic = np.bincount(feature_idx, labels.to_numpy()[text_idx]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    [features, np.bincount(feature_idx), n_toxic], Lexicon._fields
                )

    partial_counts = sample.mapInArrow(
        count_features, "features long, n_documents long, n_toxic long"
    )
    counts = (
        partial_counts.groupBy("features")
        .sum("n_documents", "n_toxic")
        .toDF(*Lexicon._fields)
    )
    feature_score = col("n_toxic") / (col("n_documents") + _SMOOTHING)
    base_rate = sample.agg(avg("label")).first()[0]
    predictive_features = counts.filter(
        (col("n_toxic") > 1) & (feature_score > base_rate)
    )
    top_features = (
        predictive_features.orderBy(feature_score.desc(), "features")
        .limit(max_features)
        .toArrow()
    )
    return Lexicon(*(column.to_numpy() for column in top_features.columns))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs in sorted order."""
    pairs = np.sort((left << 32) | right, axis=None)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _fit_logistic_regression(labels: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method. Return the weights with the bias last."""
    inputs = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(inputs @ weights)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + _L2_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (scores - labels) + _L2_PENALTY * weights
        )
    return weights
