"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, indexed by a suffix automaton. A document is greedily parsed
into phrases, each the longest match in the reference text at that position. Text in the same
language has longer matches and therefore fewer phrases. Each phrase is weighted by the bits needed
to encode it against a reference of that size, which turns the counts into cross-entropy estimates.

Reference texts are a bounded sample of the labelled data, and their automata are sent to every
task, so classifying a corpus takes one scan and no shuffle.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tidelake.llm.arrays import (
    Chunks,
    chunk_texts,
    normalise_letters,
    counts_to_offsets,
    iter_sub_batches,
)
from tidelake.llm.corpus import (
    fraction,
    text_bytes,
    configure_arrow_batch_size,
    sanitised_text,
)

UNDETERMINED = "und"
PASSAGE_BYTES = 256
# Texts are split into blocks for vectorised parsing. Each block starts a new phrase.
BLOCK_BYTES = 512

# A state's transitions fit in one 64-bit mask. Frequent bytes get their own symbol, and all other
# bytes map to these two.
_RARE, _UNSEEN = 62, 63
_LENGTH_BITS = 8
_OVERSAMPLING_FACTOR = 4


class SuffixAutomaton(NamedTuple):
    """Automaton accepting the substrings of a reference text, in at most 36 bytes per input byte.

    State ``s`` has one transition per set bit in ``masks[s]``, with targets stored contiguously
    from ``targets[first_edges[s]]``. State 0 is the initial state; the last has no transitions.
    """

    specimen_bytes: int
    bit_of_byte: np.ndarray
    masks: np.ndarray
    first_edges: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference_text: bytes) -> "SuffixAutomaton":
        data = np.frombuffer(reference_text, np.uint8)
        counts = np.bincount(data, minlength=256)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        symbols = np.where(counts > 0, np.minimum(ranks, _RARE), _UNSEEN)
        states = [*_build_automaton_transitions(symbols[data].tolist()), {}]
        # A byte missing from the reference text forms a single-byte phrase.
        states[0][_UNSEEN] = len(states) - 1
        return cls(
            len(reference_text),
            np.uint64(1) << symbols.astype(np.uint64),
            np.array(
                [sum(1 << symbol for symbol in edges) for edges in states], np.uint64
            ),
            counts_to_offsets([len(edges) for edges in states]).astype(np.int32),
            np.array(
                [edges[symbol] for edges in states for symbol in sorted(edges)],
                np.int32,
            ),
        )

    @property
    def bits_per_phrase(self) -> float:
        return math.log2(self.specimen_bytes + 1) + _LENGTH_BITS

    def count_phrases(self, blocks: Chunks) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each block."""
        n_blocks, width = blocks.values.shape
        states = np.full(n_blocks, len(self.masks) - 1)
        # Subtract the padding up front, as the loop counts each padding byte as a phrase.
        phrase_counts = blocks.lengths - width
        for column in np.ascontiguousarray(blocks.values.T):
            bits = self.bit_of_byte.take(column)
            has_transition = (self.masks.take(states) & bits) != 0
            phrase_counts += ~has_transition
            states = (states * has_transition).astype(np.intp)
            edge_offsets = np.bitwise_count(self.masks.take(states) & (bits - 1))
            states = self.targets.take(self.first_edges.take(states) + edge_offsets)
        return phrase_counts


def train_language_models(
    labelled_docs: DataFrame,
    bytes_per_language: int = 128 << 10,
    total_bytes: int = 2 << 20,
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each ``lang`` from uniformly sampled passages of its texts.

    To bound the model size, reference texts are limited to ``bytes_per_language`` each and
    ``total_bytes`` overall. Rows with a null ``lang`` or no letters are ignored, and passages are
    deduplicated.
    """
    texts = labelled_docs.filter(isnotnull("lang") & _has_letter()).select(
        "lang", xxhash64("doc_id", "text").alias("seed"), text_bytes().alias("text")
    )
    max_languages = total_bytes // PASSAGE_BYTES
    totals = texts.groupBy("lang").agg(F.sum(F.length("text")).alias("n_bytes"))
    sizes = totals.limit(max_languages + 1).toArrow()
    if len(sizes) > max_languages:
        raise ValueError(
            f"total_bytes holds specimens for {max_languages} languages at most"
        )
    if not len(sizes):
        return {}

    n_passages = max(
        1, min(bytes_per_language, total_bytes // len(sizes)) // PASSAGE_BYTES
    )
    starts = sequence(lit(1), F.length("text"), lit(PASSAGE_BYTES))
    sample_window = Window.partitionBy("lang").orderBy("draw", "passage")
    passages = (
        texts.join(broadcast(labelled_docs.sparkSession.createDataFrame(sizes)), "lang")
        .withColumn("start", explode(starts))
        .withColumn("draw", fraction("seed", "start"))
        .filter(
            col("draw") * col("n_bytes")
            < _OVERSAMPLING_FACTOR * n_passages * PASSAGE_BYTES
        )
        .groupBy(
            "lang", substring("text", col("start"), PASSAGE_BYTES).alias("passage")
        )
        .agg(F.min("draw").alias("draw"))
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= n_passages)
    )
    samples = passages.groupBy("lang").agg(sort_array(collect_list("passage")))
    return {
        lang: SuffixAutomaton.of(_build_reference_text(parts))
        for lang, parts in samples.collect()
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1] for each input row.

    Only letters are scored, case-insensitively and with no length limit. Ties go to the language
    that sorts first. Null texts and texts with no letters get ``und`` with a score of 0, as do all
    texts if ``automata`` is empty.
    """
    configure_arrow_batch_size(docs.sparkSession)
    languages = sorted(automata)
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for sub_batch in iter_sub_batches(texts):
                counts = normalised_phrase_counts(
                    sub_batch, [automata[lang] for lang in languages]
                )
                odds = np.exp(counts.min(axis=0) - counts)
                predicted_langs = pa.array(languages).take(counts.argmin(axis=0))
                yield pa.StructArray.from_arrays(
                    [predicted_langs, 1 / odds.sum(axis=0)], ["lang_pred", "score"]
                )

    prediction = undetermined
    if languages:
        prediction = when(_has_letter(), predict(sanitised_text())).otherwise(
            undetermined
        )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def normalised_phrase_counts(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> np.ndarray:
    """Count phrases per automaton and text, normalised to the largest reference's phrase cost."""
    phrase_counts = np.zeros((len(automata), len(texts)))
    for blocks in chunk_texts(normalise_letters(texts), BLOCK_BYTES, at_once=16384):
        for totals, automaton in zip(phrase_counts, automata, strict=True):
            totals += np.bincount(
                blocks.owners, automaton.count_phrases(blocks), len(texts)
            )
    bits = np.array([automaton.bits_per_phrase for automaton in automata])
    return phrase_counts * (bits / bits.max())[:, None]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_reference_text(passages: list[bytes]) -> bytes:
    text = b" ".join(passages).decode(errors="ignore")
    return normalise_letters(pa.array([text]))[0].as_py().encode()


def _build_automaton_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions using online construction (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    max_lengths, suffix_links = [0], [-1]

    def add_state(
        state_transitions: dict[int, int], length: int, suffix_link: int
    ) -> int:
        transitions.append(state_transitions)
        max_lengths.append(length)
        suffix_links.append(suffix_link)
        return len(transitions) - 1

    last_state = 0
    for symbol in symbols:
        state = last_state
        last_state = add_state({}, max_lengths[last_state] + 1, 0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), max_lengths[state] + 1, suffix_links[target]
            )
            suffix_links[last_state] = suffix_links[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
