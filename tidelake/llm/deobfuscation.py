"""Restore text obfuscated with leetspeak, inserted separators or repeated characters.

Obfuscation is modelled as a noisy channel that replaces letters with homoglyphs, inserts separators
or repeats letters. Each character has a few candidate decodings, so each word forms a lattice. The
Viterbi algorithm finds the path that minimises the channel cost plus the cost under a character
language model, so a word is changed only if the correction is much more likely.

The model is a fixed-size n-gram table trained on the full corpus. All costs are negative log
probabilities in units of 1/8 nat.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidelake.llm.arrays import (
    expand_runs,
    normalise_letters,
    build_list_array,
    counts_to_offsets,
    iter_sub_batches,
    run_start_mask,
    split_on_whitespace,
    unpack_binary,
    dictionary_encode_words,
)
from tidelake.llm.corpus import configure_arrow_batch_size, sanitised_text

# Maps each homoglyph to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters that may have been inserted between the letters of a word.
SEPARATORS = " *-./_~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"
# Punctuation that commonly appears next to a word.
PUNCTUATION = "!\"'(),.:;?"

ORDER = 4
# Model alphabet: the word boundary, the letters a to z, and hash buckets for all other letters.
N_SYMBOLS = 40
# Longer spans are decoded in chunks of this many characters.
LATTICE_LENGTH = 128
# Sentinel code point for a candidate that deletes the character.
DROPPED = sys.maxunicode + 1

_BOUNDARY_SYMBOL = 0
_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)
_UNITS_PER_NAT = 8
_COST_BITS = 20


class ChannelCosts(NamedTuple):
    """Noisy-channel cost of each way to decode a character, in units of 1/8 nat."""

    punctuation: int = 28
    sign_in_word: int = 52
    repeated_sign: int = 4
    look_alike: int = 20
    inserted_space: int = 4
    inserted_sign: int = 24
    doubled: int = 48
    stretched: int = 8


class Lattice(NamedTuple):
    """Candidate decodings, stored at ``offsets[p]:offsets[p + 1]`` for position ``p``."""

    offsets: np.ndarray
    characters: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Train on all corpus words and return each symbol's cost given the previous ``ORDER - 1``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for sub_batch in iter_sub_batches(batch["text"]):
                np.add.at(counts, *_extract_ngrams(sub_batch))
        observed = np.flatnonzero(counts)
        yield pa.record_batch({"gram": observed, "count": counts[observed]})

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitised_text()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(N_SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    costs = -_UNITS_PER_NAT * np.log(
        _witten_bell_smooth(counts.reshape([N_SYMBOLS] * ORDER)).ravel()
    )
    # Consecutive boundaries cost nothing: they are just extra non-letters between two words.
    costs[_BOUNDARY_SYMBOL] = 0
    return np.minimum(np.rint(costs), 255).astype(np.uint8)


def deobfuscate_text(model: np.ndarray) -> Column:
    """Return the ``text`` column deobfuscated, lowercased and with whitespace collapsed."""

    @arrow_udf("string")
    def restore_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for sub_batch in iter_sub_batches(texts):
                yield restore(sub_batch, model)

    return restore_batches(sanitised_text())


def restore(
    texts: pa.Array, model: np.ndarray, channel: ChannelCosts = ChannelCosts()
) -> pa.Array:
    """Deobfuscate a batch of texts, decoding each distinct span once."""
    counts, spans = _extract_spans(pc.utf8_lower(texts).cast(pa.string()))
    encoded = spans.dictionary_encode()
    decoded = [
        _decode_spans(batch, model, channel)
        for batch in iter_sub_batches(encoded.dictionary)
    ]
    return pc.binary_join(
        build_list_array(counts, pa.concat_arrays(decoded).take(encoded.indices)), " "
    )


def _decode_spans(
    spans: pa.Array, model: np.ndarray, channel: ChannelCosts
) -> pa.Array:
    characters, lengths = _to_code_points(spans)
    span_ids, chunk_indices = expand_runs(-(-lengths // LATTICE_LENGTH))
    chunk_lengths = np.minimum(
        LATTICE_LENGTH, lengths[span_ids] - chunk_indices * LATTICE_LENGTH
    )
    path = viterbi_decode(
        build_lattice(characters, lengths, channel), chunk_lengths, model
    )

    # Spans never contain a newline, so it is safe to use as a delimiter.
    path = np.insert(path, counts_to_offsets(lengths)[1:], ord("\n"))
    lines = path[path != DROPPED].astype("<u4").tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([lines]), "\n").flatten()[:-1]


def build_lattice(
    characters: np.ndarray, lengths: np.ndarray, channel: ChannelCosts
) -> Lattice:
    """Build the keep, delete and homoglyph substitution candidates for concatenated spans."""
    span_ids, char_indices = expand_runs(lengths)
    is_inner = (char_indices > 0) & (char_indices < lengths[span_ids] - 1)
    is_letter = _to_symbols(characters) != _BOUNDARY_SYMBOL
    is_space = characters == ord(" ")
    # A span with no letters is numeric or decorative, not an obfuscated word.
    in_word = (np.bincount(span_ids[is_letter], minlength=len(lengths)) > 0)[span_ids]
    is_homoglyph = in_word & _in_charset(characters, HOMOGLYPHS)
    is_punctuation = _in_charset(characters, PUNCTUATION)
    is_suspect = is_homoglyph & ~(
        is_punctuation & (~is_inner | np.roll(is_punctuation, -1))
    )

    is_repeat = (
        (char_indices > 0) & ~run_start_mask(characters) & (is_letter | is_homoglyph)
    )
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_separator = is_inner & _in_charset(characters, SEPARATORS)
    is_separator &= np.roll(is_letter | is_suspect, 1) & np.roll(
        is_letter | is_suspect, -1
    )
    non_letter_costs = np.select(
        [is_repeat, is_suspect],
        [channel.repeated_sign, channel.sign_in_word],
        channel.punctuation,
    )

    candidates = [
        (
            np.arange(len(characters)),
            characters,
            non_letter_costs * ~(is_letter | is_space),
        ),
        (np.flatnonzero(is_elongated), DROPPED, channel.stretched),
        (np.flatnonzero(is_repeat & ~is_elongated), DROPPED, channel.doubled),
        (np.flatnonzero(is_separator & is_space), DROPPED, channel.inserted_space),
        (np.flatnonzero(is_separator & ~is_space), DROPPED, channel.inserted_sign),
    ]
    homoglyph_positions = np.flatnonzero(is_homoglyph)
    for homoglyph, letters in HOMOGLYPHS.items():
        matches = homoglyph_positions[characters[homoglyph_positions] == ord(homoglyph)]
        candidates += [(matches, ord(letter), channel.look_alike) for letter in letters]
    columns = zip(
        *(np.broadcast_arrays(*candidate) for candidate in candidates), strict=True
    )
    positions, outputs, costs = (
        np.concatenate(parts, dtype=np.int32) for parts in columns
    )
    order = np.argsort(positions, kind="stable")
    offsets = counts_to_offsets(np.bincount(positions))
    return Lattice(offsets, outputs[order], _to_symbols(outputs[order]), costs[order])


def viterbi_decode(
    lattice: Lattice, lengths: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the best candidate at each position of concatenated lattices of the given lengths.

    All lattices advance in lockstep, one position per step. Only the lowest-cost path is kept for
    each position and context. At the last position, all contexts merge into one final state.
    """
    boundaries = counts_to_offsets(lengths)
    decoded = lattice.characters[lattice.offsets[:-1]]
    lattice_ids = np.flatnonzero(np.diff(lattice.offsets[boundaries]) > lengths)
    contexts, path_costs = np.zeros((2, len(lattice_ids)), np.int64)
    active = np.arange(len(lattice_ids))
    backpointers = []
    while len(active):
        positions = boundaries[lattice_ids[active]] + len(backpointers)
        paths, choices = expand_runs(
            lattice.offsets[positions + 1] - lattice.offsets[positions]
        )
        parents = active[paths]
        positions = positions[paths]
        candidates = lattice.offsets[positions] + choices
        lattice_ids = lattice_ids[parents]
        contexts = contexts[parents]
        symbols = lattice.symbols[candidates]

        is_emitted = lattice.characters[candidates] != DROPPED
        ngrams = contexts * N_SYMBOLS + symbols
        path_costs = (
            path_costs[parents] + lattice.costs[candidates] + model[ngrams] * is_emitted
        )
        contexts = np.where(
            is_emitted, ngrams % _N_CONTEXTS * (symbols != _BOUNDARY_SYMBOL), contexts
        )
        is_final = positions + 1 == boundaries[lattice_ids + 1]
        path_costs += model[contexts * N_SYMBOLS + _BOUNDARY_SYMBOL] * is_final
        contexts *= ~is_final

        states = lattice_ids * _N_CONTEXTS + contexts
        order = np.argsort((states << _COST_BITS) | path_costs, kind="stable")
        best = order[run_start_mask(states[order])]
        lattice_ids = lattice_ids[best]
        contexts = contexts[best]
        path_costs = path_costs[best]
        backpointers.append(
            (parents[best], positions[best], candidates[best], is_final[best])
        )
        active = np.flatnonzero(~is_final[best])

    for parents, positions, candidates, is_final in reversed(backpointers):
        active = np.concatenate([active, np.flatnonzero(is_final)])
        decoded[positions[active]] = lattice.characters[candidates[active]]
        active = parents[active]
    return decoded


def _extract_spans(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return span counts per text and the spans: tokens, or runs of 3+ single-character tokens."""
    text_ids, tokens = split_on_whitespace(texts)
    is_single_char = pc.utf8_length(pc.ascii_trim(tokens, PUNCTUATION)).to_numpy() <= 1
    extends_run = (
        is_single_char & np.roll(is_single_char, 1) & ~run_start_mask(text_ids)
    )
    starts = np.flatnonzero(
        ~(extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1)))
    )
    spans = pc.binary_join(
        build_list_array(np.diff(starts, append=len(tokens)), tokens), " "
    )
    return np.bincount(text_ids[starts], minlength=len(texts)), spans


def _in_charset(characters: np.ndarray, charset: Iterable[str]) -> np.ndarray:
    return np.isin(characters, list(map(ord, charset)))


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = unpack_binary(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), pc.utf8_length(strings).to_numpy()


def _to_symbols(characters: np.ndarray) -> np.ndarray:
    observed = np.flatnonzero(np.bincount(characters)[:DROPPED])
    letters = observed[
        np.array([chr(code).isalpha() for code in observed.tolist()], bool)
    ]
    table = np.full(DROPPED + 1, _BOUNDARY_SYMBOL, np.uint8)
    table[letters] = 27 + letters % (N_SYMBOLS - 27)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table[characters]


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's n-grams (one per letter and word end), with its frequency."""
    words = dictionary_encode_words(normalise_letters(texts))
    characters, lengths = _to_code_points(words.distinct)
    symbols = np.insert(
        _to_symbols(characters), counts_to_offsets(lengths)[1:], _BOUNDARY_SYMBOL
    ).astype(np.int32)
    word_ids, positions = expand_runs(lengths + 1)
    ngrams = sum(
        np.roll(symbols, n) * (positions >= n) * N_SYMBOLS**n for n in range(ORDER)
    )
    return ngrams, np.bincount(words.places)[word_ids]


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | context) using Witten-Bell interpolation with lower-order models."""
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / N_SYMBOLS
    )
    n_distinct = np.maximum(1, np.count_nonzero(counts, axis=-1, keepdims=True))
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )
