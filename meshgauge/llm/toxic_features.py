"""Dense feature extraction for toxicity classification.

String operations run once per distinct word in a batch; the rest is vectorized aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meshgauge.llm import ragged
from meshgauge.llm.words import WordSpans

# Terms are word prefixes, so they also match inflections and compounds.
# A trailing space marks the end of a word, which lets short words form terms too.
_TERM_LENGTHS = range(4, 9)

# Learned terms are counted in tiers, each defined by one of these weight thresholds.
_TIER_WEIGHTS = (0.0, 0.2, 0.8)

# Common English insults, used as a seed lexicon when labels are scarce.
_INSULTS = (
    "asshole bastard bitch cretin crap disgusting dumb fool fuck fucking garbage idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself you're du dich dir dein deine euch tu toi vous votre tú usted vosotros"
).split()
_NEARBY_WORDS = 5

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._-]+\pL|^[0-9@$]\pL|\pL[0-9@]$"

FEATURES = (
    *(f"tier_{tier}_density" for tier in range(len(_TIER_WEIGHTS))),
    "weighted_density",
    "top_weight",
    "distinct_terms",
    "insult_density",
    "second_person_density",
    "second_person_proximity",
    "capitals",
    "exclamations",
    "punctuation",
    "obfuscation",
    "obfuscated_abuse",
    "log_words",
)


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate words. Return them with an obfuscation mask."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_obfuscated = ~np.asarray(pc.utf8_is_alpha(trimmed))
    is_obfuscated[is_obfuscated] = np.asarray(
        pc.match_substring_regex(trimmed.filter(is_obfuscated), _OBFUSCATION_PATTERN)
    )
    translation_table = str.maketrans(_LEETSPEAK_MAP | dict.fromkeys("*._-"))
    deobfuscated = [
        word.translate(translation_table)
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


def extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all prefix terms of the given words and the index of each term's source word."""
    padded = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    lengths = pc.utf8_length(padded).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in _TERM_LENGTHS]
    terms = [
        pc.utf8_slice_codeunits(padded.take(word_idx), 0, length)
        for word_idx, length in zip(word_indices, _TERM_LENGTHS)
    ]
    return pa.concat_arrays(terms), np.concatenate(word_indices)


def compute_dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Compute one row of :data:`FEATURES` per text, given the learned terms' positive weights."""
    words = WordSpans.of(texts)
    vocabulary, word_ids = words.vocabulary()
    normalized, is_obfuscated = normalize_words(vocabulary)
    weights = _word_weights(normalized, lexicon)[word_ids]
    is_obfuscated = is_obfuscated[word_ids]
    is_insult = np.asarray(pc.is_in(normalized, pa.array(_INSULTS)))[word_ids]
    is_second_person = np.asarray(pc.is_in(normalized, pa.array(_SECOND_PERSON)))[
        word_ids
    ]
    is_abusive = is_insult | (weights > _TIER_WEIGHTS[1])
    text_idx = ragged.owners(words.offsets)

    top_weight = np.zeros(len(texts))
    np.maximum.at(top_weight, text_idx, weights)
    distinct_abusive_words = np.unique(
        np.column_stack([text_idx[is_abusive], word_ids[is_abusive]]), axis=0
    )
    pronoun_idx = np.flatnonzero(is_second_person)
    near_second_person = ragged.covered(
        np.maximum(pronoun_idx - _NEARBY_WORDS, words.offsets[text_idx[pronoun_idx]]),
        np.minimum(
            pronoun_idx + _NEARBY_WORDS + 1, words.offsets[text_idx[pronoun_idx] + 1]
        ),
        len(words),
    )

    def compute_word_density(values: np.ndarray) -> np.ndarray:
        return ragged.sums(values, words.offsets) / np.maximum(words.counts, 1)

    def compute_byte_density(characters: str) -> np.ndarray:
        lookup_table = bytes(
            byte < 0x80 and chr(byte) in characters for byte in range(256)
        )
        positions = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
        )
        sizes = np.maximum(np.diff(words.byte_offsets), 1)
        return np.diff(np.searchsorted(positions, words.byte_offsets)) / sizes

    features = {
        **{
            f"tier_{i}_density": compute_word_density(weights > threshold)
            for i, threshold in enumerate(_TIER_WEIGHTS)
        },
        "weighted_density": compute_word_density(np.minimum(weights, 1)),
        "top_weight": top_weight,
        "distinct_terms": np.bincount(
            distinct_abusive_words[:, 0], minlength=len(texts)
        ),
        "insult_density": compute_word_density(is_insult),
        "second_person_density": compute_word_density(is_second_person),
        "second_person_proximity": compute_word_density(
            is_abusive & near_second_person
        ),
        "capitals": compute_byte_density("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "exclamations": compute_byte_density("!?"),
        "punctuation": compute_byte_density(_PUNCTUATION),
        "obfuscation": compute_word_density(is_obfuscated),
        "obfuscated_abuse": compute_word_density(is_obfuscated & is_abusive),
        "log_words": np.log1p(words.counts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _word_weights(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return each word's maximum term weight, or 0 if none of its terms is in the lexicon."""
    terms, word_idx = extract_terms(words)
    lexicon_idx = (
        pc.index_in(terms, pa.array(lexicon, pa.string())).fill_null(-1).to_numpy()
    )
    weights = np.zeros(len(words))
    np.maximum.at(weights, word_idx, np.array([*lexicon.values(), 0.0])[lexicon_idx])
    return weights
