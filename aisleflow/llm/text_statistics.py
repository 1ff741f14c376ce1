"""Document-level features that distinguish prose from low-quality text in any language with space-delimited words.

Sizes are log-transformed and ratios use the arcsine square root transform, which makes both roughly Gaussian.
Line length and ordinary punctuation are excluded so that re-wrapped text and transcripts don't become outliers.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aisleflow.llm.arrays import (
    count_distinct_pairs,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
)
from aisleflow.llm.chunks import (
    flatten_non_empty,
    slice_by_bytes,
    lag_within_documents,
    split_words,
)

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "!#$%&*<=>?[\\]^`{|}~",
}
FEATURE_NAMES = (
    "size",
    "word_length",
    *CHARACTER_CLASSES,
    "repeated_words",
    "stuttered_words",
    "commonest_word",
    "bare_marks",
    "repeated_lines",
)
# Smoothing terms for the denominators, so that one unusual word doesn't make a very short text look low-quality.
PRIOR_BYTES, PRIOR_WORDS, PRIOR_LINES = 100, 20, 2
TYPICAL_WORD_BYTES = 6
SLICE_BYTES = 1024 * 1024


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order. Nulls count as empty."""
    texts = texts.fill_null("")
    feature_chunks = [
        _compute_features(texts[chunk]) for chunk in slice_by_bytes(texts, SLICE_BYTES)
    ]
    return np.concatenate([np.zeros((0, len(FEATURE_NAMES))), *feature_chunks])


def _compute_features(texts: pa.Array) -> np.ndarray:
    text_bytes, n_bytes = from_binary_array(texts, np.uint8)
    words, n_words = split_words(texts)
    lines, n_lines = flatten_non_empty(pc.split_pattern(texts, "\n"))
    word_codes = words.indices.to_numpy()
    distinct_words, top_word_count = _distinct_and_mode_counts(word_codes, n_words)
    distinct_lines, _ = _distinct_and_mode_counts(lines.indices.to_numpy(), n_lines)
    adjacent_repeats = segment_sums(
        word_codes == lag_within_documents(word_codes, n_words, -1), n_words
    )
    is_non_alnum = pc.match_substring_regex(
        words.dictionary, r"\A[^\pL\pN]+\z"
    ).to_numpy(zero_copy_only=False)
    word_stats = (
        n_words - distinct_words,
        adjacent_repeats,
        top_word_count,
        segment_sums(is_non_alnum[word_codes], n_words),
    )
    char_class_counts = [
        _count_matching_bytes(chars, text_bytes, n_bytes)
        for chars in CHARACTER_CLASSES.values()
    ]

    mean_word_length = (n_bytes + PRIOR_WORDS * TYPICAL_WORD_BYTES) / (
        n_words + PRIOR_WORDS
    )
    sizes = [n_bytes + PRIOR_BYTES, mean_word_length]
    ratios = [
        *(count / (n_bytes + PRIOR_BYTES) for count in char_class_counts),
        *(count / (n_words + PRIOR_WORDS) for count in word_stats),
        (n_lines - distinct_lines) / (n_lines + PRIOR_LINES),
    ]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


def _count_matching_bytes(
    chars: str, text_bytes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the bytes in each text that match one of ``chars``."""
    mask = text_bytes.tobytes().translate(
        bytes(code in chars.encode() for code in range(256))
    )
    return np.diff(
        np.searchsorted(
            np.flatnonzero(np.frombuffer(mask, bool)), lengths_to_offsets(lengths)
        )
    )


def _distinct_and_mode_counts(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code in each consecutive segment."""
    segment_ids, _, counts = count_distinct_pairs(
        lengths_to_segment_ids(lengths), codes
    )
    mode_counts = np.zeros_like(lengths)
    np.maximum.at(mode_counts, segment_ids, counts)
    return np.bincount(segment_ids, minlength=len(lengths)), mode_counts
