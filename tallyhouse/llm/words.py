"""Compute 64-bit word and shingle hashes for a batch of texts."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word ``hashes`` per text. ``starts`` and ``ends`` are each word's byte offsets within the whole batch."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: Ragged, word_mask: np.ndarray) -> Words:
    """Split texts into words (runs of bytes in ``word_mask``), lowercase A-Z, and hash each distinct word once."""
    is_text_boundary = np.zeros(len(word_mask) + 1, bool)
    is_text_boundary[texts.offsets] = True
    prev_in_word = np.append(False, word_mask)
    next_in_word = np.append(word_mask, False)
    starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
    ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))

    word_bytes = np.frombuffer(texts.values[word_mask].tobytes().lower(), np.uint8)
    encoded = (
        Ragged(word_bytes, lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]
    return Words(Ragged(hashes, np.searchsorted(starts, texts.offsets)), starts, ends)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words, in order. Shorter texts give one shingle, or none without words."""
    lengths = words.lengths
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    size = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(padded_starts, lengths)] = words.values

    hashes = padded[:size].copy()
    for step in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[step : step + size]
    counts = np.maximum(lengths - (width - 1), np.minimum(lengths, 1))
    return Ragged(
        hashes[concat_ranges(padded_starts, counts)], lengths_to_offsets(counts)
    )
