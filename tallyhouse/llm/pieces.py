"""Tokenise a batch of texts by splitting them into pieces and encoding each distinct piece once."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.words import is_space
from tallyhouse.sources.paths import SharedPath

# Maximum number of pieces cached per worker, at 64 bytes each.
_MAX_CACHE_ENTRIES = 2**21
_MAX_PIECES_PER_BATCH = 20_000

# The split pattern of the word-level vocabularies. Like the byte-level one, it never matches across the end of a word.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_IS_ASCII_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a local or shared tokenizer file. The broadcast size scales with the vocabulary."""
    text = (
        SharedPath(spark, path).read_text()
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return spark.sparkContext.broadcast(text)


def can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether splitting text where whitespace follows a word is known to leave the token ids unchanged."""

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    def is_split_safe_normalizer(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "NFD", "Lowercase") or collapses_whitespace

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_SPLIT}
            and step["invert"]
            and step["behavior"] == "Removed"
        )

    def is_split_safe_token(token: dict) -> bool:
        return not (token["lstrip"] or token["rstrip"]) and token[
            "content"
        ].split() == [token["content"]]

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            map(
                is_split_safe_normalizer, get_steps(config["normalizer"], "normalizers")
            )
        )
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(
            step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
            for step in pre_tokenizers
        )
        and all(map(is_split_safe_token, config["added_tokens"]))
    )


class PieceEncoder:
    """Encodes texts by passing their pieces to ``encode_pieces`` and storing the results in a bounded cache.

    If the tokenizer's ``config`` allows, a piece is a word with its leading whitespace, and punctuation after a letter
    starts a new piece. Otherwise each text is a single piece.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Ragged],
        config: dict,
        memo_entries: int = _MAX_CACHE_ENTRIES,
    ):
        self._encode_pieces = encode_pieces
        self._may_cut = can_split_at_word_boundaries(config)
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in config["added_tokens"])
        )
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(256)])
        self._memo = _BinaryKeyCache(memo_entries)

    def __call__(self, column: pa.Array) -> Ragged:
        texts = Ragged.of_texts(column)
        boundaries = (
            _find_word_boundaries(texts, self._is_mark)
            if self._may_cut
            else np.unique(texts.offsets)
        )
        pieces = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.of_texts(
            self._memo.look_up(pieces.dictionary, self._encode).take(pieces.indices)
        )
        return Ragged(
            ids.values.view(np.int32),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _encode(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[i : i + _MAX_PIECES_PER_BATCH]
            for i in range(0, len(texts), _MAX_PIECES_PER_BATCH)
        )
        return pa.concat_arrays(
            [self._encode_pieces(batch).to_binary() for batch in batches]
        )


class _BinaryKeyCache:
    """Direct-mapped cache for binary keys that needs a fraction of a dict's memory and time per key.

    Keys and values are interleaved in one buffer, and a key's hash selects the slot that points to them. A key evicted
    by a collision is recomputed, and the cache is cleared when the buffer is full.
    """

    def __init__(self, entries: int):
        self._slots = np.zeros(4 * entries, np.int32)
        self._offsets = np.zeros(2 * entries + 1, np.int64)
        self._content = np.empty(32 * entries, np.uint8)
        # Unused slots point to an empty sentinel pair, which never matches because keys are non-empty.
        self._used = 2

    def look_up(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False)),
            np.uint64,
            len(keys),
        )
        slots = hashes % np.uint64(len(self._slots))
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        cached = pa.Array.from_buffers(pa.large_binary(), self._used, buffers)
        key_indices = self._slots[slots]
        values = cached.take(key_indices + 1)
        is_missing = pc.not_equal(cached.take(key_indices), keys)
        if not len(missing := keys.filter(is_missing)):
            return values
        computed = compute(missing)
        self._store(slots[is_missing.to_numpy(zero_copy_only=False)], missing, computed)
        return pc.replace_with_mask(values, is_missing, computed)

    def _store(self, slots: np.ndarray, keys: pa.Array, values: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, -1).T.reshape(-1)
        added = Ragged.of_texts(
            pa.concat_arrays([keys, values]).take(interleaved_indices)
        )
        start = self._offsets[self._used]
        end = self._used + len(added)
        if end >= len(self._offsets) or start + len(added.values) > len(self._content):
            self._slots[:], self._used = 0, 2
            return
        self._content[start : start + len(added.values)] = added.values
        self._offsets[self._used : end + 1] = start + added.offsets
        self._slots[slots], self._used = np.arange(self._used, end, 2), end


def _find_word_boundaries(texts: Ragged, is_punctuation: np.ndarray) -> np.ndarray:
    """Return offsets of text bounds, ASCII whitespace after non-whitespace, and punctuation after an ASCII letter."""
    content = texts.values
    space_mask = is_space(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] & ~space_mask[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (content >= 0x80)) + 1
    trailing_bytes = (
        content[after_multibyte - 2].astype(np.int32) << 8
        | content[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(trailing_bytes, _WIDE_SPACE_ENDINGS)]] = False
    punctuation_offsets = np.flatnonzero(is_punctuation[content[1:]]) + 1
    is_boundary[
        punctuation_offsets[_IS_ASCII_LETTER[content[punctuation_offsets - 1]]]
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
