"""Vectorized tokenization and word hashing for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.arrays import lengths_to_offsets

# Odd multiplier for polynomial hashes modulo 2**64, from the fractional part of the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Lower-cases A-Z and maps non-alphanumeric ASCII bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 32
_INVISIBLE = r"\p{Cf}"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN\pS]"


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lower-cased.

    A word is a run of ASCII letters, digits and non-ASCII characters. Words are indexed across the
    whole batch: text ``i`` has the words ``offsets[i]:offsets[i + 1]``, and ``rows`` maps each word
    to its text. Likewise, ``raw`` holds the texts' bytes and ``byte_offsets`` their boundaries.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, value_offsets, data = texts.buffers()
        value_offsets = np.frombuffer(
            value_offsets, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self.raw = data[value_offsets[0] : value_offsets[-1]].to_pybytes()
        self.byte_offsets = value_offsets - value_offsets[0]

        self._folded = np.frombuffer(
            self.raw.translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        in_word = self._folded != 0
        continues_word = np.r_[False, in_word[1:] & in_word[:-1], False]
        continues_word[self.byte_offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts

        self.n_texts = len(texts)
        self.offsets = np.searchsorted(self._starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(self.n_texts), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        buffers = [
            lengths_to_offsets(self._sizes).astype(np.int32),
            self._folded[self._folded != 0],
        ]
        return pa.StringArray.from_buffers(
            len(self._sizes), *map(pa.py_buffer, buffers)
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        sizes = (
            self._sizes
            if prefix_bytes is None
            else np.minimum(self._sizes, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=1)
        hashes = mix64(
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )
        for offset in range(8, _LONG_WORD, 8):
            pending = np.flatnonzero(sizes > offset)
            masks = _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[self._starts[pending] + offset] & masks)
            )
        for word_idx in np.flatnonzero(sizes > _LONG_WORD):
            start = self._starts[word_idx]
            hashes[word_idx] = xxhash.xxh64_intdigest(
                self._folded[start : start + sizes[word_idx]]
            )
        return hashes


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts after NFKC normalization, case folding and removing invisible characters.

    For example, the German sharp s matches "SS", and curly and straight quotes both end a word.
    Invalid UTF-8 bytes are decoded as the replacement character.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    folded = [
        unicodedata.normalize("NFKC", x.decode(errors="replace")).casefold()
        for x in encoded
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), _INVISIBLE, ""
    )
    return TokenizedTexts(
        pc.replace_substring_regex(cleaned, _NON_ASCII_SEPARATOR, " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and Karp-Rabin hash of every word n-gram within a single text."""
    n_windows = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:n_windows]
    for shift in range(1, n):
        ngram_hashes = ngram_hashes * HASH_BASE + hashes[shift : shift + n_windows]
    starts = np.flatnonzero(rows[:n_windows] == rows[n - 1 :])
    return starts, ngram_hashes[starts]
