"""Vectorised word and shingle hashes of many texts at once (numpy, inside Arrow tasks)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240607)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters that are neither letters nor digits, control characters included.
_NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scrambled(byte: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Each byte, A-Z lower-cased, scrambled together with its place in the word."""
    return mix(_BYTE[_LOWER[byte]] + place.astype(np.uint64) * _ODD)


def _first_places(outside: np.ndarray) -> np.ndarray:
    """The scrambled bytes of a word's first places, at ``place * 256 + byte``; 0 for bytes outside of words."""
    place, byte = np.divmod(np.arange(_PLACES * 256), 256)
    return np.where(outside[byte], np.uint64(0), _scrambled(byte, place))


#: Most words are shorter: their bytes are looked up, which costs less than scrambling each anew.
_PLACES = 32
_OF_WORDS, _OF_LETTERS = _first_places(_SPACE), _first_places(_NOT_WORD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column without copying them, and its ``n + 1`` offsets; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A-Z lower-cased, and for each text where its words start (``n + 1`` offsets).

    Words are runs of bytes that are not ASCII white space, or with
    ``letters_only`` runs without any ASCII punctuation either.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~(_NOT_WORD if letters_only else _SPACE)[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    start[edges] = inside[edges]  # a text's first word starts with the text
    starts = np.flatnonzero(start)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    # The sum of a word's bytes, each scrambled together with its place in the word.
    place = np.arange(len(data), dtype=np.int32)
    place[starts[0]:] -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(data))))
    terms = (_OF_LETTERS if letters_only else _OF_WORDS)[np.minimum(place, _PLACES - 1) * 256 + data]
    late = np.flatnonzero(inside & (place >= _PLACES))
    terms[late] = _scrambled(data[late], place[late])
    return mix(np.add.reduceat(terms, starts)), first


def shingles(word: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    count = np.diff(first)
    whole = np.flatnonzero((count > 0) & (count < size))
    runs = np.maximum(count - size + 1, 0)
    runs[whole] = 1
    offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], runs) + np.repeat(first[:-1], runs)
    padded = np.append(word, np.zeros(size, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = mix(out * _ODD + padded[at + i])
    for i in whole:
        h = np.zeros(1, np.uint64)
        for w in word[first[i]:first[i + 1]]:
            h = mix(h * _ODD + w)
        out[offsets[i]] = h[0] ^ np.uint64(count[i])
    return out, offsets
