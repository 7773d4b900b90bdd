"""Fragments of texts that a tokenizer encodes independently of each other.

A pair of bytes that stands inside no token of a vocabulary marks a certain cut:
no merge can ever join its two bytes. Texts are cut at such pairs, each distinct
fragment is encoded once, and the ids are put together again by position.

Byte-level tokenizers also split a text by a pattern before merging. A fragment
must give the same pieces there as the whole text does. That holds for every cut
that touches no apostrophe (the pattern knows ``'s`` and the like) and has no white
space before it (how a run of white space is split depends on what follows it).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from changeflow.llm.words import SPACE, text_bytes

_INSIDE_CHARACTER = np.arange(0x80, 0xC0)
# The last byte of each white-space character beyond ASCII, and the bytes before it.
_WIDE_SPACES = [chr(code).encode() for code in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def certain_cuts(*vocabularies: Sequence[bytes]) -> np.ndarray:
    """For each pair of bytes, at 256 * first + second, whether a text may be cut between them."""
    cuts = np.ones((256, 256), bool)
    for tokens in vocabularies:
        inside = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum([len(token) for token in tokens])[:-1]
        joined = np.ones(max(len(inside) - 1, 0), bool)
        joined[ends - 1] = False
        cuts[inside[:-1][joined], inside[1:][joined]] = False
    cuts[SPACE] = False
    cuts[0x1C:0x20] = False  # separators that some patterns take for white space
    cuts[ord("'")] = False
    cuts[:, ord("'")] = False
    cuts[:, _INSIDE_CHARACTER] = False
    return cuts.ravel()


def cut_places(raw: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The places in a text's bytes where it may be cut, each the start of a fragment."""
    found = np.flatnonzero(cuts[raw[:-1].astype(np.int32) * 256 + raw[1:]]) + 1
    wide = found[raw[found - 1] >= 0x80]
    if not len(wide):
        return found
    blocked = np.zeros(len(wide), bool)
    for space in _WIDE_SPACES:
        same = wide >= len(space)
        for back, byte in enumerate(reversed(space), 1):
            same &= raw[np.maximum(wide - back, 0)] == byte
        blocked |= same
    return np.setdiff1d(found, wide[blocked], assume_unique=True)


def split(texts: pa.Array, cuts: np.ndarray, kept_whole: np.ndarray | None = None) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The fragments of a column of texts, and each row's bounds among them; a null has none.

    ``kept_whole`` lists first and last bytes, two columns over the column's joined
    texts, of strings that are a fragment each.
    """
    raw, bounds = text_bytes(texts)
    starts = np.zeros(len(raw) + 1, bool)
    starts[cut_places(raw, cuts)] = True
    if kept_whole is not None:
        for first, last in kept_whole:
            starts[first:last] = False
            starts[[first, last]] = True
    starts[bounds] = True
    edges = np.flatnonzero(starts)
    fragments = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw))])
    return fragments.dictionary_encode(), np.searchsorted(edges, bounds)


def joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The binary values between each two bounds, as one value."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets[bounds]), values.buffers()[2]])
