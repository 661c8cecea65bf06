"""Write SentencePiece model files straight from a vocabulary, without training."""

from __future__ import annotations

import struct
from collections.abc import Iterable

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def serialise(pieces: Iterable[tuple[str, float, int]], kind: int, *, byte_fallback: bool = False,
              escape_spaces: bool = False) -> bytes:
    """Model bytes for ``pieces`` of (text, score, type), ids in the given order.

    Normalisation is the identity: no character map, no prefix, no removed
    spaces.  The first piece must be the unknown one.
    """
    rows = [_block(1, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, type_))
            for text, score, type_ in pieces]
    trainer = (_number(3, kind) + _number(4, len(rows)) + _number(35, byte_fallback)
               + _number(40, 0) + _number(41, -1) + _number(42, -1) + _number(43, -1))
    normaliser = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, escape_spaces)
    return b"".join(rows) + _block(2, trainer) + _block(3, normaliser)
