"""Spark's ``xxhash64`` continued inside tasks, so that draws made there are the ones a column would give."""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotate(v: np.ndarray, bits: int) -> np.ndarray:
    return (v << np.uint64(bits)) | (v >> np.uint64(64 - bits))


def hash_long(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """``xxhash64(*columns, values)`` for bigint ``values``, given ``before = xxhash64(*columns)``."""
    v, seed = np.atleast_1d(values).astype(np.int64).view(np.uint64), np.atleast_1d(before).astype(np.int64).view(np.uint64)
    h = _rotate((seed + _P5 + np.uint64(8)) ^ (_rotate(v * _P2, 31) * _P1), 27) * _P1 + _P4
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return (h ^ (h >> np.uint64(32))).view(np.int64)
