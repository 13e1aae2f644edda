"""Where vocabulary files of public tokenizers lie, and what workers keep of them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder, or the one that the environment variable TOKENIZER_DIR names."""
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise RuntimeError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return found


_KEPT: dict[str, Any] = {}


def kept_in_worker(key: str, make: Callable[[], T]) -> T:
    """What ``make`` returns, kept for later tasks of the same Python worker; one thing at a time."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def small_slices(values: pa.Array, most: int = 1 << 21) -> Iterator[pa.Array]:
    """Slices of a text or list column with about ``most`` bytes or elements, or one longer value, each."""
    ends = np.frombuffer(values.buffers()[1], np.int64 if pa.types.is_large_string(values.type) else np.int32)
    ends = ends[values.offset:values.offset + len(values) + 1].astype(np.int64)
    at = 0
    while at < len(values):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield values.slice(at, stop - at)
        at = stop
