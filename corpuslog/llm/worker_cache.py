"""What a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_held: dict[Hashable, object] = {}


def worker_cache(key: Hashable, make: Callable[[], T]) -> T:
    """The worker's object for ``key``, made on first use.

    Workers live on from one job to the next, so only the object asked for last is held: a
    tokenizer and its known words don't stay in memory while another operator runs.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def release_memory(forget: bool = False) -> None:
    """Give freed memory back to the machine; called at the end of a task, as the worker stays.

    ``forget`` drops the held object too, where it is quickly made again.
    """
    if forget:
        _held.clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
