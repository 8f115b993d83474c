"""Memory that Python steps give back."""

from __future__ import annotations

import os

import numpy as np

from fieldwork.session import free_spare_memory


def _resident() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_returns_to_the_system():
    blocks = [np.ones(1000) for _ in range(20_000)]  # small ones, which the allocator keeps when they are freed
    last = blocks.pop()
    del blocks
    held = _resident()
    free_spare_memory()
    assert held - _resident() > 100 << 20
    assert last.sum() == 1000
