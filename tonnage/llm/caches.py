"""Memory that Python workers keep between tasks.

Spark runs one stage after the other in the same worker processes. What one operator keeps there for its next
task would still be held while the next operator works, so each operator lets go of what the others keep.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

_kept: dict[str, Callable[[], object]] = {}


def keep(owner: str, release: Callable[[], object]) -> None:
    """Note that ``owner`` keeps something that ``release`` lets go of."""
    _kept[owner] = release


def release_others(owner: str) -> None:
    """Let go of what all but ``owner`` keep in this worker."""
    others = [name for name in _kept if name != owner]
    for name in others:
        _kept.pop(name)()
    if others:
        pa.default_memory_pool().release_unused()
