"""What a Python worker remembers between tasks: the values of one kind of work at a time.

Spark keeps its Python workers for all stages. Without this, the words that one stage
remembered would take memory until the application ends.
"""

from __future__ import annotations

from typing import Any

_held: Any = None


def remember(values: Any) -> None:
    """Keep ``values`` and ``clear()`` what other work had kept; ``None`` just clears."""
    global _held
    if _held is not values:
        if _held is not None:
            _held.clear()
        _held = values
