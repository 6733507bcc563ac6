"""Batches of texts cut into parts, so that what a task holds does not grow with their number."""

from __future__ import annotations

from collections.abc import Iterator

PART_CHARACTERS = 1 << 20


def parts(texts: list[str | None], characters: int = PART_CHARACTERS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most ``characters`` in all or a single longer text."""
    part: list[str | None] = []
    held = 0
    for text in texts:
        size = len(text or "")
        if part and held + size > characters:
            yield part
            part, held = [], 0
        part.append(text)
        held += size
    if part:
        yield part
