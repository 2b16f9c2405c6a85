"""Fault injection helpers that make a job fail at a chosen step."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal
from unittest.mock import patch


class Crash(Exception):
    pass


@contextmanager
def crashing(
    owner: type, method: str, when: Literal["before", "after"]
) -> Iterator[None]:
    """Temporarily patch ``method`` on ``owner`` to raise :class:`Crash` before or after the original runs."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if when == "after":
            original(*args, **kwargs)
        raise Crash

    with patch.object(owner, method, inject_crash):
        yield
