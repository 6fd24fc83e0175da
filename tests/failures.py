"""Fault injection for failing a job at a specific step."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def fail_once(owner: type, method: str) -> Iterator[None]:
    """Patch ``method`` to raise after completing, and assert that the block raises that error."""
    original_method = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise OSError("connection lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="connection lost"
    ):
        patch.setattr(owner, method, call_then_raise)
        yield
