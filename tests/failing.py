"""Fault injection context managers that simulate a crash at a chosen step. The enclosed code must fail there."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stop made up for the test"


def stopping_before(owner: type, method: str) -> AbstractContextManager:
    """Raise on the first call to ``method`` instead of running it."""
    return _inject_failure(owner, method, _raise_injected_failure)


def stopping_after(owner: type, method: str, calls: int = 1) -> AbstractContextManager:
    """Raise as soon as ``method`` has completed ``calls`` times."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def call_then_fail(*arguments, **keywords):
        result = original_method(*arguments, **keywords)
        return _raise_injected_failure() if next(call_counter) == calls else result

    return _inject_failure(owner, method, call_then_fail)


def _raise_injected_failure(*arguments, **keywords):
    raise RuntimeError(INJECTED_FAILURE_MESSAGE)


@contextmanager
def _inject_failure(owner: type, method: str, replacement: Callable) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, replacement)
        yield
