"""Fault injection for simulating a crash at a chosen step of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def inject_failure(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise an error and assert that the block fails with it.

    Only calls whose positional arguments satisfy ``when`` raise.
    """
    original = getattr(owner, name)

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, failing_wrapper)
        yield
