"""Fault injection helpers that simulate a crash or a concurrent job at a chosen method call."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


def fail_before(target: type, method_name: str, call_number: int = 1):
    """Return a context manager that makes the nth call of a method raise `InjectedFailure` instead of running."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InjectedFailure(method_name)
        return original(*args, **kwargs)

    return patch.object(target, method_name, wrapper)


def fail_after(target: type, method_name: str, call_number: int = 1):
    """Return a context manager that makes the nth call of a method raise `InjectedFailure` after it completes."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call_number:
            raise InjectedFailure(method_name)
        return result

    return patch.object(target, method_name, wrapper)


def run_concurrent_job_before(
    target: type, method_name: str, concurrent_job: Callable[[], object]
):
    """Return a context manager that runs `concurrent_job` to completion just before the first call of a method."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == 1:
            concurrent_job()
        return original(*args, **kwargs)

    return patch.object(target, method_name, wrapper)
