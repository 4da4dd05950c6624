"""Run parametrized test cases concurrently, since small Spark jobs spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Run ``check`` with the parameters of each selected test that uses the requesting fixture.

    Returns futures keyed by test name, so that each test passes or fails independently.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case.name: pool.submit(check, **case.callspec.params) for case in cases}
