"""SQL equivalents for the jobs that have one, and a helper for running jobs concurrently."""

import importlib
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetlens.catalog import JOBS

STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def run_selected(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` of every selected test that uses the requesting fixture.

    Jobs on tiny tables spend most of their time waiting, so they run concurrently. Returns one
    future per name, so each test sees only its own result or exception.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}
