"""Runs a module's tests concurrently in a thread pool, because a small Spark job leaves most cores idle.

A test is eligible if it needs Spark, uses only the fixtures listed below, and is not marked ``alone``. All
other tests run serially, and each test is still reported under its own name.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.world import InputTablesBuilder

_THREADS = 4
_SHARED_FIXTURES = {"spark", "strained_spark", "data_root", "odd_world", "odd_folder"}
_PER_TEST_FIXTURES = {"world", "tmp_path"}
_RESULT_KEY = pytest.StashKey[Future]()


def run_module_concurrently(
    item: pytest.Function, request: pytest.FixtureRequest
) -> bool:
    """Run the module's eligible tests once and propagate the outcome of ``item``. Return False if it is ineligible."""
    if not _can_run_concurrently(item):
        return False
    if _RESULT_KEY not in item.stash:
        tests = [
            other
            for other in item.session.items
            if other.module is item.module and _can_run_concurrently(other)
        ]
        test_kwargs = [_resolve_arguments(test, request) for test in tests]
        with ThreadPoolExecutor(_THREADS) as pool:
            for test, kwargs in zip(tests, test_kwargs):
                test.stash[_RESULT_KEY] = pool.submit(test.obj, **kwargs)
    item.stash[_RESULT_KEY].result()
    return True


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item: pytest.Function) -> set[str]:
    return set(inspect.signature(item.obj).parameters) - set(_get_parameters(item))


def _can_run_concurrently(item: pytest.Function) -> bool:
    return (
        "spark" in item.fixturenames
        and _get_fixture_names(item) <= _SHARED_FIXTURES | _PER_TEST_FIXTURES
        and not item.get_closest_marker("alone")
    )


def _resolve_arguments(item: pytest.Function, request: pytest.FixtureRequest) -> dict:
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    per_test_fixtures = {
        "tmp_path": tmp_dir,
        "world": InputTablesBuilder(request.getfixturevalue("spark"), tmp_dir),
    }
    return _get_parameters(item) | {
        name: per_test_fixtures.get(name) or request.getfixturevalue(name)
        for name in _get_fixture_names(item)
    }
