"""Compare export lineage with reference graph traversals on long chains, cycles and multi-source packages."""

import random

import pytest

from jobflow.operators import lineage
from tests.comparison import sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def sources() -> dict[int, list[int]]:
    """Map each package to its sources, with its parent listed first."""
    rng = random.Random(5)
    chain = {package: [package - 1] for package in range(1, 300)}
    cycle = {package: [1000 + (package + 1) % 50] for package in range(1000, 1050)}
    random_graph = {
        package: rng.sample(range(1990, 2150), rng.choice([1, 1, 2, 3]))
        for package in range(2000, 2150)
    }
    return (
        chain
        | cycle
        | random_graph
        | {3000: [3000], 3001: [3002], 3002: [3001], 3003: [3002, 299]}
    )


@pytest.fixture(scope="module")
def links(spark, sources):
    rows = [
        (1, package, source, rank)
        for package, source_ids in sources.items()
        for rank, source in enumerate(source_ids)
    ]
    return spark.createDataFrame(
        rows, "organization_id long, package_id long, source_id long, payload_id long"
    )


def test_root_packages_match_parent_traversal(sources, links):
    expected = []
    for package, (parent, *_) in sources.items():
        node, depth = package, 0
        while node in sources and depth <= len(sources):
            node, depth = sources[node][0], depth + 1
        expected.append(
            (1, package, parent, *((None, None) if node in sources else (node, depth)))
        )
    assert collect_sorted_rows(lineage.find_root_packages(links)) == sort_rows(expected)


def test_tainted_packages_match_breadth_first_search(spark, sources, links):
    failed = {0, 2003, 2077}
    missing = {1010, 1995, 3000}
    package_rows = [
        (1, package, "UPLOAD_FAILED" if package in failed else None)
        for package in set(range(3100)) - missing
    ]
    expected = []
    for package in sources:
        frontier, visited, hops = set(sources[package]), set(), 1
        while frontier and not frontier & (failed | missing):
            visited |= frontier
            frontier, hops = {
                source for node in frontier for source in sources.get(node, [])
            } - visited, hops + 1
        if frontier:
            expected.append((1, package, hops, min(frontier & (failed | missing))))
    packages = spark.createDataFrame(
        package_rows, "organization_id long, package_id long, state string"
    )
    assert collect_sorted_rows(
        lineage.find_tainted_packages(links, packages)
    ) == sort_rows(expected)


def test_taint_propagates_through_a_deep_chain_with_two_sources_per_package(spark):
    rows = [
        (1, package, package // 2 * 2 - offset, 0)
        for package in range(2, 82)
        for offset in (1, 2)
    ]
    links = spark.createDataFrame(
        rows, "organization_id long, package_id long, source_id long, payload_id long"
    )
    packages = spark.range(2, 82).selectExpr(
        "1L as organization_id", "id as package_id", "'READY' as state"
    )
    expected = [(1, package, package // 2, 0) for package in range(2, 82)]
    assert (
        collect_sorted_rows(lineage.find_tainted_packages(links, packages)) == expected
    )
