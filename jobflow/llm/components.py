"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, least, lit, xxhash64

from jobflow.functions.columns import named_struct
from jobflow.operators.keyed import lookup_join
from jobflow.sources.scratch import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by one of the component's nodes.

    ``edges`` has the columns (node, other) and must not contain self-loops. Each iteration contracts every node
    into the lowest-ranked node of its neighbourhood and keeps only the edges between contracted nodes. The
    ranking changes every second iteration, so stars collapse in two iterations and chains shrink geometrically.
    Nodes can have any degree, since neighbours are only ever aggregated.
    """
    node, other = col("node"), col("other")
    symmetric_edges = inline(
        array(
            named_struct(node=node, other=other), named_struct(node=other, other=node)
        )
    )
    mappings = []
    for iteration in count():
        min_node = F.min(
            least(_rank_node(node, iteration // 2), _rank_node(other, iteration // 2))
        )["node"]
        mapping = materialize_as_table(
            edges.select(symmetric_edges)
            .groupBy("node")
            .agg(min_node.alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("node", "other"):
            labelled_edges = lookup_join(
                edges, mapping.toDF(endpoint, "component"), endpoint
            )
            edges = labelled_edges.withColumn(endpoint, col("component")).select(
                node, other
            )
        edges = materialize_as_table(edges.filter("node != other").distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = lookup_join(mapping, final_labels, "component").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _rank_node(node: Column, seed: int) -> Column:
    """Return a sortable (rank, node) struct.

    Seed 0 uses the natural node order, in which a spanning forest is already merged.
    """
    return named_struct(rank=xxhash64(lit(seed), node) if seed else lit(0), node=node)
