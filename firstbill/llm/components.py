"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

Each edge points from a ``node`` to a smaller ``parent``. Neighbourhoods are reduced to their minimum with partial
aggregation and joined back, so a high-degree node's neighbours never have to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from firstbill.llm.tables import broadcast_if_small
from firstbill.sources.workspace import Materializer, scratch, store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("parent").alias("node"), col("node").alias("parent"))
    )


def _aggregate_neighbourhoods(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``least`` and ``greatest`` neighbour of each ``centre`` that has a neighbour smaller than itself.

    The result is materialized because AQE only splits a skewed join key if no aggregate sits between shuffle and join.
    """
    bounds = [F.min("parent").alias("least"), F.max("parent").alias("greatest")]
    return broadcast_if_small(
        materialize(
            edges.groupBy(col("node").alias("centre"))
            .agg(*bounds)
            .filter("least < centre")
        )
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = edges.join(neighbourhoods, col("parent") == col("centre"), "left")
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = edges.join(
        _aggregate_neighbourhoods(edges, materialize), col("node") == col("centre")
    )
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("parent")
    ).distinct()


def connected_components(
    raw_edges: DataFrame, materialize: Materializer = store
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node. That node itself gets no row.

    ``raw_edges`` is a two-column, undirected edge list that may contain duplicates. Self-loops and edges with a null
    endpoint are ignored.
    """
    pairs = raw_edges.toDF("one", "other").filter("one <> other")
    with scratch(raw_edges.sparkSession) as checkpoint:
        edges = checkpoint(
            pairs.select(
                greatest("one", "other").alias("node"),
                least("one", "other").alias("parent"),
            )
        )
        while True:
            neighbourhoods = _aggregate_neighbourhoods(
                _symmetrize_edges(edges), checkpoint
            )
            # Converged: every component is a star once no node has both a parent and another neighbour.
            if neighbourhoods.filter("least < greatest").count() == 0:
                return materialize(
                    neighbourhoods.select("centre", "least").toDF("node", "component")
                )
            edges = checkpoint(
                _small_star(_large_star(edges, neighbourhoods), checkpoint)
            )
