"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.operators.relational import join_attributes
from glomera.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Neighbours are aggregated but never collected, so node degree is not limited.
    """
    oriented_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = _stored(oriented_edges)
    while not _is_star_forest(edges):
        edges = _stored(_small_star(_large_star(edges)))
    return edges


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("root")).distinct())


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = join_attributes(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = join_attributes(edges, _min_neighbours(edges, "node"), ["node"])
    return joined_df.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    has_extra_edges = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
