"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component``, treating columns ``a`` and ``b`` as undirected edges.

    A component's id is its smallest node, which is omitted from the output rows. Large-star and
    small-star steps alternate until every component is a star (Kiveris et al., 2014). This takes
    few iterations even for long chains and never collects a node's neighbours in one task.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = edges.filter(F.col("node") != F.col("parent")).distinct()
    while True:
        edges = materialize(edges, "components")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        lookup_join(edges, grandparents, ["parent"], "left")
        .select("node", F.coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _min_parents(edges), ["node"])
        .select(child.alias("node"), F.col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()
