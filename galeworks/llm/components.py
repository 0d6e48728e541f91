"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from galeworks.llm.hot_keys import with_key_aggregates
from galeworks.runtime import materialize


def _select_edges(df: DataFrame, node_col: str, root_col: str) -> DataFrame:
    return df.select(col(node_col).alias("node"), col(root_col).alias("root"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(_select_edges(edges, "root", "node"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    edges_with_min = with_key_aggregates(
        edges, "node", "root", {"least": (F.min, "root")}
    )
    return edges_with_min.withColumn("least", least("least", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = edges_by_node.agg(
        count("*").alias("degree"), F.min("root").alias("least")
    )
    return (
        node_stats.filter((col("least") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each input edge must link a ``node`` to a smaller node in ``root``. Root nodes have no output
    row. The edge count never increases, and the iteration count is logarithmic in the length of
    the longest chain.
    """
    edges = _select_edges(edges, "node", "root")
    while not _is_star_forest(edges):
        large_star = _with_min_neighbor(_symmetrize_edges(edges)).filter(
            col("root") > col("node")
        )
        small_star = _with_min_neighbor(
            materialize(_select_edges(large_star, "root", "least"))
        )
        relinked_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = materialize(
            _select_edges(
                small_star.withColumn("node", relinked_node), "node", "least"
            ).distinct()
        )
    return edges
