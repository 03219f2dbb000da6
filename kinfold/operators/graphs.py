"""Connected components and root resolution, each in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.operators.joins import apply_with_skew_handling, lookup_join
from kinfold.workspace import materialize


def build_star_edges(
    memberships: DataFrame, group_col: str, node_col: str, loops: bool = False
) -> DataFrame:
    """Return edges (``a``, ``b``) from each node to the minimum node of its group, along with the group column.

    This connects a group with one edge per member instead of one per pair. The minimum node's self-loop is
    included only if ``loops`` is set.
    """

    def add_min_via_window(df: DataFrame) -> DataFrame:
        return df.withColumn("b", F.min("a").over(Window.partitionBy(group_col)))

    def add_min_via_join(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, df.groupBy(group_col).agg(F.min("a").alias("b")), [group_col]
        )

    members = memberships.filter(F.isnotnull(group_col)).select(
        group_col, F.col(node_col).alias("a")
    )
    edges = apply_with_skew_handling(
        members, [group_col], add_min_via_window, add_min_via_join
    )
    return edges if loops else edges.filter(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` of each ``node`` with an edge (``a``, ``b``) to another node.

    A component is identified by its minimum node.

    Each iteration contracts every node into its minimum neighbour and keeps only the edges between distinct
    contracted nodes, so converged components need no further work. The first iteration uses the natural node
    order, which resolves the output of :func:`build_star_edges` immediately. Later iterations each use a new
    pseudo-random order, which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = _deduplicate_edges(edges)
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        contractions.append(
            materialize(_find_min_neighbours(edges, step=len(contractions)))
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )
    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    labels = materialize(labels)
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return lookup_join(labels, component_stats, ["component"]).select(
        "node", F.col("lowest").alias("component"), "size"
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``node`` and return its root (``end``) and the distance to it (``depth``).

    ``links`` must have one row per node. Both results are null for a path that reaches a cycle. Uses pointer
    jumping, which doubles the path length in each iteration. The shortest unresolved acyclic path always resolves
    in the next iteration, so an iteration without progress means that only cyclic paths remain.
    """
    links = materialize(links)
    initial_paths = links.selectExpr(
        "node", "parent AS end", "1L AS depth", "false AS done"
    )
    # Most nodes are leaves. Exclude them from the iterations and resolve them with a single join at the end.
    parents = links.select(F.col("parent").alias("node")).distinct()
    paths = materialize(lookup_join(initial_paths, parents, ["node"], "semi"))
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths = materialize(
            paths.filter("done").unionByName(
                _extend_paths(paths.filter("NOT done"), paths)
            )
        )
        unresolved_count, previous_count = (
            paths.filter("NOT done").count(),
            unresolved_count,
        )
    result_columns = (
        F.when(F.col("done"), F.col(name)).alias(name) for name in ("end", "depth")
    )
    return _extend_paths(initial_paths, paths).select("node", *result_columns)


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its end, or mark it done if there is none."""
    next_paths = known_paths.select(
        F.col("node").alias("end"), F.struct("end", "depth", "done").alias("next")
    )
    return lookup_join(paths, next_paths, ["end"], "left").select(
        "node",
        F.coalesce("next.end", "end").alias("end"),
        (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
        F.coalesce("next.done", F.lit(True)).alias("done"),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled_df = lookup_join(df, lookup_df, [column], "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Return the minimum of each node and its neighbours, using the node order for iteration ``step``."""

    def sort_key(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(step), node_col) if step else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(node_col).alias("node"))

    directed_edges = edges.select(
        F.expr("stack(2, a, b, b, a)").alias("node", "neighbour")
    )
    min_neighbour = F.min(sort_key("neighbour"))
    representative = F.least(min_neighbour, sort_key("node"))
    if step % 3 == 0 and step:
        # Always merging a leaf into its neighbour collapses a star of any size. Two adjacent leaves would only
        # swap labels, so most iterations skip this.
        representative = F.when(F.count("*") == 1, min_neighbour).otherwise(
            representative
        )
    return directed_edges.groupBy("node").agg(representative["node"].alias("component"))
