"""Graph traversal to any depth in a logarithmic number of passes (pointer jumping).

Each pass follows a few pointers already compressed by the previous pass and is staged to shared storage.
This keeps the query plan short and limits recomputation after an executor failure to one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.operators.merge import get_latest_rows
from tablesync.sinks.workspace import stage, stage_measured

_HOPS_PER_PASS = 3


def find_roots(nodes: DataFrame) -> DataFrame:
    """Follow each node's parent pointers to the last existing node.

    Expects a unique `node`, its nullable `parent` and `root`, the value to report for paths that end at
    this node. Returns `node`, `root`, `depth` and `missing`, the dangling parent reference that ended the
    path, if any. The last three are null if the path enters a cycle.
    """
    is_resolved = F.col("ended")
    paths = nodes.selectExpr(
        "node", "root", "parent", "0L AS depth", "parent IS NULL AS ended"
    )
    paths, metrics = stage_measured(paths, "chains", open=F.count_if(~is_resolved))
    resolved_paths, previous_open_count = [], None
    # Every pass resolves at least the shortest open path, so no progress means that only cycles remain.
    while metrics["open"] not in (0, previous_open_count):
        previous_open_count = metrics["open"]
        known = union_all([paths, *resolved_paths]).select(
            F.col("node").alias("parent"),
            F.struct("root", "parent", "depth", "ended").alias("ahead"),
        )
        resolved_paths.append(paths.filter(is_resolved))
        paths = paths.filter(~is_resolved)
        for _ in range(_HOPS_PER_PASS):
            paths = _extend_paths(paths, known)
        paths, metrics = stage_measured(paths, "chains", open=F.count_if(~is_resolved))
    result_cols = {"root": "root", "depth": "depth", "missing": "parent"}
    return union_all([paths, *resolved_paths]).select(
        "node",
        *(
            F.when(is_resolved, F.col(source)).alias(name)
            for name, source in result_cols.items()
        ),
    )


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with its parent's known path. Resolved paths have no match and are left unchanged."""
    return skew_join(paths, known, ["parent"], "left").selectExpr(
        "node",
        "if(ahead IS NULL, root, ahead.root) AS root",
        "if(ahead IS NULL, parent, ahead.parent) AS parent",
        "depth + coalesce(ahead.depth + 1, 0) AS depth",
        "coalesce(ahead.ended, true) AS ended",
    )


def traverse_from_start_nodes(links: DataFrame) -> DataFrame:
    """Number the nodes along the path from each start node, until it ends or revisits a node.

    Expects a unique `node`, its nullable `next` and `is_start`; paths from different start nodes must be disjoint.
    Returns `node` and a zero-based `step`. A final `next` with no matching row is also returned.
    """
    state = links.selectExpr("node", "next AS jump", "if(is_start, 0L, NULL) AS step")
    visited = [state.filter("step = 0")]
    stride = 1
    while True:
        state, metrics = stage_measured(
            _jump_pointers(state, stride), "walk", farthest=F.max("step")
        )
        visited.append(state.filter(F.col("step") >= stride))
        stride *= _HOPS_PER_PASS + 1
        if metrics["farthest"] != stride - 1:
            return union_all(visited).select("node", "step")


def _jump_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Run one pass of `traverse_from_start_nodes`.

    On entry, each node's `jump` points `stride` edges ahead and every `step` below `stride` is known.
    On return, both invariants hold for a stride that is `_HOPS_PER_PASS + 1` times as long.
    """
    jumps = state.filter("jump IS NOT NULL")
    next_jumps = jumps.selectExpr("node AS jump", "jump AS onward")
    visits = []
    for hop in range(1, _HOPS_PER_PASS + 1):
        renames = {"jump": f"visit_{hop}", "onward": "jump"}
        jumps = skew_join(jumps, next_jumps, ["jump"], "left").withColumnsRenamed(
            renames
        )
        node = F.col(f"visit_{hop}")
        step = F.col("step") + hop * stride
        visits.append(
            F.struct(node.alias("node"), F.lit(None).alias("jump"), step.alias("step"))
        )
    return (
        jumps.select(F.inline(F.array(F.struct("node", "jump", "step"), *visits)))
        .filter("node IS NOT NULL AND (jump IS NOT NULL OR step IS NOT NULL)")
        .groupBy("node")
        .agg(F.max("jump").alias("jump"), F.min("step").alias("step"))
    )


def spread_least(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each `node` the minimum `label` over itself and all its descendants.

    `links` has `node`, `parent` and `is_main`, which is true for at most one parent per node. Nodes that no label
    reaches are omitted, and cycles are allowed. Each pass propagates labels along every edge, and along shortcuts that
    double in length while they improve labels. Shortcuts follow two path types: the main edges, and one incoming edge
    per parent, preferably a non-main one. Each type takes a logarithmic number of passes, and every switch between
    them takes at least one more.
    """

    def double_shortcuts(jumps: DataFrame) -> DataFrame:
        next_jumps = jumps.selectExpr("line", "node AS parent", "parent AS onward")
        joined = skew_join(jumps, next_jumps, ["parent", "line"])
        return stage(joined.selectExpr("line", "node", "onward AS parent"), "shortcuts")

    unchanged, via_edge, via_shortcut = (F.lit(source) for source in range(3))
    metric_exprs = {
        "any": F.count_if(F.col("way") != unchanged),
        "by_shortcut": F.count_if(F.col("way") == via_shortcut),
    }
    path_edges = [
        links.filter("is_main"),
        get_latest_rows(links, ["parent"], [~F.col("is_main"), "node"]),
    ]
    shortcuts = initial_shortcuts = double_shortcuts(
        union_all(
            df.withColumn("line", F.lit(path_type))
            for path_type, df in enumerate(path_edges)
        )
    )
    while True:
        edges = union_all(
            [
                links.drop("is_main").withColumn("way", via_edge),
                shortcuts.withColumn("way", via_shortcut),
            ]
        )
        propagated = skew_join(edges, labels, ["node"]).selectExpr(
            "parent AS node", "label", "way"
        )
        candidates = union_all([labels.withColumn("way", unchanged), propagated])
        min_labels = candidates.groupBy("node").agg(
            F.min(F.struct("label", "way")).alias("least")
        )
        labels, update_counts = stage_measured(
            min_labels.select("node", "least.*"), "labels", **metric_exprs
        )
        labels = labels.drop("way")
        if not update_counts["any"]:
            return labels
        shortcuts = (
            double_shortcuts(shortcuts)
            if update_counts["by_shortcut"]
            else initial_shortcuts
        )
