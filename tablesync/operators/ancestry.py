"""Label propagation to all ancestors without repeated passes over the full graph.

Nodes are sorted and partitioned into blocks of bounded size, and a single sweep resolves the labels within each block.
An edge that the sweep cannot follow, because it leaves the block or closes a cycle, is *open*, and its parent is an
*entry*. A block's nodes that are reachable from the same entries form a *region* and receive the same external label.
Only the region graph needs iterative passes, and it is small if most edges stay within their block.
"""

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablesync.operators.chains import spread_least
from tablesync.operators.evolve import union_all
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage

# A task holds one bit per (node, entry) pair, which is 32 MB if every node in a block is an entry.
BLOCK_ROWS = 16_384

_OUTGOING_EDGE_TYPE = pa.struct(
    {"parent": pa.int64(), "is_main": pa.bool_(), "is_open": pa.bool_()}
)
_SWEEP_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "origin": pa.int64(),
        "region": pa.int64(),
        "onward": pa.list_(_OUTGOING_EDGE_TYPE),
    }
)


def propagate_min_label(
    nodes: DataFrame, order: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replace each node's `label` with the minimum over itself and all its descendants.

    Expects a unique `node`, its list of `parents` and a nullable `label`; other columns are preserved. A missing
    parent ends its path, and cycles are allowed. `order` lists columns that sort most nodes near their parents. It
    affects performance but never the result.
    """
    sorted_nodes = nodes.repartitionByRange(*order, "node").sortWithinPartitions(
        *order, "node"
    )
    indexed_nodes = stage(
        sorted_nodes.withColumn("_place", F.monotonically_increasing_id()), "nodes"
    )
    labels = indexed_nodes.where("label IS NOT NULL").selectExpr(
        "_place AS origin", "label"
    )
    block_results = stage(
        _sweep_blocks(_build_parent_edges(indexed_nodes), labels, block_rows), "blocks"
    )
    local_labels = skew_join(
        block_results.where("origin IS NOT NULL OR region IS NOT NULL"),
        labels,
        ["origin"],
        "left",
    )

    out_edges = local_labels.where("size(onward) > 0").select(
        "region", "label", F.inline("onward")
    )
    entry_labels = out_edges.where("is_open AND label IS NOT NULL").groupBy(
        F.col("parent").alias("node")
    )
    region_edges = out_edges.where("region != parent").groupBy(
        F.col("region").alias("node"), "parent"
    )
    region_labels = spread_least(
        stage(entry_labels.agg(F.min("label").alias("label")), "offers"),
        stage(region_edges.agg(F.some("is_main").alias("is_main")), "regions"),
    )
    joined = skew_join(
        local_labels,
        region_labels.selectExpr("node AS region", "label AS outside"),
        ["region"],
        "left",
    )
    min_labels = joined.selectExpr("place AS _place", "least(label, outside) AS label")
    return (
        indexed_nodes.drop("label")
        .join(_disable_broadcast(min_labels), "_place", "left")
        .drop("_place")
    )


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join so per-node rows never go through the driver, however small their compressed size."""
    return rows.hint("merge")


def _build_parent_edges(indexed_nodes: DataFrame) -> DataFrame:
    """Return the edges to existing parents, from `place` to `parent`, both of which are node positions."""
    parent_refs = indexed_nodes.select(
        F.col("_place").alias("place"),
        F.posexplode("parents").alias("position", "node"),
    ).dropna()
    links = skew_join(
        parent_refs,
        _disable_broadcast(indexed_nodes.selectExpr("node", "_place AS parent")),
        ["node"],
    )
    return stage(
        links.selectExpr("place", "parent", "position = 0 AS is_main"), "links"
    )


def _sweep_blocks(links: DataFrame, labels: DataFrame, block_rows: int) -> DataFrame:
    """Sweep each block, given its edges, its entries from other blocks and the `rank` of each of its labels."""
    links = links.withColumn(
        "is_inner", F.expr(f"place div {block_rows} = parent div {block_rows}")
    )
    entries = (
        links.where("NOT is_inner")
        .selectExpr("parent AS place", "true AS is_entry")
        .distinct()
    )
    facts = union_all([links, entries, labels.withColumnRenamed("origin", "place")])
    rank = F.when(
        F.isnotnull("label"),
        F.row_number().over(Window.partitionBy("block").orderBy("label")),
    )
    ranked = (
        facts.withColumn("block", F.expr(f"place div {block_rows}"))
        .withColumn("rank", rank)
        .drop("label")
    )
    return ranked.groupBy("block").applyInArrow(
        _sweep_block, from_arrow_schema(_SWEEP_SCHEMA)
    )


def _sweep_block(facts: pa.Table) -> pa.Table:
    links, entries, min_labels = {}, set(), {}
    for row in facts.to_pylist():
        node = row["place"]
        links.setdefault(node, [])
        if row["is_entry"]:
            entries.add(node)
        elif row["rank"]:
            min_labels[node] = row["rank"], node
        else:
            links[node].append((row["parent"], row["is_main"]))
            if row["is_inner"]:
                links.setdefault(row["parent"], [])
    return pa.Table.from_pylist(list(_sweep(links, entries, min_labels)), _SWEEP_SCHEMA)


def _sweep(
    links: dict[int, list], entries: set[int], min_labels: dict[int, tuple]
) -> Iterator[dict]:
    """Yield each node's `region` and the `origin` of its minimum label within the block.

    A region is identified by the position of its first node. `onward` lists the edges that are open or lead to another
    region. A region's main edge is the one where the path of main edges from its first node exits the region.
    """
    topo_order = _topological_order(links)
    entries = entries | {
        parent
        for child in topo_order
        for parent, _ in links[child]
        if topo_order.get(parent, -1) <= topo_order[child]
    }
    entry_masks = {
        entry: 1 << bit for bit, entry in enumerate(entries & topo_order.keys())
    }
    regions, main_path = {0: None}, set()
    for node, index in topo_order.items():
        regions.setdefault(entry_masks.setdefault(node, 0), node)
        for parent in (
            parent for parent, _ in links[node] if topo_order.get(parent, -1) > index
        ):
            entry_masks[parent] = entry_masks.get(parent, 0) | entry_masks[node]
            if node in min_labels:
                min_labels[parent] = min(
                    min_labels[node], min_labels.get(parent, min_labels[node])
                )
    for node, index in topo_order.items():
        region, out_edges = regions[entry_masks[node]], []
        for parent, is_first in links[node]:
            is_open = topo_order.get(parent, -1) <= index
            is_main = is_first and (node == region or node in main_path)
            target = parent if is_open else regions[entry_masks[parent]]
            if is_open or region not in (None, target):
                out_edges.append(
                    {"parent": target, "is_main": is_main, "is_open": is_open}
                )
            elif is_main:
                main_path.add(parent)
        origin = min_labels[node][1] if node in min_labels else None
        yield {"place": node, "origin": origin, "region": region, "onward": out_edges}


def _topological_order(links: dict[int, list]) -> dict[int, int]:
    """Map a block's nodes to topological indices, children first. Cycles are broken at their highest position."""
    in_degree = Counter(parent for parents in links.values() for parent, _ in parents)
    topo_order = {}
    stack = sorted(links, key=lambda node: (not in_degree[node], node))
    while stack:
        if (node := stack.pop()) not in topo_order:
            topo_order[node] = len(topo_order)
            for parent, _ in links[node]:
                in_degree[parent] -= 1
                if not in_degree[parent] and parent in links:
                    stack.append(parent)
    return topo_order


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
