"""Merkle manifests: a root digest that commits to a whole table, plus an inclusion proof for every row.

Each group of rows, such as a language, has a binary tree, and their roots are the leaves of a top-level tree. A parent
is the SHA-256 of its children's hex digests; a trailing node without a sibling is hashed alone.

The proofs, or witnesses, are built incrementally with the trees. A task appends the leaves of an aligned block in
order, and when two subtrees merge, each root is added to the proofs of the other's leaves. Block roots are combined the
same way one tier up, where their proofs extend those of the whole block. A task builds only one block at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.expressions import ColumnOrName, integer_divide
from tablesync.functions.sql import quote
from tablesync.llm.arrays import lengths_to_bounds, lists
from tablesync.llm.corpus import materialised
from tablesync.llm.ranks import with_group_rank
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured, temporary_workspace

# One step per level, from leaf to root: the sibling digest to prepend or append to the node when hashing its parent.
MERKLE_PROOF_SCHEMA = "array<struct<before: string, after: string>>"

_NODES_PER_BATCH = 8192


@dataclass(frozen=True)
class ManifestOptions:
    """Options that control how a manifest hashes, orders and groups rows.

    Attributes:
        fields: The columns hashed into a row's leaf, in order.
        key: The column that sorts the leaves within a group, ascending.
        group: The grouping column; each value gets its own tree.
        block_height: A task processes blocks of 2^block_height nodes. It doesn't change the result.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    block_height: int = 8

    def __post_init__(self):
        if self.block_height < 1 or not self.fields:
            raise ValueError(
                "A manifest needs a field, and a block_height of at least 1"
            )


def leaf_digest(fields: Iterable[ColumnOrName]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<string value>`, or as a dash if null."""
    strings = (
        (F.col(quote(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in strings
    )
    return F.sha2(F.concat(*encoded), 256)


@materialised
def build_manifest(
    rows: DataFrame,
    options: ManifestOptions = ManifestOptions(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's key, group and `carry` columns, with its `leaf`, group `subroot`, `root` and `witness`.

    Keys and groups sort ascending, nulls first and strings bytewise. Rows with the same key are ordered by leaf digest,
    and each duplicate row gets its own leaf. Null, empty and very long values are hashed in full and give distinct
    digests. A single leaf is its own subroot, and a single subroot is the root. Other columns are ignored, and empty
    input gives empty output.
    """
    return _build_merkle_trees(
        _build_leaves(rows, leaf_digest(options.fields), options, carry),
        options.block_height,
    )


@materialised
def update_manifest(
    manifest: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
    options: ManifestOptions = ManifestOptions(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the manifest after deleting all rows with the `removed` keys and inserting the `added` rows.

    Equivalent to `build_manifest` on the updated table with the same options, including edge cases, but hashes only the
    added rows and reuses the other leaves from the old manifest. To update a row, remove and add it. Removed keys may be
    null, duplicated or unknown, their other columns are ignored, and any input may be empty.
    """
    retained_leaves = _build_leaves(manifest, F.col("leaf"), options, carry)
    if removed is not None:
        removed_key = F.col(quote(options.key))
        cast_key = removed_key.try_cast(retained_leaves.schema["key"].dataType)
        # A key that overflows the stored type is cast to null, and must not delete the rows with null keys.
        delete_keys = removed.filter(
            removed_key.isNull() | cast_key.isNotNull()
        ).select(cast_key.alias("key"))
        null_safe_key = F.struct("key").alias("boxed")
        retained_leaves = skew_join(
            retained_leaves.select("*", null_safe_key),
            delete_keys.select(null_safe_key).distinct(),
            ["boxed"],
            "left_anti",
        )
    new_leaves = _build_leaves(added, leaf_digest(options.fields), options, carry)
    return _build_merkle_trees(
        retained_leaves.select(new_leaves.columns).union(new_leaves),
        options.block_height,
    )


def recompute_root(
    manifest: DataFrame, options: ManifestOptions = ManifestOptions()
) -> str | None:
    """Recompute the root from a manifest's leaves without trusting its proofs. Return None if it is empty.

    The result matches a separately stored root only if no entry has since been lost, duplicated, added or modified.
    """
    with temporary_workspace(manifest.sparkSession):
        root_row = (
            _build_merkle_trees(
                _build_leaves(manifest, F.col("leaf"), options), options.block_height
            )
            .select("root")
            .first()
        )
    return root_row and root_row.root


def verify_leaves(manifest: DataFrame, leaf: ColumnOrName = "leaf") -> DataFrame:
    """Add `folded_root`, computed from the given leaf and the row's proof, and `verified`, whether it equals `root`."""
    computed_root = F.aggregate(
        "witness",
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", F.expr("folded_root <=> root")
    )


def audit_rows(
    rows: DataFrame,
    manifest: DataFrame,
    root: str,
    options: ManifestOptions = ManifestOptions(),
) -> DataFrame:
    """Reconcile a table with a manifest, trusting only a separately stored `root`.

    Returns four counts for each `key` in either input. Table rows are `intact` if the manifest proves them, otherwise
    `unlisted`. Manifest entries are `missing` if they verify but have no row, and `forged` if their proof doesn't lead
    to the root. A modified row therefore counts as one unlisted and one missing. An entry deleted together with its row
    is detected only by `recompute_root`.

    Null is treated as a regular key. Each duplicate row needs its own leaf, while duplicate entries count once. Values
    of any length are hashed in full, other columns are ignored, and either input may be empty.
    """
    key = F.col(quote(options.key)).alias("key")
    # Identical leaves are distinguished by their left/right path through the tree.
    path = F.array_join(
        F.transform(
            "witness", lambda step: F.when(step["before"] == "", "0").otherwise("1")
        ),
        "",
    )
    entries = verify_leaves(
        manifest.select(key, "leaf", "witness", F.lit(root).alias("root"))
    )
    entries = (
        entries.select("key", "leaf", path, "verified")
        .distinct()
        .select("key", "leaf", "verified")
    )
    leaves = rows.select(key, leaf_digest(options.fields), F.lit(None))
    counts = entries.union(leaves).groupBy("key", "leaf")
    counts = counts.agg(
        F.expr("count_if(verified IS NULL) AS found"),
        F.expr("count_if(verified) AS proven"),
        F.expr("count_if(NOT verified) AS forged"),
    )
    return counts.groupBy("key").agg(
        F.expr("sum(least(found, proven)) AS intact"),
        F.expr("sum(greatest(found - proven, 0)) AS unlisted"),
        F.expr("sum(greatest(proven - found, 0)) AS missing"),
        F.expr("sum(forged) AS forged"),
    )


def proof_digest() -> Column:
    """Return the SHA-256 of all sibling digests in a row's `witness`, from leaf to root."""
    return F.sha2(
        F.array_join(
            F.transform(
                "witness", lambda step: F.concat(step["before"], step["after"])
            ),
            "",
        ),
        256,
    )


def _build_leaves(
    rows: DataFrame, leaf: Column, options: ManifestOptions, carry: Sequence[str] = ()
) -> DataFrame:
    return rows.select(
        F.struct(quote(options.group)).alias("tree"),
        F.col(quote(options.key)).alias("key"),
        leaf.alias("node"),
        F.struct(
            *map(quote, dict.fromkeys([options.key, options.group, *carry]))
        ).alias("kept"),
    )


def _build_merkle_trees(leaves: DataFrame, block_height: int) -> DataFrame:
    """Build a Merkle tree per group, then the top-level tree over their roots."""
    add_proofs = partial(_with_proofs, block_height=block_height)

    def finalise_root(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {
                "witness": F.array().cast(MERKLE_PROOF_SCHEMA),
                "roots": F.struct(F.col("node").alias("root")),
            }
        )

    def finalise_subroots(subroots: DataFrame) -> DataFrame:
        groups = with_group_rank(
            subroots.selectExpr("0 AS tree", "tree AS group", "node"), "tree", ["group"]
        )
        return add_proofs(groups, finalise_root).selectExpr(
            "group AS tree",
            "0L AS position",
            "witness",
            "struct(node AS subroot, roots.root) AS roots",
        )

    leaves_with_proofs = add_proofs(
        with_group_rank(stage(leaves, "leaves"), "tree", ["key", "node"]).drop("key"),
        finalise_subroots,
    )
    return leaves_with_proofs.selectExpr("kept.*", "node AS leaf", "roots.*", "witness")


def _with_proofs(
    nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], block_height: int
) -> DataFrame:
    """Add `witness` and `roots` to each `node`, given its `position` among the `width` nodes of its `tree`.

    The `finish` callback adds the same columns to the root of each tree.
    """
    block_size = 1 << block_height
    member = F.struct(
        "position",
        *(name for name in nodes.columns if name not in ("tree", "position", "width")),
    )
    sorted_members = F.array_sort(
        F.collect_list(member),
        lambda left, right: (left.position - right.position).cast("int"),
    )
    blocks = nodes.groupBy(
        "tree", integer_divide("position", block_size).alias("block"), "width"
    )
    blocks = blocks.agg(sorted_members.alias("members"))
    schema = StructType(
        [
            *blocks.schema,
            *StructType.fromDDL(f"node string, witnesses array<{MERKLE_PROOF_SCHEMA}>"),
        ]
    )
    hashed_blocks = blocks.mapInArrow(
        lambda batches: _append_block_proofs(batches, block_height), schema
    )
    hashed_blocks, metrics = stage_measured(
        hashed_blocks, "blocks", widest=F.max("width")
    )

    block_roots = hashed_blocks.selectExpr(
        "tree",
        "block AS position",
        f"(width + {block_size - 1}) div {block_size} AS width",
        "node",
    )
    upper_tier = (
        _with_proofs(block_roots, finish, block_height)
        if (metrics["widest"] or 0) > block_size
        else finish(block_roots)
    )
    upper_proofs = stage(
        upper_tier.selectExpr(
            "tree", "position AS block", "witness AS onward", "roots"
        ),
        "onward",
    )
    return (
        hashed_blocks.join(upper_proofs, ["tree", "block"], "left")
        .select(
            "tree",
            "onward",
            "roots",
            F.inline(F.arrays_zip("members", "witnesses")).alias("member", "partial"),
        )
        .select(
            "tree", "member.*", F.concat("partial", "onward").alias("witness"), "roots"
        )
    )


def _append_block_proofs(
    batches: Iterable[pa.RecordBatch], block_height: int
) -> Iterator[pa.RecordBatch]:
    """Add each block's root as `node`, and its members' proofs up to that root as `witnesses`."""
    step = max(_NODES_PER_BATCH >> block_height, 1)
    for blocks in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        roots, proofs = [], []
        for members, width in zip(blocks["members"], blocks["width"].to_pylist()):
            # In a multi-block tree, a partial last block must be hashed up to the same height as the full blocks.
            tree = _IncrementalMerkleTree(
                len(members), min((width - 1).bit_length(), block_height)
            )
            for node in members.values.field("node").to_pylist():
                tree.append(node)
            roots.append(tree.close())
            proofs.append(tree.witnesses())
        proofs_by_block = lists(
            lengths_to_bounds(list(map(len, proofs))), pa.concat_arrays(proofs)
        )
        yield blocks.append_column("node", pa.array(roots)).append_column(
            "witnesses", proofs_by_block
        )


class _Subtree(NamedTuple):
    height: int
    leaves: slice
    node_no: int


class _IncrementalMerkleTree:
    """A fixed-height Merkle tree that updates its inclusion proofs as leaves are appended.

    A subtree stays open until it is merged with a sibling. Proofs reference sibling digests by index.
    """

    def __init__(self, leaf_count: int, height: int):
        self._digests = [""]
        self._open = []
        self._height = height
        self._before, self._after = np.zeros((2, leaf_count, height), np.int32)

    def append(self, digest: str) -> None:
        position = self._open[-1].leaves.stop if self._open else 0
        self._push(0, slice(position, position + 1), digest)

    def close(self) -> str:
        """Hash each unpaired subtree alone until it merges with the preceding one, and return the root."""
        while self._open[-1].height < self._height:
            height, leaves, node_index = self._open.pop()
            self._push(height + 1, leaves, self._parent(node_index))
        return self._digests[self._open[-1].node_no]

    def witnesses(self) -> pa.ListArray:
        digests = pa.array(self._digests)
        siblings = [
            digests.take(indices.ravel()) for indices in (self._before, self._after)
        ]
        steps = pa.StructArray.from_arrays(siblings, ["before", "after"])
        return lists(np.arange(len(self._before) + 1) * self._height, steps)

    def _push(self, height: int, leaves: slice, digest: str) -> None:
        right = _Subtree(height, leaves, len(self._digests))
        self._digests.append(digest)
        if not self._open or self._open[-1].height != height:
            self._open.append(right)
            return
        left = self._open.pop()
        self._after[left.leaves, height], self._before[right.leaves, height] = (
            right.node_no,
            left.node_no,
        )
        self._push(
            height + 1,
            slice(left.leaves.start, leaves.stop),
            self._parent(left.node_no, right.node_no),
        )

    def _parent(self, *children: int) -> str:
        return sha256(
            "".join(self._digests[child] for child in children).encode()
        ).hexdigest()
