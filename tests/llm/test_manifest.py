from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesync.llm.manifest import (
    ManifestOptions,
    audit_rows,
    build_manifest,
    leaf_digest,
    recompute_root,
    update_manifest,
    verify_leaves,
    proof_digest,
)
from tablesync.llm.ranks import with_group_rank
from tablesync.session import create_metadata_df
from tests.compare import assert_same_rows
from tests.llm import plain_manifest
from tests.llm.samples import EDGE_CASE_ROWS, with_clashing_columns


def create_corpus_df(spark, rows):
    return create_metadata_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )


def generate_document_rows(lang_counts: dict) -> list[tuple]:
    return [
        (-3 * i + 20, "web", lang, 5, f"text {i}")
        for lang in lang_counts
        for i in range(lang_counts[lang])
    ]


def assert_manifest_matches_reference(manifest_df, rows) -> None:
    manifest_rows = (
        verify_leaves(manifest_df).withColumn("proof", proof_digest()).collect()
    )
    actual = [
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            row.proof,
            row.verified,
            *row.witness,
        )
        for row in manifest_rows
    ]
    expected = [
        (row[0], *digests, plain_manifest.digest(*map("".join, proof)), True, *proof)
        for row, *digests, proof in plain_manifest.manifest(rows)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("block_height", [2, 8])
def test_small_trees_and_edge_cases_match_reference(spark, block_height):
    rows = generate_document_rows(
        {f"l{size}": size for size in [*range(1, 19), 65]}
        | dict.fromkeys([None, "", "￿", "😀"], 3)
    )
    rows += [
        (doc_id, None, "odd", None, text)
        for doc_id, text in [*EDGE_CASE_ROWS * 2, (None, "-"), (903, "é" * 10**6)]
    ]
    corpus_df = with_clashing_columns(create_corpus_df(spark, rows)).withColumns(
        dict.fromkeys(["leaf", "tree"], F.lit("mine"))
    )
    assert_manifest_matches_reference(
        build_manifest(corpus_df, ManifestOptions(block_height=block_height)), rows
    )


def test_single_leaf_equals_root_and_empty_input_returns_no_rows(spark):
    (row,) = verify_leaves(
        build_manifest(create_corpus_df(spark, generate_document_rows({"en": 1})))
    ).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.witness == []
    assert build_manifest(create_corpus_df(spark, [])).collect() == []


def test_only_modified_rows_fail_proof_verification(spark):
    original_df = spark.range(40).selectExpr(
        "id AS `a.b`", "id % 3 AS node", "string(id) AS left", "'' AS right"
    )
    options = ManifestOptions(["a.b", "left", "right"], key="a.b", group="node")
    modified_df = original_df.selectExpr(
        "`a.b`",
        "if(left = '12', '1', left) AS left",
        "if(left = '12', '2', '') AS right",
    )
    verified_df = verify_leaves(
        build_manifest(original_df, options).join(modified_df, "a.b"),
        leaf_digest(options.fields),
    )
    assert_same_rows(verified_df.filter("NOT verified").select("`a.b`"), [(12,)])


def test_audit_verifies_against_trusted_root_only(spark):
    def create_df(*documents):
        return with_clashing_columns(
            create_corpus_df(
                spark, [(doc_id, None, "en", None, text) for doc_id, text in documents]
            )
        )

    unchanged_rows = [(None, None), (1, ""), (2, "twice"), (2, "twice"), (3, "once")]
    manifest_df = build_manifest(
        create_df(*unchanged_rows, (4, "changed"), (5, "removed"), (6, "replaced"))
    )
    root = manifest_df.first().root
    # Simulate tampering with one entry that is valid only against its own root and one duplicate entry.
    tampered_df = manifest_df.filter("NOT doc_id <=> 6").union(
        build_manifest(create_df((6, "planted")))
    )
    tampered_df = tampered_df.union(manifest_df.filter("doc_id = 3"))
    assert verify_leaves(tampered_df).filter("NOT verified").isEmpty()

    modified_df = create_df(
        *unchanged_rows, (3, "once"), (4, "Changed"), (6, "planted"), (7, "é" * 10**6)
    )
    expected_valid = [(None, 1, 0, 0, 0), (1, 1, 0, 0, 0), (2, 2, 0, 0, 0)]
    expected_invalid = [
        (3, 1, 1, 0, 0),
        (4, 0, 1, 1, 0),
        (5, 0, 0, 1, 0),
        (6, 0, 1, 0, 1),
        (7, 0, 1, 0, 0),
    ]
    assert_same_rows(
        audit_rows(modified_df, tampered_df, root), expected_valid + expected_invalid
    )
    assert audit_rows(create_df(), manifest_df.limit(0), root).collect() == []


def test_incremental_update_matches_full_rebuild(spark):
    rows = [
        *generate_document_rows({"en": 9, "de": 1, None: 2}),
        *[(None, None, "en", None, None)] * 2,
        (7, "", "fr", 0, ""),
    ]
    added_rows = [
        (17, "web", "en", 7, "changed"),
        *[(99, None, "new", None, "é" * 10**6)] * 2,
    ]
    manifest_df = build_manifest(
        create_corpus_df(spark, rows).withColumn("doc_id", F.col("doc_id").cast("int"))
    )
    for deleted_ids, new_rows in [([20, 17, 17, 2**40], added_rows), ([None], [])]:
        deleted_df = with_clashing_columns(
            create_metadata_df(spark, [(key,) for key in deleted_ids], "doc_id long")
        )
        updated_df = update_manifest(
            manifest_df,
            with_clashing_columns(create_corpus_df(spark, new_rows)),
            deleted_df,
        )
        assert_manifest_matches_reference(
            updated_df, [row for row in rows if row[0] not in deleted_ids] + new_rows
        )
    assert_manifest_matches_reference(
        update_manifest(manifest_df.limit(0), create_corpus_df(spark, added_rows)),
        added_rows,
    )


def test_missing_entry_changes_recomputed_root(spark):
    manifest_df = build_manifest(
        create_corpus_df(spark, generate_document_rows({"en": 5, None: 2}))
    )
    assert (
        recompute_root(manifest_df)
        == manifest_df.first().root
        != recompute_root(manifest_df.filter("doc_id != 11"))
    )
    assert recompute_root(manifest_df.limit(0)) is None


def test_skewed_group_of_identical_rows_is_ranked_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    skewed_df = session.range(0, 4_000, 1, 16).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "'same' AS serial"
    )
    ranked_rows = (
        with_group_rank(skewed_df, "key", ["serial"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.position, row.width) for row in ranked_rows if row.key == 1) == [
        (n, 3_600) for n in range(3_600)
    ]
    assert max(Counter(row.task for row in ranked_rows).values()) < 1_000
