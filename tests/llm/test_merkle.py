import random

import pytest
from pyspark.sql.functions import col

from mailquarry.llm import jobs
from mailquarry.llm.merkle import (
    MerkleLayout,
    audit_rows,
    build_manifest,
    compute_root_from_proof,
    build_inclusion_proofs,
    store_manifest,
)
from mailquarry.llm.tables import SCHEMAS
from tests.llm import plain_merkle
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import assert_same_rows, final_plan, rows, write_parquet

EDGE_CASE_RECORDS = [
    {"doc_id": 1, "text": None, "lang": None},
    {"doc_id": 2, "text": "", "lang": ""},
    {"doc_id": -3, "text": "-", "lang": "en", "source": "1:a", "n_chars": -1},
    {"doc_id": 4, "text": "é😀" * 400_000, "lang": "😀"},
    {"doc_id": 5, "text": "after the surrogates", "lang": "\uffee"},
    *[{"doc_id": 10, "text": "repeated", "lang": "en"}] * 2,
    {"doc_id": 10, "text": "same key", "lang": "en"},
    {"doc_id": 9, "text": "nine", "lang": "en"},
    {"doc_id": None, "text": "no key", "lang": "en"},
]


@pytest.fixture(scope="module")
def odd_manifest(spark):
    return build_manifest(
        add_conflicting_columns(
            documents(spark, *EDGE_CASE_RECORDS), "digest", "tree", "rank", "group"
        )
    )


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [([1, 2, 3, 63, 64, 65, 129, 4097], 2), ([1] * 30 + [27, 28, 82], 3), ([1], 2)],
    ids=["around-bands", "many-groups", "one-row"],
)
def test_proofs_match_brute_force(spark, as_on_a_cluster, sizes, fan_out):
    languages = [f"l{index}" for index, size in enumerate(sizes) for _ in range(size)]
    keys = random.Random(1).sample(range(10**6), len(languages))
    records = [
        {"doc_id": key, "lang": lang, "text": "x"} for key, lang in zip(keys, languages)
    ]
    proofs = build_inclusion_proofs(
        build_manifest(documents(spark, *records), MerkleLayout(fan_out=fan_out))
    )
    assert rows(proofs) == sorted(plain_merkle.build_proofs(records, fan_out))
    assert "NestedLoop" not in final_plan(proofs)


def test_proofs_for_edge_case_rows_reproduce_root(odd_manifest):
    proofs = build_inclusion_proofs(odd_manifest)
    actual = rows(
        proofs.withColumn("folded", compute_root_from_proof(col("leaf"), col("proof")))
    )
    assert_same_rows(
        actual,
        [
            (*row, odd_manifest.root)
            for row in plain_merkle.build_proofs(EDGE_CASE_RECORDS)
        ],
    )


def test_audit_detects_changed_added_missing_and_duplicate_rows(spark, odd_manifest):
    # Tamper with the data: update 1 and the null-key row, delete 2, split 9 in two, and insert 77.
    changed = [
        EDGE_CASE_RECORDS[0] | {"text": ""},
        EDGE_CASE_RECORDS[-1] | {"lang": "de"},
    ]
    split = [EDGE_CASE_RECORDS[-2] | {"text": text} for text in ("ni", "ne")]
    tampered_df = documents(
        spark,
        *changed,
        *split,
        *EDGE_CASE_RECORDS[2:-2],
        EDGE_CASE_RECORDS[2],
        {"doc_id": 77},
    )
    audit = audit_rows(
        add_conflicting_columns(tampered_df, "leaf", "found"), odd_manifest
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.status, row.verified, row.copies, row.listed)
            for row in audit
        ],
        [
            (1, "changed", False, 1, 1),
            (None, "changed", False, 1, 1),
            (2, "missing", False, 0, 1),
            (9, "missing", False, 0, 1),
            *[(9, "added", False, 1, 0)] * 2,
            (77, "added", False, 1, 0),
            (-3, "intact", True, 2, 1),
            (4, "intact", True, 1, 1),
            (5, "intact", True, 1, 1),
            (10, "intact", True, 1, 1),
            (10, "intact", True, 2, 2),
        ],
    )
    (changed_row,) = (row for row in audit if row.doc_id == 1)
    assert changed_row.leaf == plain_merkle.leaf(EDGE_CASE_RECORDS[0])
    assert changed_row.folded_root == plain_merkle.fold(
        plain_merkle.leaf(changed[0]), changed_row.proof
    )


def test_stored_manifest_supports_proofs_and_audits_in_new_session(
    spark, odd_manifest, tmp_path
):
    manifest_path = str(tmp_path / "manifest")
    new_session = spark.newSession()
    store_manifest(odd_manifest, manifest_path)
    expected = [
        row for row in plain_merkle.build_proofs(EDGE_CASE_RECORDS) if row[0] in (9, -3)
    ]
    assert (
        rows(jobs.prove_rows(new_session, manifest_path, ["9", "-3", "404"]))
        == expected
    )
    dataset_path = write_parquet(
        tmp_path / "copy", SCHEMAS["documents"], EDGE_CASE_RECORDS[1:]
    )
    differences = jobs.audit_dataset(new_session, dataset_path, manifest_path)
    assert rows(differences.select("doc_id", "status")) == [(1, "missing")]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(documents(spark))
    assert manifest.root is None and rows(build_inclusion_proofs(manifest)) == []
    audit = audit_rows(documents(spark, "text"), manifest)
    assert rows(audit.select("status", "verified")) == [("added", False)]
