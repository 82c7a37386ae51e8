import hashlib
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql.functions import col

from fitledger.llm.manifest import ManifestLayout, Manifest, build_manifest, fold
from fitledger.llm.queries import verification_report
from fitledger.session import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_sorted, with_clashing_columns
from tests.support import force_large_data_plans


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests, arity):
    """Return the Merkle root and each leaf's proof: its left and right sibling digests at every level."""
    proofs, level = [[] for _ in digests], 0
    while len(digests) > 1:
        batches = list(batched(digests, arity))
        for leaf_idx, proof in enumerate(proofs):
            batch_idx, offset = divmod(leaf_idx // arity**level, arity)
            proof.append(
                (
                    list(batches[batch_idx][:offset]),
                    list(batches[batch_idx][offset + 1 :]),
                )
            )
        digests, level = [sha256(*batch) for batch in batches], level + 1
    return digests[0], proofs


def reference_proofs(rows, arity=8):
    """Return (doc_id, leaf, subroot, root, proof) for each (doc_id, source, lang, n_chars, text) row."""
    groups = defaultdict(list)
    for lang, doc_id, leaf in collect_sorted(
        (row[2], row[0], hash_leaf(row)) for row in rows
    ):
        groups[lang].append((doc_id, leaf))
    trees = [
        build_merkle_tree([leaf for _, leaf in members], arity)
        for members in groups.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (*member, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups.values(), trees, subroot_proofs
        )
        for member, proof in zip(members, proofs)
    ]


def reference_report(published, received):
    entries = {doc_id: entry for doc_id, *entry in reference_proofs(published)}
    for row in received:
        (leaf, subroot, root, proof), computed_hash = entries[row[0]], hash_leaf(row)
        for left, right in proof:
            computed_hash = sha256(*left, computed_hash, *right)
        siblings = (digest for left, right in proof for digest in left + right)
        yield row[0], leaf, subroot, root, sha256(
            *siblings
        ), computed_hash, computed_hash == root


def make_documents_df(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    df = create_local_df(
        spark, [dict(zip(ManifestLayout().columns, row)) for row in rows], schema
    ).coalesce(2)
    return with_clashing_columns(df).selectExpr(
        "*", "1 AS digest", "2 AS group", "3 AS hi", "4 AS leaf"
    )


def make_grouped_rows(group_sizes):
    langs = (lang for lang, size in group_sizes.items() for _ in range(size))
    return [
        (n * 7919 % 10_007 - 50, "web", lang, n, f"Text {n}")
        for n, lang in enumerate(langs)
    ]


def test_verification_report_matches_in_memory_merkle_tree(spark):
    group_sizes = {
        "en": 600,
        None: 9,
        "": 1,
        "de": 64,
        "fr": 65,
        "Z": 8,
        "é": 2,
        "～": 1,
        "😀": 73,
        "a": 1,
    }
    published = make_grouped_rows(group_sizes)
    received = [
        (*row[:4], row[4].lower()) if row[3] % 3 == 0 else row for row in published
    ]
    actual = verification_report(
        make_documents_df(spark, published), make_documents_df(spark, received)
    ).collect()
    assert sorted(actual) == sorted(reference_report(published, received))
    assert sum(not row.verified for row in actual) == len(published[::3])


def test_verifies_edge_case_rows_with_large_data_plans(spark, tmp_path):
    edge_case_rows = [
        (doc_id, None, "x", None, text) for doc_id, text in EDGE_CASE_ROWS
    ] + [(None, None, None, None, None)] * 12
    rows = edge_case_rows + make_grouped_rows({"en": 3, "de": 1})
    altered_row = (906, None, "x", None, "a third text")
    unknown_row = (77_777, "web", "en", 0, "")
    with force_large_data_plans(spark, rows_per_task=4, broadcast_bytes=100):
        build_manifest(
            make_documents_df(spark, rows),
            ManifestLayout(arity=3),
            f"{tmp_path}/manifest",
        )
        manifest = Manifest.load(spark, f"{tmp_path}/manifest")
        proofs = manifest.proofs().collect()
        results = manifest.verify(
            make_documents_df(spark, [*rows, altered_row, unknown_row])
        ).collect()
    assert collect_sorted(proofs) == collect_sorted(reference_proofs(rows, 3))
    failures = sorted(
        (row.doc_id, row.proof is None) for row in results if not row.verified
    )
    assert len(results) == len(rows) + 2 and failures == [(906, False), (77_777, True)]


def test_proofs_for_selected_rows_reconstruct_root(spark):
    rows = make_grouped_rows({"en": 20})
    manifest = build_manifest(make_documents_df(spark, rows[::-1]))
    proofs_df = manifest.proofs(make_documents_df(spark, rows[:2])).withColumn(
        "folded", fold(col("leaf"), col("proof"))
    )
    root = reference_proofs(rows)[0][3]
    assert sorted(proofs_df.select("doc_id", "subroot", "folded").collect()) == [
        (row[0], root, root) for row in rows[:2]
    ]


def test_differences_reports_missing_duplicated_and_altered_rows(spark):
    unchanged, removed, duplicated, altered = (
        (n, "web", "en", 4, "text") for n in range(4)
    )
    null_row = (None, None, None, None, None)
    published = [unchanged, removed, duplicated, altered, null_row, null_row]
    manifest = build_manifest(make_documents_df(spark, published))

    def collect_differences(rows):
        return {
            doc_id: tuple(diff)
            for doc_id, *diff in manifest.differences(
                make_documents_df(spark, rows)
            ).collect()
        }

    assert collect_differences(
        [
            unchanged,
            *[duplicated] * 3,
            (*altered[:4], ""),
            null_row,
            (9, None, "de", 0, "x" * 10**6),
        ]
    ) == {
        None: ("removed", 1, 0),
        1: ("removed", 1, 0),
        2: ("added", 0, 2),
        3: ("altered", 1, 1),
        9: ("added", 0, 1),
    }
    assert collect_differences(published[::-1]) == {}
    assert collect_differences([]) == dict.fromkeys(range(4), ("removed", 1, 0)) | {
        None: ("removed", 2, 0)
    }


@pytest.mark.parametrize("n_rows", [0, 1])
def test_verify_handles_empty_and_single_row_manifests(spark, n_rows):
    (row,) = make_grouped_rows({"en": 1})
    manifest = build_manifest(make_documents_df(spark, [row][:n_rows]))
    (result,) = manifest.verify(make_documents_df(spark, [row])).collect()
    expected = (hash_leaf(row), [], True) if n_rows else (None, None, False)
    assert (manifest.root, result.proof, result.verified) == expected
