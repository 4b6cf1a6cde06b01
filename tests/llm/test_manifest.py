import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from answerloom.llm.manifest import Manifest, ManifestFormat, build_manifest
from answerloom.llm.merkle_blocks import Block, fold, compute_tree_height, run_address
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the Merkle root and each leaf's inclusion proof (its sibling hashes at each level)."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        nodes = [
            digest(*nodes[pos : pos + fanout]) for pos in range(0, len(nodes), fanout)
        ]
        positions = [pos // fanout for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows, fanout=16):
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    groups = [
        sorted(
            (row[0] is not None, row[0], leaf_hash(row))
            for row in rows
            if row[1] == name
        )
        for name in sources
    ]
    trees = [
        reference_merkle_tree([leaf for _, _, leaf in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (id_, leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for (_, id_, leaf), proof in zip(group, proofs)
    ]


def assert_matches_reference_manifest(spark, rows, manifest_format):
    docs = documents(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: lit(1) for name in ("digest", "position", "serial")}
    )
    actual = build_manifest(docs, manifest_format).verify(docs).collect()
    assert all(row.verified and row.folded_root == row.root for row in actual)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.leaf,
                row.subroot,
                row.root,
                str(list(map(tuple, row.proof))),
            )
            for row in actual
        ],
        [
            (*row, str(proof))
            for *row, proof in reference_manifest(rows, manifest_format.fanout)
        ],
    )


def test_four_level_binary_tree_uses_van_emde_boas_layout():
    addresses = [
        [run_address(depth, index, 4, 2) for index in range(2**depth)]
        for depth in range(4)
    ]
    assert addresses == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize(("fanout", "height"), [(2, 1), (2, 7), (3, 5), (16, 3)])
def test_addresses_are_unique_and_contiguous(fanout, height):
    addresses = [
        run_address(depth, index, height, fanout)
        for depth in range(height)
        for index in range(fanout**depth)
    ]
    assert sorted(addresses) == list(range(len(addresses)))


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_block_proofs_match_reference_tree_across_sizes(fanout):
    for n_leaves in [*range(1, 70), 256, 257]:
        leaves = [digest(str(number)) for number in range(n_leaves)]
        block = Block.build(leaves, compute_tree_height(n_leaves, fanout), fanout)
        proofs = block.proofs(list(range(n_leaves)), [])
        assert (block.root, proofs) == reference_merkle_tree(leaves, fanout)
        assert set(map(fold, leaves, proofs)) == {block.root}


def test_multi_tier_manifest_with_edge_case_rows_matches_reference(spark):
    rng = random.Random(1)
    sources = [None, "", "a", "A", "\N{ROCKET}", "\N{FULLWIDTH TILDE}", *["hot"] * 6]
    rows = [
        (id_, rng.choice(sources), None, id_, rng.choice(EDGE_CASE_TEXTS))
        for id_ in range(-20, 130)
    ]
    rows += [
        (None, "a", "en", None, "no id"),
        (None,) * 5,
        (7, "hot", "de", 0, "tie"),
        (2**40, "lone", "", 1, "-"),
    ]
    rows += [
        (id_, f"exactly {size}", "en", 1, "x")
        for size in (4, 5, 16)
        for id_ in range(size)
    ] + [rows[0]] * 30
    assert_matches_reference_manifest(
        spark, rows, ManifestFormat(fanout=2, block_height=2)
    )


def test_sources_at_block_size_boundary_match_reference(spark):
    sizes = {
        "full": 4096,
        "one more": 4097,
        **{f"s{size}": size for size in range(1, 18)},
    }
    rows = [
        (id_, source, "en", 1, "x")
        for source, size in sizes.items()
        for id_ in range(size)
    ]
    assert_matches_reference_manifest(spark, rows, ManifestFormat())


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark):
    row = (1, "a", None, 2, "ab")
    assert build_manifest(documents(spark, [row], DOCUMENT_SCHEMA)).root() == digest(
        "1:1", "1:a", "-", "1:2", "2:ab"
    )
    empty_df = documents(spark, [], DOCUMENT_SCHEMA)
    manifest = build_manifest(empty_df)
    assert (manifest.root(), manifest.verify(empty_df).count()) == (None, 0)


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(id_, "a", "en", 4, "Text") for id_ in range(4)]
    build_manifest(documents(spark, rows, DOCUMENT_SCHEMA)).save(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    changed = (1, "a", "en", 4, "text")
    modified_df = documents(
        spark,
        [rows[0], changed, rows[3], rows[3], (9, "b", "en", 0, "")],
        DOCUMENT_SCHEMA,
    )
    _, _, _, root, proof = reference_manifest(rows)[1]
    actual = sorted(
        collect_tuples(
            manifest.verify(modified_df).select("doc_id", "folded_root", "verified")
        )
    )
    assert actual == [
        (0, root, True),
        (1, fold(leaf_hash(changed), proof), False),
        (2, None, False),
        (3, root, True),
    ]
    assert sorted(collect_tuples(manifest.unlisted(modified_df).select("doc_id"))) == [
        (1,),
        (9,),
    ]


def test_saved_excerpt_verifies_shard_against_full_manifest_root(spark, tmp_path):
    manifest_format = ManifestFormat(fanout=2, block_height=2)
    rows = [
        (id_, "web" if id_ < 20 else None, "en", 1, str(id_)) for id_ in range(24)
    ] + [(None, "web", "en", 0, "")]
    changed = (*rows[22][:-1], "changed")
    shard = documents(
        spark,
        [rows[4], rows[4], changed, rows[-1], (99, "web", "en", 0, "unknown")],
        DOCUMENT_SCHEMA,
    )
    build_manifest(documents(spark, rows, DOCUMENT_SCHEMA), manifest_format).excerpt(
        shard
    ).save(str(tmp_path))

    excerpt = Manifest.load(spark, str(tmp_path))
    assert (excerpt.root(), excerpt.blocks.count()) == (
        reference_manifest(rows, 2)[0][3],
        3,
    )
    assert dict(collect_tuples(excerpt.verify(shard).select("doc_id", "verified"))) == {
        4: True,
        22: False,
        None: True,
    }
    with pytest.raises(ValueError, match="format"):
        Manifest.load(spark, str(tmp_path), ManifestFormat())
