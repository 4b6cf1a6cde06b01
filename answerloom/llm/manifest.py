"""Merkle manifests for datasets: a root digest that commits to every row, and a short inclusion proof per row.

Each source has a tree over its rows, and a top-level tree combines the sources' subroots. Trees are split into aligned
blocks of bounded size, each built by one task in the layout described in :mod:`answerloom.llm.merkle_blocks`. Block
roots form the leaves of the next tier. Proofs are then propagated down the tiers, one per block, and only expanded to
one per row in the last step. Texts are hashed map-side, so neither texts nor per-row proofs are shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerloom.columns import column
from answerloom.llm.merkle_blocks import Block, Proof, fold, compute_tree_height
from answerloom.operators.lookup import join_lookup, join_null_safe
from answerloom.operators.numbering import number_rows
from answerloom.storage.filesystem import FileSystem, literal_path
from answerloom.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

_FORMAT_FILE = "format.json"
_PROOF_TYPE = "array<struct<left: string, right: string>>"
_BLOCKS_SCHEMA = (
    "source string, block long, height int, n_leaves int, nodes binary, digest string"
)
_CHILDREN_SCHEMA = (
    f"source string, block long, subroot string, root string, above {_PROOF_TYPE}"
)
_VERIFICATION_SCHEMA = f"doc_id long, source string, leaf string, subroot string, root string, proof {_PROOF_TYPE}, folded_root string"


@dataclass(frozen=True)
class ManifestFormat:
    """The columns hashed into each leaf and the fanout of the tree. ``block_height`` does not affect any digest."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    source_column: str = "source"
    fanout: int = 16
    block_height: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.block_height < 1:
            raise ValueError(
                "a manifest needs a fanout of at least 2 and a block height of at least 1"
            )

    @property
    def block_size(self) -> int:
        return self.fanout**self.block_height

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source`` and leaf ``digest``.

        The digest covers the concatenated values, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` for null.
        """
        texts = (column(name).cast("string") for name in self.columns)
        length_prefixed = (
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
        return docs.select(
            column(self.id_column).cast("long").alias("doc_id"),
            column(self.source_column).cast("string").alias("source"),
            sha2(concat(*length_prefixed), 256).alias("digest"),
        )

    def block_of_position(self) -> Column:
        return expr(f"position div {self.block_size}")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle manifest. ``entries`` holds each row's leaf digest and its ``position`` within its source.

    ``blocks`` holds the lowest tier, with each block's inclusion proof (``above``), its ``subroot`` and the ``root``.
    """

    entries: DataFrame
    blocks: DataFrame
    form: ManifestFormat

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, form: ManifestFormat | None = None
    ) -> "Manifest":
        """Load a manifest written by :meth:`save`. If given, ``form`` must match the saved format for proofs to verify."""
        fs = FileSystem(spark, path)
        format_path = f"{path}/{_FORMAT_FILE}"
        if fs.exists(format_path):
            saved_format = fs.read_text(format_path)
            if form and form.to_json() != saved_format:
                raise ValueError(
                    f"the manifest at {path} has the format {saved_format}, not {form.to_json()}"
                )
            form = form or ManifestFormat(**json.loads(saved_format))
        tables = (
            spark.read.parquet(literal_path(f"{path}/{name}"))
            for name in ("entries", "blocks")
        )
        return cls(*tables, form or ManifestFormat())

    def save(self, path: str) -> None:
        self.entries.write.parquet(f"{path}/entries")
        FileSystem(self.entries.sparkSession, path).write_text(
            f"{path}/{_FORMAT_FILE}", self.form.to_json()
        )
        self.blocks.write.parquet(f"{path}/blocks")

    def excerpt(self, docs: DataFrame) -> "Manifest":
        """Filter the manifest to the ids in ``docs`` and the blocks needed for their proofs, keeping the same root.

        This lets a single shard be verified without transferring the full manifest. Duplicate and unknown ids are
        ignored, and a null id selects the entries whose id is null.
        """
        ids = docs.select(
            column(self.form.id_column).cast("long").alias("doc_id")
        ).distinct()
        entries = materialize(join_lookup(self.entries, ids, ["doc_id"]), "excerpt")
        block_keys = entries.select(
            "source", self.form.block_of_position().alias("block")
        ).distinct()
        return Manifest(
            entries,
            join_lookup(self.blocks, block_keys, ["source", "block"]),
            self.form,
        )

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty dataset."""
        block = self.blocks.select("root").first()
        return block and block.root

    def verify(self, replica: DataFrame) -> DataFrame:
        """Verify a replica of the dataset, returning one row per manifest entry.

        ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest. ``folded_root`` is
        recomputed from that proof and the replica's row, or null if the id is missing. ``verified`` is true if it equals
        ``root``. If several rows share an id, the unchanged one is used, falling back to the lowest leaf digest.
        """
        replica_leaves = materialize(
            self.form.leaves(replica).select("doc_id", "digest").distinct(),
            "held-leaves",
        )
        min_digests = materialize(
            replica_leaves.groupBy("doc_id").agg(F.min("digest").alias("changed")),
            "held-ids",
        )
        # Both tables grow with the data and must not be broadcast. Materializing them lets Spark split skewed joins.
        unchanged = replica_leaves.withColumn("is_held", lit(True)).hint("merge")
        claims = join_null_safe(self.entries, unchanged, ["doc_id", "digest"], "left")
        claims = join_null_safe(
            claims, min_digests.hint("merge"), ["doc_id"], "left"
        ).select(
            *self.entries.columns,
            when(col("is_held"), col("digest"))
            .otherwise(col("changed"))
            .alias("claimed"),
            self.form.block_of_position().alias("block"),
        )
        results = _verify_claims(claims, self.blocks, self.form)
        return results.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def unlisted(self, replica: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``source`` and ``digest`` of each row that was added or modified in ``replica``."""
        return self.form.leaves(replica).join(
            self.entries.select("digest").distinct().hint("merge"), "digest", "anti"
        )


def build_manifest(
    docs: DataFrame, form: ManifestFormat = ManifestFormat()
) -> Manifest:
    """Build a manifest over all rows. Digests are lowercase hex SHA-256, and a node hashes its children's hex digests.

    Each source's leaves are sorted by id. Groups of ``fanout`` consecutive nodes are hashed until one node remains; a
    trailing group is hashed even if it has a single node. Subroots are sorted bytewise by source and combined into
    the root in the same way.

    Null is a valid source or id and sorts first. Rows that share an id are sorted by leaf digest, and duplicate rows
    each get a leaf. Null and empty values hash differently, texts are never truncated, and other columns are ignored.
    Empty input yields a manifest with no entries.
    """
    leaves = form.leaves(docs).withColumn("serial", monotonically_increasing_id())
    leaves, n_leaves = materialize_with_count(leaves, "leaves")
    # The serial number breaks ties, so even duplicates of one row can spread across range partitions.
    sort_keys = ["source", "doc_id", "digest", "serial"]
    numbered = number_rows(
        leaves, sort_keys, "position", within=["source"], n_rows=n_leaves
    )
    entries = materialize(numbered.drop("serial"), "entries")
    source_tiers = _build_tiers(entries, form)

    subroots = number_rows(
        source_tiers[-1].select("source", "digest"), ["source"], "position"
    )
    top_tiers = _build_tiers(subroots.withColumn("source", lit("")), form)
    empty_proof = array().cast(_PROOF_TYPE)
    root_block = top_tiers[-1].withColumns(
        {"subroot": lit(""), "root": col("digest"), "above": empty_proof}
    )
    subroot_proofs = _build_child_proofs(
        _propagate_proofs(root_block, top_tiers[:-1], form), form
    ).select("block", "root", "above")
    source_proofs = subroots.join(
        subroot_proofs, col("position") == col("block")
    ).select("source", col("digest").alias("subroot"), "root", "above")
    blocks = _propagate_proofs(
        join_null_safe(source_tiers[-1], source_proofs, ["source"], "inner"),
        source_tiers[:-1],
        form,
    )
    return Manifest(entries, materialize(blocks, "manifest-blocks"), form)


def _build_tiers(nodes: DataFrame, form: ManifestFormat) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until each source has a single block."""

    def build_block(group: pa.Table) -> pa.Table:
        digests = group.sort_by("position")["digest"].to_pylist()
        # Only block 0 can be the whole tree. Later blocks need the full height so that all block roots share a level.
        height = (
            form.block_height
            if group["block"][0].as_py()
            else compute_tree_height(len(digests), form.fanout)
        )
        block = Block.build(digests, height, form.fanout)
        block_columns = {
            "height": [height],
            "n_leaves": [len(digests)],
            "nodes": [block.nodes],
            "digest": [block.root],
        }
        return pa.table(
            {
                "source": group["source"][:1],
                "block": group["block"][:1],
                **block_columns,
            },
            schema,
        )

    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))
    tiers = []
    while True:
        keyed_nodes = nodes.select(
            "source", form.block_of_position().alias("block"), "position", "digest"
        )
        blocks = keyed_nodes.groupBy("source", "block").applyInArrow(
            build_block, _BLOCKS_SCHEMA
        )
        tier, metrics = materialize_measured(blocks, "tier", last_block=F.max("block"))
        tiers.append(tier)
        if not metrics["last_block"]:
            return tiers
        nodes = tier.withColumnRenamed("block", "position")


def _propagate_proofs(
    blocks: DataFrame, lower_tiers: list[DataFrame], form: ManifestFormat
) -> DataFrame:
    for tier in reversed(lower_tiers):
        blocks = join_null_safe(
            tier,
            _build_child_proofs(blocks, form).hint("merge"),
            ["source", "block"],
            "inner",
        )
    return blocks


def _build_child_proofs(blocks: DataFrame, form: ManifestFormat) -> DataFrame:
    """Return the proof for every leaf of ``blocks``. Each leaf is the root of a block in the tier below."""
    schema = to_arrow_schema(StructType.fromDDL(_CHILDREN_SCHEMA))

    def expand_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (row for batch in batches for row in batch.to_pylist()):
            proofs = _get_block_proofs(parent, list(range(parent["n_leaves"])), form)
            numbered = enumerate(proofs, parent["block"] * form.block_size)
            yield pa.RecordBatch.from_pylist(
                [parent | {"block": i, "above": proof} for i, proof in numbered], schema
            )

    return blocks.mapInArrow(expand_proofs, _CHILDREN_SCHEMA)


def _verify_claims(
    claims: DataFrame, blocks: DataFrame, form: ManifestFormat
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_VERIFICATION_SCHEMA))

    def verify_block(block_claims: pa.Table, block_table: pa.Table) -> pa.Table:
        (block,) = block_table.to_pylist()
        proofs = _get_block_proofs(
            block,
            (block_claims["position"].to_numpy() % form.block_size).tolist(),
            form,
        )
        leaves = block_claims["claimed"].to_pylist()
        results = {
            "doc_id": block_claims["doc_id"],
            "leaf": block_claims["digest"],
            "proof": proofs,
            "folded_root": [
                leaf and fold(leaf, proof)
                for leaf, proof in zip(leaves, proofs, strict=True)
            ],
        }
        return pa.table(
            results
            | {
                key: [block[key]] * len(leaves) for key in ("source", "subroot", "root")
            },
            schema,
        )

    return (
        claims.groupBy("source", "block")
        .cogroup(blocks.groupBy("source", "block"))
        .applyInArrow(verify_block, _VERIFICATION_SCHEMA)
    )


def _get_block_proofs(
    block_row: dict, leaf_indices: list[int], form: ManifestFormat
) -> list[Proof]:
    block = Block(
        form.fanout, block_row["height"], block_row["n_leaves"], block_row["nodes"]
    )
    return block.proofs(
        leaf_indices, [(step["left"], step["right"]) for step in block_row["above"]]
    )
