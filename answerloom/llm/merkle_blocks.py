"""An aligned subtree of a Merkle tree, stored in van Emde Boas order (Prokop, 1999).

The unit of storage is a *run*: the children of one node, which are hashed together. The tree of runs is split
recursively at half its height, with the top half stored first, followed by each bottom subtree. The layout is
pointer-free and cache-oblivious: a leaf-to-root path touches few pages regardless of the page size.
"""

from dataclasses import dataclass
from functools import cache
from hashlib import sha256

DIGEST_BYTES = 32

# The concatenated hex digests of the left and right siblings at each level, from a node up to the root.
Proof = list[tuple[str, str]]


def run_address(depth: int, index: int, height: int, fanout: int) -> int:
    """Return the offset, in runs, of run ``index`` at level ``depth`` in a tree with ``height`` levels of runs."""
    if height == 1:
        return 0
    top, bottom = height // 2, height - height // 2
    if depth < top:
        return run_address(depth, index, top, fanout)
    subtree, local_index = divmod(index, fanout ** (depth - top))
    return (
        _n_runs(top, fanout)
        + subtree * _n_runs(bottom, fanout)
        + run_address(depth - top, local_index, bottom, fanout)
    )


def compute_tree_height(n_leaves: int, fanout: int) -> int:
    """Return the number of hashing levels needed to reduce ``n_leaves`` nodes to a single root."""
    height = 0
    while fanout**height < n_leaves:
        height += 1
    return height


def fold(leaf: str, proof: Proof) -> str:
    """Recompute the root digest from a leaf and its inclusion proof."""
    node = leaf
    for left, right in proof:
        node = sha256(f"{left}{node}{right}".encode()).hexdigest()
    return node


@dataclass(frozen=True)
class Block:
    """A serialized subtree. ``nodes`` holds the root followed by the runs. Gaps in a partial block are zero-filled."""

    fanout: int
    height: int
    n_leaves: int
    nodes: bytes | bytearray

    @classmethod
    def build(cls, leaves: list[str], height: int, fanout: int) -> "Block":
        """Build the block depth-first, completing each subtree of the layout before starting the next."""
        n_runs = (
            run_address(height - 1, (len(leaves) - 1) // fanout, height, fanout) + 1
            if height
            else 0
        )
        block = cls(
            fanout, height, len(leaves), bytearray((1 + n_runs * fanout) * DIGEST_BYTES)
        )

        def build_subtree(depth: int, index: int) -> str:
            if depth == height:
                return leaves[index]
            children, byte_range = block._locate(depth, index)
            run = "".join([build_subtree(depth + 1, child) for child in children])
            block.nodes[byte_range] = bytes.fromhex(run)
            return sha256(run.encode()).hexdigest()

        block.nodes[:DIGEST_BYTES] = bytes.fromhex(build_subtree(0, 0))
        return block

    @property
    def root(self) -> str:
        return self.nodes[:DIGEST_BYTES].hex()

    def proofs(self, leaf_indices: list[int], block_proof: Proof) -> list[Proof]:
        """Return the inclusion proof for each given leaf, extended with ``block_proof``, the proof of the block's root."""

        @cache
        def build_proof(depth: int, node: int) -> Proof:
            if depth < 0:
                return block_proof
            index, n_left = divmod(node, self.fanout)
            run = self.nodes[self._locate(depth, index)[1]]
            siblings = (
                run[: n_left * DIGEST_BYTES].hex(),
                run[(n_left + 1) * DIGEST_BYTES :].hex(),
            )
            return [siblings, *build_proof(depth - 1, index)]

        return [build_proof(self.height - 1, leaf_index) for leaf_index in leaf_indices]

    def _locate(self, depth: int, index: int) -> tuple[range, slice]:
        """Return the indices of a run's nodes within their level, and the run's byte range in ``nodes``."""
        level_size = -(-self.n_leaves // self.fanout ** (self.height - 1 - depth))
        node_indices = range(
            index * self.fanout, min((index + 1) * self.fanout, level_size)
        )
        start = (
            1 + run_address(depth, index, self.height, self.fanout) * self.fanout
        ) * DIGEST_BYTES
        return node_indices, slice(start, start + len(node_indices) * DIGEST_BYTES)


def _n_runs(height: int, fanout: int) -> int:
    return (fanout**height - 1) // (fanout - 1)
