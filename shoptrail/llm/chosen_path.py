"""Executor-side steps of a chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. A tree node's id is
the hash of its path. The id selects a MinHash token, and documents that match on it follow the same
branch, so a pair's collision probability at each step equals its similarity. A document's ``label`` is
its current connected component; documents with the same label do not need to be compared.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoptrail.llm.shingles import NUM_MINHASH_TOKENS, splitmix64

_COMPARISONS_PER_LEAF_MEMBER = 48
_MAX_STEPS = 16
# Expected number of child nodes containing a pair at the threshold. Above 1, the pair can survive to any depth.
_BRANCHING_FACTOR = 1.3
# Standard deviations by which a pair's token matches may fall below the threshold: one false negative in a million.
_TOKEN_SLACK = 5


@dataclass(frozen=True)
class Sketches:
    """Sketches of the documents in a set of nodes, stored as NumPy arrays."""

    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    parity: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Sketches":
        """Build from an Arrow table with ``label`` and the sketch columns."""
        numeric_columns = (
            table[name].to_numpy() for name in ("doc_id", "label", "n_shingles")
        )
        return cls(
            *numeric_columns,
            _to_byte_matrix(table["tokens"]),
            _to_byte_matrix(table["parity"]).view(np.uint64)
        )


@dataclass(frozen=True)
class ChosenPaths:
    """A forest that finds a pair with Jaccard similarity ``min_percent`` with probability ``recall``, at any depth."""

    min_percent: int = 80
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and recall between 0 and 1"
            )

    @property
    def steps(self) -> int:
        """The number of tokens hashed per level, chosen so about a third of the pairs at the threshold collide."""
        return min(
            range(1, _MAX_STEPS + 1),
            key=lambda steps: abs((self.min_percent / 100) ** steps - 1 / 3),
        )

    @property
    def branches(self) -> int:
        """The number of branches per non-root node."""
        return math.ceil(_BRANCHING_FACTOR / self._together)

    @property
    def trees(self) -> int:
        """The number of independent trees."""
        survival_prob = 1.0
        for _ in range(200):
            survival_prob = 1 - (1 - self._together * survival_prob) ** self.branches
        miss_prob = 1 - self._together * survival_prob
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def branch_batches(
        self, batches: Iterable[pa.RecordBatch], ways: int
    ) -> Iterator[pa.RecordBatch]:
        """Expand each ``(node, doc_id, tokens)`` row into ``ways`` child ``(node, doc_id)`` rows."""
        for batch in filter(len, batches):
            children = self._descend(
                batch["node"].to_numpy(), _to_byte_matrix(batch["tokens"]), ways
            )
            yield pa.record_batch(
                {
                    "node": children.ravel(),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), ways),
                }
            )

    def propose_batches(
        self, batches: Iterable[pa.RecordBatch], budget: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``(label, partner_id, doc_id)`` candidate pairs that pass the sketch filters.

        Input must be sorted by ``tile``. Each label emits all of its pairs, or stops at exactly ``budget``.
        """
        for table in _rebatch_by_tile(batches):
            sketches, nodes = Sketches.of(table), table["node"].to_numpy()
            tile_bounds = np.append(
                np.flatnonzero(_is_run_start(table["tile"].to_numpy())), len(nodes)
            )
            tiles = (np.arange(start, end) for start, end in pairwise(tile_bounds))
            leaves = [
                leaf
                for tile in tiles
                for leaf in self._leaves(sketches, tile, nodes[tile[0]])
            ]
            left, right = self._compare(sketches, leaves, budget)
            pairs = np.unique(
                np.column_stack(
                    [sketches.labels[left], sketches.ids[right], sketches.ids[left]]
                ),
                axis=0,
            )
            pairs = pairs[
                np.arange(len(pairs)) - _run_start_indices(_is_run_start(pairs[:, 0]))
                < budget
            ]
            yield pa.record_batch(dict(zip(("label", "partner_id", "doc_id"), pairs.T)))

    @property
    def _together(self) -> float:
        return (self.min_percent / 100) ** self.steps

    def _descend(self, nodes: np.ndarray, tokens: np.ndarray, ways: int) -> np.ndarray:
        """Return each document's child node id for each of the ``ways`` branches of its node."""
        paths = splitmix64(
            splitmix64(nodes.view(np.uint64))[:, None]
            + np.arange(1, ways + 1, dtype=np.uint64)
        )
        for _ in range(self.steps):
            paths = splitmix64(
                paths
                + np.take_along_axis(
                    tokens, (paths % NUM_MINHASH_TOKENS).astype(np.intp), axis=1
                )
            )
        return paths.view(np.int64)

    def _leaves(
        self, sketches: Sketches, members: np.ndarray, node: np.int64
    ) -> Iterator[np.ndarray]:
        """Split a node recursively until it is small, or its members are too similar for a split to save comparisons."""
        is_small = len(members) <= 2 * _COMPARISONS_PER_LEAF_MEMBER
        num_pairs = (
            0 if is_small else _count_cross_label_pairs(sketches.labels[members])
        )
        if num_pairs <= _COMPARISONS_PER_LEAF_MEMBER * len(members):
            yield members
            return
        child_ids = self._descend(
            np.full(len(members), node), sketches.tokens[members], self.branches
        ).ravel()
        order = np.argsort(child_ids, kind="stable")
        groups = np.split(order, np.flatnonzero(_is_run_start(child_ids[order]))[1:])
        children = [
            (members[group // self.branches], child_ids[group[0]])
            for group in groups
            if len(group) > 1
        ]
        if (
            sum(
                _count_cross_label_pairs(sketches.labels[child])
                for child, _ in children
            )
            >= num_pairs
        ):
            yield members
            return
        for child, child_id in children:
            yield from self._leaves(sketches, child, child_id)

    def _compare(
        self, sketches: Sketches, leaves: list[np.ndarray], budget: int
    ) -> np.ndarray:
        """Compare members within all leaves at once, and return candidate pairs as two rows of member indices.

        Each leaf is sorted by label, most frequent first. Each member is compared with the members preceding
        its label group, one per iteration, so the largest component initiates no comparisons of its own.
        """
        members = np.concatenate(leaves)
        leaf_ids = np.repeat(np.arange(len(leaves)), [len(leaf) for leaf in leaves])
        members = members[
            np.lexsort((sketches.ids[members], sketches.labels[members], leaf_ids))
        ]
        group_ids = np.cumsum(
            _is_run_start(leaf_ids) | _is_run_start(sketches.labels[members])
        )
        order = np.lexsort((-np.bincount(group_ids)[group_ids], leaf_ids))
        members = members[order]
        group_ids = group_ids[order]
        partner = _run_start_indices(_is_run_start(leaf_ids))
        group_start = _run_start_indices(_is_run_start(group_ids))
        candidate_counts = np.zeros(group_ids.max() + 1, np.int64)
        candidates = [np.empty((2, 0), np.intp)]
        active = np.flatnonzero(partner < group_start)
        while len(active):
            pairs = np.stack([members[active], members[partner[active]]])
            candidate_idx = self._plausible(sketches, *pairs)
            candidates.append(pairs[:, candidate_idx])
            np.add.at(candidate_counts, group_ids[active[candidate_idx]], 1)
            partner[active] += 1
            active = active[
                (partner[active] < group_start[active])
                & (candidate_counts[group_ids[active]] < budget)
            ]
        return np.concatenate(candidates, axis=1)

    def _plausible(
        self, sketches: Sketches, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass the size, parity and MinHash token filters."""
        sizes = sketches.sizes
        threshold = self.min_percent / 100
        max_diff = (
            (sizes[left] + sizes[right])
            * (100 - self.min_percent)
            // (100 + self.min_percent)
        )
        candidate_idx = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_diff)
        parity_xor = (
            sketches.parity[left[candidate_idx]] ^ sketches.parity[right[candidate_idx]]
        )
        hamming_distance = np.bitwise_count(parity_xor).sum(axis=1, dtype=np.int32)
        candidate_idx = candidate_idx[hamming_distance <= max_diff[candidate_idx]]
        num_matches = np.count_nonzero(
            sketches.tokens[left[candidate_idx]]
            == sketches.tokens[right[candidate_idx]],
            axis=1,
        )
        return candidate_idx[
            num_matches
            >= NUM_MINHASH_TOKENS * threshold
            - _TOKEN_SLACK * math.sqrt(NUM_MINHASH_TOKENS * threshold * (1 - threshold))
        ]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_tile_start = np.flatnonzero(_is_run_start(batch["tile"].to_numpy()))[-1]
        if last_tile_start:
            yield pa.Table.from_batches([*buffered, batch[:last_tile_start]])
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _count_cross_label_pairs(labels: np.ndarray) -> int:
    counts = np.unique(labels, return_counts=True)[1]
    return (len(labels) ** 2 - int(counts @ counts)) // 2


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def _to_byte_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(
        len(values), -1
    )
