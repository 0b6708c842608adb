"""Compute random walk probabilities by power iteration over the item transition matrix.

Items are hash-partitioned into *blocks*, each holding its items' outgoing transitions. In each step, a block sends
every *peer* block one array with the probability mass for its destination items in that peer, ordered by item id.
Both blocks precompute this ordering, so item ids and transitions are not shuffled again.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail import settings
from shoptrail.operators.activity import distinct_items
from shoptrail.workspace import cached, materialize, ship_library, create_local_df

_STEPS_PER_PLAN = 5
_MAX_ROWS_PER_BLOCK = 5_000_000

# Sentinel peer id for the row holding a block's own items and their teleport probabilities.
_SELF_PEER = -1
_POSITIONS = pa.list_(pa.int32())
_NUMBERS = pa.list_(pa.float64())
_LINK_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "peer": pa.int32(),
        "item_ids": pa.list_(pa.int64()),
        "chances": _NUMBERS,
        "sources": _POSITIONS,
        "slots": _POSITIONS,
        "receivers": _POSITIONS,
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "peer": pa.int32(),
        "jumped": pa.float64(),
        "masses": _NUMBERS,
    }
)
_RESULT_SCHEMA = pa.schema({"item_id": pa.int64(), "probability": pa.float64()})


def random_walk_probabilities(
    items: DataFrame, transitions: DataFrame, steps: int = 20, follow: float = 0.85
) -> DataFrame:
    """Compute the exact probability of being at each item after ``steps`` steps from a uniformly random start.

    Each step follows an outgoing transition with probability ``follow`` (the damping factor) and otherwise
    teleports to a random item. From an item with no outgoing transitions, it always teleports.

    Explicit teleport transitions would make the matrix dense, so each block sends only its total teleported mass.

    Args:
        items: DataFrame with an ``item_id`` column. Duplicates are ignored.
        transitions: ``(item_id, next_item_id, probability)`` transitions between those items.
    """
    spark = items.sparkSession
    ship_library(spark)
    items = materialize(distinct_items(items))
    moves = materialize(
        transitions.select(
            "item_id", "next_item_id", (F.col("probability") * follow).alias("chance")
        )
    )
    item_count = items.count()
    row_count = item_count + moves.count()
    # Fewer blocks allow more local aggregation before the shuffle.
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // settings.hot_key_rows(spark)
    )
    blocks = max(1, parallelism, math.ceil(row_count / _MAX_ROWS_PER_BLOCK))

    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    messages = create_local_df(
        spark,
        [(block, _SELF_PEER, 1.0, []) for block in range(blocks)],
        message_schema.toDDL(),
    )
    with cached(_build_links(items, moves, blocks, follow)) as links:
        links.count()
        for step in range(1, steps + 1):
            cogrouped = links.groupBy("block").cogroup(
                _group_by_block(messages, blocks)
            )
            messages = cogrouped.applyInArrow(
                partial(_propagate_messages, item_count=item_count), message_schema
            )
            if step % _STEPS_PER_PLAN == 0 and step < steps:
                messages = materialize(messages)
        cogrouped = links.groupBy("block").cogroup(_group_by_block(messages, blocks))
        return materialize(
            cogrouped.applyInArrow(
                partial(_aggregate_messages, item_count=item_count),
                from_arrow_schema(_RESULT_SCHEMA),
            )
        )


def _group_by_block(df: DataFrame, blocks: int) -> GroupedData:
    return df.repartitionById(blocks, "block").groupBy("block")


def _build_links(
    items: DataFrame, moves: DataFrame, blocks: int, follow: float
) -> DataFrame:
    """Build the routing table, with one row per block and peer, partitioned by block.

    For each transition to the peer, a row stores the probability, source index in the block and slot in the message.
    ``receivers`` holds the local indices of the destination items for messages from that peer.
    """

    def assign_block(item_col: str, output_col: str) -> Column:
        return F.pmod(F.hash(F.col(item_col).cast("long")), F.lit(blocks)).alias(
            output_col
        )

    outgoing = moves.select(
        assign_block("item_id", "block"),
        assign_block("next_item_id", "peer"),
        *moves.columns,
    )
    incoming = moves.select(
        assign_block("item_id", "peer"), F.col("next_item_id").alias("item_id")
    ).distinct()
    members = incoming.union(items.select(F.lit(_SELF_PEER), "item_id")).select(
        assign_block("item_id", "block"), "*"
    )
    cogrouped = _group_by_block(outgoing, blocks).cogroup(
        _group_by_block(materialize(members), blocks)
    )
    links = cogrouped.applyInArrow(
        partial(_build_block_links, blocks=blocks, follow=follow),
        from_arrow_schema(_LINK_SCHEMA),
    )
    return links.repartitionById(blocks, "block").sortWithinPartitions("block")


def _build_block_links(
    moves: pa.Table, members: pa.Table, *, blocks: int, follow: float
) -> pa.Table:
    block = members["block"][0].as_py()
    senders, member_ids = (members[name].to_numpy() for name in ("peer", "item_id"))
    peers, next_ids, transition_probs = (
        moves[name].to_numpy() for name in ("peer", "next_item_id", "chance")
    )
    item_ids = np.sort(member_ids[senders == _SELF_PEER]).astype(np.int64)
    sources = np.searchsorted(item_ids, moves["item_id"].to_numpy()).astype(np.int32)
    teleport_probs = np.ones(len(item_ids))
    teleport_probs[sources] = 1.0 - follow
    links = [
        {
            "block": block,
            "peer": _SELF_PEER,
            "item_ids": item_ids,
            "chances": teleport_probs,
            "receivers": [],
        }
    ]
    for peer in range(blocks):
        transition_indices = np.flatnonzero(peers == peer)
        transition_indices = transition_indices[
            np.lexsort((sources[transition_indices], next_ids[transition_indices]))
        ]
        links.append(
            {
                "block": block,
                "peer": peer,
                "chances": transition_probs[transition_indices],
                "sources": sources[transition_indices],
                "slots": np.unique(next_ids[transition_indices], return_inverse=True)[
                    1
                ].astype(np.int32),
                "receivers": np.searchsorted(
                    item_ids, np.sort(member_ids[senders == peer])
                ).astype(np.int32),
            }
        )
    return pa.Table.from_pylist(links, _LINK_SCHEMA)


def _aggregate_messages(
    links: pa.Table, messages: pa.Table, *, item_count: int
) -> pa.Table:
    """Sum the incoming probability mass for each item in a block."""
    if not links.num_rows:
        return _RESULT_SCHEMA.empty_table()
    item_ids = _arrays_by_peer(links, "item_ids")[_SELF_PEER]
    receivers = _arrays_by_peer(links, "receivers")
    mass = np.full(
        len(item_ids), math.fsum(messages["jumped"].to_pylist()) / item_count
    )
    for peer, incoming_mass in sorted(_arrays_by_peer(messages, "masses").items()):
        mass[receivers[peer]] += incoming_mass
    return pa.table([item_ids, mass], schema=_RESULT_SCHEMA)


def _propagate_messages(
    links: pa.Table, messages: pa.Table, *, item_count: int
) -> pa.Table:
    """Compute a block's outgoing messages for the next step."""
    if not links.num_rows:
        return _MESSAGE_SCHEMA.empty_table()
    mass = _aggregate_messages(links, messages, item_count=item_count)[
        "probability"
    ].to_numpy()
    probs, sources, slots = (
        _arrays_by_peer(links, name) for name in ("chances", "sources", "slots")
    )
    sender_fields = {
        "peer": links["block"][0].as_py(),
        "jumped": (mass * probs[_SELF_PEER]).sum(),
    }
    outgoing_mass = {
        peer: np.bincount(slots[peer], mass[sources[peer]] * probs[peer]).astype(float)
        for peer in slots
    }
    return pa.Table.from_pylist(
        [
            {"block": peer, "masses": outgoing_mass[peer], **sender_fields}
            for peer in outgoing_mass
        ],
        _MESSAGE_SCHEMA,
    )


def _arrays_by_peer(table: pa.Table, column: str) -> dict[int, np.ndarray]:
    return {
        peer: cell.values.to_numpy()
        for peer, cell in zip(table["peer"].to_pylist(), table[column])
        if cell.is_valid
    }
