"""Checksums for reconciling formatted and packed data with its input."""

import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from shoptrail.workspace import ship_library

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, offset long, ids_crc32 long, sequence_id long"
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_messages": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each formatted conversation's turns and loss-span text.

    A turn is hashed as its role and text, each followed by a line feed. A conversation's parts are
    hashed incrementally in order, so the whole conversation never has to fit in memory.
    """
    ship_library(formatted.sparkSession)
    text = F.col("text")
    turns = template.read_turns(text)
    loss_text = template.read_masked(text, F.col("loss_spans"))
    serialized_turns = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    parts = formatted.withColumn("turns", turns).select(
        F.col("conv_id").cast("long"),
        "part_no",
        serialized_turns.alias("listing"),
        loss_text.alias("masked"),
        F.size("turns").alias("n_turns"),
        F.length(text).alias("formatted_chars"),
        "n_messages",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part_no"
    )
    return sorted_parts.mapInArrow(
        _digest_conversations, from_arrow_schema(_DIGEST_SCHEMA)
    )


def list_packed_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per packed piece, with the CRC-32 of its token ids as little-endian 32-bit integers."""
    ship_library(sequences.sparkSession)
    pieces = sequences.mapInArrow(_list_pieces, _PIECE_SCHEMA)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _digest_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, conv_parts)
        for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    loss_chars = 0
    totals = dict.fromkeys(("n_turns", "formatted_chars", "n_messages"), 0)
    for part in parts:
        turns_hash.update(part["listing"].encode())
        loss_hash.update(part["masked"].encode())
        loss_chars += len(part["masked"])
        totals = {name: total + part[name] for name, total in totals.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, "loss_chars": loss_chars, **totals, **digests}


def _list_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        token_ids = batch["input_ids"].flatten().to_numpy().astype("<i4", copy=False)
        lengths = pieces["length"].to_numpy()
        checksums = [
            zlib.crc32(token_ids[end - length : end])
            for length, end in zip(lengths, lengths.cumsum())
        ]
        with_checksums = pieces.append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
        yield with_checksums.append_column(
            "sequence_id",
            batch["sequence_id"].take(pc.list_parent_indices(batch["pieces"])),
        )
