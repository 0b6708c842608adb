"""Pack documents into training sequences using best-fit bin packing with a bounded number of open windows."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shoptrail import files
from shoptrail.llm import tokens
from shoptrail.llm.batches import limit_batch_size
from shoptrail.llm.columns import text_or_empty
from shoptrail.workspace import materialize, ship_library

_PIECE_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = StructType(
    [
        StructField("sequence_id", LongType()),
        StructField("input_ids", ArrayType(IntegerType())),
        StructField("pieces", ArrayType(_PIECE_SCHEMA)),
        StructField("merge_group", IntegerType()),
    ]
)
_PARTITIONS_PER_MERGE = 32
_WINDOWS_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class OpenWindows:
    """A pool of at most ``limit`` partially filled windows, sorted by ascending remaining capacity."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self.windows: list[Window] = []
        self._rooms: list[int] = []
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding

    def place_all(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack pieces in input order, yielding each window as it is closed."""
        for piece in pieces:
            while len(piece.ids) > self._capacity:
                head, piece = piece.cut(self._capacity)
                yield [head]
            if (
                len(self._rooms) == self._limit
                and self._rooms[-1] < len(piece.ids) < self._capacity
            ):
                remaining = self._rooms.pop(0)
                fullest_window = self.windows.pop(0)
                if remaining > self._max_padding:
                    head, piece = piece.cut(remaining)
                    fullest_window.append(head)
                yield fullest_window
            yield from self._fit(piece)

    def _fit(self, piece: Piece) -> Iterator[Window]:
        best_fit_index = bisect_left(self._rooms, len(piece.ids))
        remaining, window = self._capacity, []
        if best_fit_index < len(self._rooms):
            remaining = self._rooms.pop(best_fit_index)
            window = self.windows.pop(best_fit_index)
        # Copy the slice: a view of a long document's tail would keep the whole array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        remaining -= len(piece.ids)
        if remaining:
            insert_index = bisect_left(self._rooms, remaining)
            self._rooms.insert(insert_index, remaining)
            self.windows.insert(insert_index, window)
        else:
            yield window


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Attributes:
        end_id: EOS token ID appended to every document.
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of open windows per task.
        max_padding: Maximum unused capacity in a closed window. Larger gaps are filled by splitting a document.
    """

    end_id: int
    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, and max_padding not negative"
            )

    def merge(self, pieces: list[Piece]) -> Iterator[Window]:
        """Repack pieces from open windows using best-fit decreasing, then pack underfilled windows sequentially."""
        best_fit_packer = OpenWindows(self.capacity, len(pieces), self.max_padding)
        yield from best_fit_packer.place_all(
            sorted(pieces, key=lambda piece: -len(piece.ids))
        )
        sequential_packer = OpenWindows(self.capacity, 1, self.max_padding)
        for window in best_fit_packer.windows:
            within_padding_limit = (
                sum(len(piece.ids) for piece in window) + self.max_padding
                >= self.capacity
            )
            yield from (
                [window]
                if within_padding_limit
                else sequential_packer.place_all(window)
            )
        yield from sequential_packer.windows


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into unpadded ``(sequence_id, input_ids, pieces)`` rows.

    ``pieces`` records token lineage as ``(doc_id, start, length, doc_tokens, offset)``. Each task packs
    its own partition, and only the windows still open at the end are shuffled and merged. At most one
    sequence per 32 partitions needs more than ``max_padding`` padding tokens. Sequence IDs are unique
    but not consecutive.

    Null or empty text produces only the EOS token. Duplicate rows are packed separately, and null IDs
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_path)
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        sequence_ids = _generate_sequence_ids(2 * partition_id)
        packer = OpenWindows(config.capacity, config.open_windows, config.max_padding)
        yield from _to_record_batches(
            packer.place_all(
                _tokenize_documents(batches, tokenizer_broadcast.value, config.end_id)
            ),
            sequence_ids,
        )
        yield from _to_record_batches(
            iter(packer.windows), sequence_ids, partition_id // _PARTITIONS_PER_MERGE
        )

    def merge_open_windows(
        key: tuple[pa.Scalar, ...], open_windows: pa.Table
    ) -> pa.Table:
        merged_windows = config.merge(
            list(_unpack_pieces(open_windows.sort_by("sequence_id")))
        )
        return pa.Table.from_batches(
            _to_record_batches(
                merged_windows, _generate_sequence_ids(2 * key[0].as_py() + 1)
            )
        )

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    with limit_batch_size(spark):
        windows_df = materialize(texts_df.mapInArrow(pack_partition, _WINDOW_SCHEMA))
        is_open = F.col("merge_group").isNotNull()
    merged_df = materialize(
        windows_df.where(is_open)
        .groupBy("merge_group")
        .applyInArrow(merge_open_windows, _WINDOW_SCHEMA)
    )
    return windows_df.where(~is_open).unionByName(merged_df).drop("merge_group")


def pad_sequence(input_ids: Column, capacity: int, pad_id: int = 0) -> Column:
    """Right-pad a sequence to ``capacity``, unless its length is a power of two and thus already a valid shape."""
    length = F.size(input_ids)
    pad_length = F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)
    return F.concat(input_ids, F.array_repeat(F.lit(pad_id), pad_length))


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[Piece]:
    encode = tokens.encoder(tokenizer_json)
    eos = np.array([end_id], np.int32)
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"].cast(pa.string()))
        ):
            token_ids = np.concatenate([text_ids, eos])
            yield Piece(doc_id, 0, len(token_ids), token_ids)
    # Python workers are reused across tasks and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def _unpack_pieces(windows: pa.Table) -> Iterator[Piece]:
    for input_ids, pieces in zip(windows["input_ids"], windows["pieces"].to_pylist()):
        for piece in pieces:
            token_ids = input_ids.values.slice(
                piece["offset"], piece["length"]
            ).to_numpy()
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], token_ids)


def _generate_sequence_ids(prefix: int) -> Iterator[int]:
    return count(prefix << 32)


def _to_record_batches(
    windows: Iterator[Window],
    sequence_ids: Iterator[int],
    merge_group: int | None = None,
) -> Iterator[pa.RecordBatch]:
    def to_row(window: Window) -> tuple:
        offsets = accumulate(chain([0], (len(piece.ids) for piece in window)))
        pieces = [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ]
        return (
            next(sequence_ids),
            np.concatenate([piece.ids for piece in window]),
            pieces,
            merge_group,
        )

    schema = to_arrow_schema(_WINDOW_SCHEMA)
    while rows := list(map(to_row, islice(windows, _WINDOWS_PER_BATCH))):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), schema.types)), schema=schema
        )
