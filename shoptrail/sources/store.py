"""Job output store with atomic multi-table commits.

Spark makes a single write atomic, but a job has several (e.g. events, quarantine and the list of loaded
files) and may be interrupted between them. Each write therefore goes to a new commit folder (a "piece"),
and an empty marker file publishes all folders of a commit atomically::

    <output>/<table>/commit=<id>.<replace|append|upsert|increment>/part-*
    <output>/<table>/commit=<id>.view
    <output>/_commits/<id>.<label>

A view stores no data. It references an upsert folder and exposes its rows as a table.

Nothing is overwritten or deleted: readers ignore the uncommitted folders of an interrupted run and
are isolated from running jobs. Concurrent writers to the same table are not supported.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import files
from shoptrail.functions.numbers import sum_columns

logger = logging.getLogger(__name__)

# Number of upserts or increments (both merged on read) between compaction checks. A table is compacted only
# if these deltas total at least the size of its base folder, which bounds write amplification.
CHANGES_PER_REVIEW = 16

_LAYOUT_FILE = "_layout.json"


class Store:
    """Reads the committed tables of an output folder and opens new commits on it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers_at_open_commit: dict[str, str] | None = None

    @contextmanager
    def commit(self, label: str = "run") -> Iterator["Commit"]:
        """Stage writes and publish them atomically if the block exits without an error."""
        self._markers_at_open_commit = markers = self._markers()
        commit = Commit(self, f"{len(markers) + 1:08d}-{uuid.uuid4().hex[:8]}")
        try:
            yield commit
        finally:
            self._markers_at_open_commit = None
        files.write_text(self.spark, f"{self.root}/_commits/{commit.id}.{label}", "")
        logger.info("committed %s in %s", ", ".join(commit.written), self.root)
        for table, kind in commit.written.items():
            if kind in ("upsert", "increment") and self._is_outgrown(table):
                self.compact(table)

    def has_commit(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return label in self._markers().values()

    def has_table(self, table: str) -> bool:
        """Return whether any completed commit wrote the table."""
        return bool(self._pieces(table))

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table, merging any upserts or increments."""
        commit_paths = self._required_pieces(table)
        if commit_paths[-1].endswith(".increment"):
            deltas, keys = (
                _scan(self.spark, commit_paths).drop("commit"),
                _layout(self.spark, commit_paths[-1])["keys"],
            )
            return deltas.groupBy(*keys).agg(
                *sum_columns(name for name in deltas.columns if name not in keys)
            )
        upsert_paths = [path for path in commit_paths if path.endswith(".upsert")]
        if not upsert_paths:
            return _scan(self.spark, commit_paths).drop("commit")
        keys = _layout(self.spark, upsert_paths[-1])["keys"]
        changes = _scan(self.spark, upsert_paths)
        columns = [
            name for name in changes.columns if name not in ("commit", "_deleted")
        ]
        if len(upsert_paths) > 1:
            value_columns = [
                name for name in (*columns, "_deleted") if name not in keys
            ]
            changes = changes.groupBy(*keys).agg(
                *(F.max_by(name, "commit").alias(name) for name in value_columns)
            )
        snapshot = changes.filter(~F.col("_deleted")).select(*columns)
        if base_paths := commit_paths[: -len(upsert_paths)]:
            snapshot = snapshot.unionByName(
                _scan(self.spark, base_paths)
                .join(changes, keys, "left_anti")
                .select(*columns)
            )
        return snapshot

    def load_model(self, name: str = "model") -> PipelineModel:
        """Load the latest model saved under ``name``."""
        return PipelineModel.load(self._required_pieces(name)[-1])

    def compact(self, table: str) -> None:
        """Rewrite a table into a single commit folder so that reads no longer scan its history."""
        layout = _layout(self.spark, self._required_pieces(table)[-1])
        with self.commit("compact") as commit:
            snapshot = self.read(table).hint("rebalance", *layout["partition_by"])
            commit.replace(table, snapshot, layout["partition_by"], layout["format"])

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders for a retention job. Call only when no job is running."""
        obsolete_paths, referenced_paths = [], set()
        for table in files.list_names(self.spark, self.root):
            if not table.startswith("_"):
                names = files.list_names(self.spark, f"{self.root}/{table}")
                commit_paths = {
                    f"{self.root}/{table}/{name}"
                    for name in names
                    if name.startswith("commit=")
                }
                active_paths = self._pieces(table)
                obsolete_paths += sorted(commit_paths.difference(active_paths))
                referenced_paths.update(
                    _resolve_data_folder(self.spark, path) for path in active_paths
                )
        return [path for path in obsolete_paths if path not in referenced_paths]

    def _is_outgrown(self, table: str) -> bool:
        base_path, *delta_paths = self._pieces(table)
        if not delta_paths or len(delta_paths) % CHANGES_PER_REVIEW:
            return False
        delta_bytes = sum(files.size_in_bytes(self.spark, path) for path in delta_paths)
        return delta_bytes >= files.size_in_bytes(self.spark, base_path)

    def _markers(self) -> dict[str, str]:
        if self._markers_at_open_commit is not None:
            return self._markers_at_open_commit
        return dict(
            name.split(".", 1)
            for name in files.list_names(self.spark, f"{self.root}/_commits")
        )

    def _pieces(self, table: str) -> list[str]:
        """List a table's committed folders starting at its latest replacement, oldest first."""
        markers, commit_paths = self._markers(), []
        for name in files.list_names(self.spark, f"{self.root}/{table}"):
            commit_id, _, kind = name.removeprefix("commit=").partition(".")
            if commit_id in markers:
                if kind in ("replace", "view"):
                    commit_paths.clear()
                commit_paths.append(f"{self.root}/{table}/{name}")
        return commit_paths

    def _required_pieces(self, table: str) -> list[str]:
        if commit_paths := self._pieces(table):
            return commit_paths
        raise FileNotFoundError(f"nothing was committed as {table!r} in {self.root}")


class Commit:
    """Stages the writes of a single commit. Each table can be written only once."""

    def __init__(self, store: Store, commit_id: str):
        self.store = store
        self.id = commit_id
        self.written: dict[str, str] = {}

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(table, "replace", rows, partition_by, file_format)

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to an unkeyed table."""
        self._write(table, "append", rows, partition_by)

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
        notes: Sequence[str] = (),
    ) -> None:
        """Insert or update rows by key, and remove the keys in ``deleted``. Only the changes are written.

        ``notes`` lists change metadata columns, which are available to a ``view`` but excluded from the table schema.
        """
        changes = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(table, "upsert", changes, keys=keys, notes=notes)

    def view(self, table: str, source_table: str, schema: StructType) -> None:
        """Replace ``table`` with a zero-copy view of the changes this commit wrote to ``source_table``.

        ``schema`` selects the columns and may include ``notes`` columns. Deleted keys appear as ``_deleted`` rows.
        """
        source = self._piece(source_table).removeprefix(f"{self.store.root}/")
        layout = {
            "schema": schema.jsonValue(),
            "format": "parquet",
            "partition_by": [],
            "keys": [],
            "source": source,
        }
        files.write_text(
            self.store.spark,
            f"{self._new_piece(table, 'view')}/{_LAYOUT_FILE}",
            json.dumps(layout),
        )

    def increment(self, table: str, deltas: DataFrame, keys: Sequence[str]) -> None:
        """Add ``deltas`` to a counter table without reading it. New keys start at 0."""
        self._write(table, "increment", deltas, keys=keys)

    def save_model(self, model: PipelineModel, name: str = "model") -> None:
        """Save a fitted pipeline, replacing any previous model with the same name."""
        model.save(self._new_piece(name, "replace"))

    def read_back(self, table: str) -> DataFrame:
        """Read back the files that this commit wrote to the table with ``replace`` or ``append``."""
        return _scan(self.store.spark, [self._piece(table)]).drop("commit")

    def _piece(self, table: str) -> str:
        return f"{self.store.root}/{table}/commit={self.id}.{self.written[table]}"

    def _new_piece(self, table: str, kind: str) -> str:
        if table in self.written:
            raise ValueError(f"{table!r} was already written in this commit")
        self.written[table] = kind
        return self._piece(table)

    def _write(
        self,
        table: str,
        kind: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        keys: Sequence[str] = (),
        notes: Sequence[str] = (),
    ) -> None:
        commit_path = self._new_piece(table, kind)
        rows.write.save(
            commit_path, format=file_format, partitionBy=list(partition_by) or None
        )
        layout = {
            "schema": rows.drop(*notes).schema.jsonValue(),
            "format": file_format,
            "partition_by": list(partition_by),
            "keys": list(keys),
        }
        files.write_text(
            self.store.spark, f"{commit_path}/{_LAYOUT_FILE}", json.dumps(layout)
        )


def _layout(spark: SparkSession, piece: str) -> dict:
    return json.loads(files.read_text(spark, f"{piece}/{_LAYOUT_FILE}"))


def _resolve_data_folder(spark: SparkSession, piece: str) -> str:
    """Return the source folder if ``piece`` is a view, otherwise ``piece`` itself."""
    if not piece.endswith(".view"):
        return piece
    root = piece.rsplit("/", 2)[0]
    return f"{root}/{_layout(spark, piece)['source']}"


def _scan(spark: SparkSession, pieces: Sequence[str]) -> DataFrame:
    """Read the given commit folders of a table, including the ``commit`` partition column."""
    layout = _layout(spark, pieces[-1])
    schema = StructType.fromJson(layout["schema"]).add("commit", "string")
    data_paths = [_resolve_data_folder(spark, path) for path in pieces]
    reader = spark.read.schema(schema).option(
        "basePath", data_paths[-1].rpartition("/")[0]
    )
    return reader.load(data_paths, format=layout["format"]).select(*schema.names)
