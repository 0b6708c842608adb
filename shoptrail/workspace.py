"""Intermediate results, written to shared storage so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import files

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_apps_with_library: set[str] = set()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, valid until the application or enclosing ``scratch_block`` ends."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{uuid.uuid4().hex[:12]}-{name}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch tables created in this context on exit. Required for long-running applications."""
    with files.new_block_folder(spark, _get_application_folder(spark)) as block_dir:
        token = _block_folder.set(block_dir)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and return a DataFrame that reads it back.

    This truncates the lineage, enables column pruning downstream, and gives the
    optimizer accurate size statistics.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    path = scratch_path(spark, "rows")
    with scratch_block(spark):
        return _write_and_reload(compute(), path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
    if sc.applicationId in _apps_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{_get_application_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _apps_with_library.add(sc.applicationId)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within this context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such that the optimizer knows it is small."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_folders:
        _application_folders[key] = files.create_app_temp_folder(spark, shared_dir)
    return _application_folders[key]
