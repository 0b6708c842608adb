"""Headerless behavior files: ``user_id,item_id,category_id,behavior,epoch_s``.

A line is split at every comma; quotes mean nothing and further fields are ignored. Spark's CSV
reader is not used because it skips blank lines and reads an empty behavior as null, whereas every
line must end up, unchanged, either as an event or in the quarantine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoptrail.functions.text import parse_integer
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.lines import first_lines, assign_line_numbers, read_lines

SEPARATOR = ","

_INTEGER_FIELDS = [field.name for field in EVENT_SCHEMA if field.dataType == LongType()]


@dataclass(frozen=True)
class BehaviorFiles:
    """Parsed behavior files. ``lines`` has one row per line, with a ``reason`` if it is malformed."""

    lines: DataFrame

    @property
    def events(self) -> DataFrame:
        """Valid records with ``file_name``, ``delivered_at`` and the five event columns."""
        return self.lines.filter(F.col("reason").isNull()).select(
            "file_name", "delivered_at", *EVENT_SCHEMA.names
        )

    @property
    def numbered_events(self) -> DataFrame:
        """Valid records with the five event columns, ``file_name`` and ``line_no``."""
        return self.lines.filter(F.col("reason").isNull()).select(
            *EVENT_SCHEMA.names, "file_name", "line_no"
        )

    @property
    def rejects(self) -> DataFrame:
        """Malformed lines with their source location and rejection reason."""
        malformed = self.lines.filter(F.col("reason").isNotNull())
        return malformed.select("file_name", "line_no", "line", "field_count", "reason")

    @property
    def files(self) -> DataFrame:
        """One row per ``file_name`` with its ``line_count``."""
        return self.lines.groupBy("file_name").agg(F.count("*").alias("line_count"))


def read_behavior_files(spark: SparkSession, path: str) -> BehaviorFiles:
    """Read and parse behavior files from a folder or a line archive."""
    return parse_and_materialize(read_lines(spark, path))


def parse_and_materialize(lines: DataFrame) -> BehaviorFiles:
    """Parse and materialize lines so that reading events and rejects does not reparse them."""
    return materialize_parsed(parse_lines(lines))


def materialize_parsed(parsed: DataFrame) -> BehaviorFiles:
    """Materialize parsed lines, keeping the raw text only for rejected lines."""
    text_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    return BehaviorFiles(
        assign_line_numbers(parsed.withColumn("line", text_if_rejected))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the event columns, ``field_count``, and a ``reason`` for the first failed validation, if any."""
    fields = F.col("_fields")
    raw_values = {
        name: F.get(fields, position)
        for position, name in enumerate(EVENT_SCHEMA.names)
    }
    parsed_values = {
        name: parse_integer(raw) if name in _INTEGER_FIELDS else raw
        for name, raw in raw_values.items()
    }
    reason = F.when(F.col("field_count") < len(EVENT_SCHEMA), "too_few_fields")
    for name in _INTEGER_FIELDS:
        reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    # The explode blocks predicate pushdown, which would otherwise re-evaluate the split for each field.
    split_once = F.explode(F.array(F.split("line", SEPARATOR)))
    return (
        lines.withColumn("_fields", split_once)
        .withColumns({**parsed_values, "field_count": F.size(fields)})
        .withColumn("reason", reason)
        .drop("_fields")
    )


def preview(lines: DataFrame, num_lines: int = 3) -> DataFrame:
    """Return the first lines of each file with their field count and first and last fields."""
    fields = F.split("line", SEPARATOR)
    return first_lines(lines, num_lines).withColumns(
        {
            "field_count": F.size(fields),
            "first_field": F.element_at(fields, 1),
            "last_field": F.element_at(fields, -1),
        }
    )
