"""Loading raw behavior and page files, and quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import event_log, loading
from shoptrail.jobs.intake import QUARANTINE
from shoptrail.plans.shared_sql import (
    COMBINED_CTE,
    DAY_NO_EXPR,
    DELIVERED_CTE,
    parsed_pages_cte,
)
from shoptrail.schemas import EVENT_SCHEMA, MEASURES
from shoptrail.sources import behavior_csv
from shoptrail.sources.lines import read_lines
from shoptrail.sources.tables import behavior_log, table_path
from shoptrail.workspace import scratch_path


def behavior_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three lines of each behavior file to check its format before loading."""
    return behavior_csv.preview(
        read_lines(spark, table_path(data_dir, "behavior_lines"))
    )


BEHAVIOR_FILE_PREVIEW_SQL = f"""
    WITH {DELIVERED_CTE}
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS position,
        line, field_count, fields[1] AS first_field, fields[-1] AS last_field
    FROM parsed
    QUALIFY position <= 3"""


def behavior_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the behavior files and return the typed events."""
    store = loading.load_behavior(
        spark, table_path(data_dir, "behavior_lines"), scratch_path(spark, "load")
    )
    return store.read("events").select("file_name", *EVENT_SCHEMA.names)


BEHAVIOR_CSV_LOAD_SQL = f"""
    WITH {DELIVERED_CTE}
    SELECT file_name, user_id, item_id, category_id, behavior, epoch_s FROM delivered"""


def behavior_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined behavior lines with their file name, line number and rejection reason."""
    store = loading.audit_behavior(
        spark, table_path(data_dir, "behavior_lines"), scratch_path(spark, "audit")
    )
    return store.read(QUARANTINE)


BEHAVIOR_CSV_REJECTS_SQL = f"""
    WITH {DELIVERED_CTE}
    SELECT file_name, line_no, line, field_count, reason FROM parsed WHERE reason IS NOT NULL"""


def behavior_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the behavior files, rejecting any file with a malformed line, and return the manifest."""
    input_path = table_path(data_dir, "behavior_lines")
    return loading.load_behavior_strictly(
        spark, input_path, scratch_path(spark, "load")
    ).read("manifest")


BEHAVIOR_STRICT_LOAD_SQL = f"""
    WITH {DELIVERED_CTE}
    SELECT file_name, count(*) AS line_count, count(reason) AS bad_lines,
        min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
        if(bad_lines = 0, 'loaded', 'refused') AS status,
        if(bad_lines = 0, line_count, 0) AS loaded_rows
    FROM parsed
    GROUP BY file_name"""


def behavior_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the behavior files to the event log twice to exercise idempotency, then summarize by day."""
    output_path = scratch_path(spark, "log")
    input_path = table_path(data_dir, "behavior_lines")
    event_log.create_log(behavior_log(spark, data_dir), output_path)
    event_log.append_to_log(spark, input_path, output_path)
    store = event_log.append_to_log(spark, input_path, output_path)
    return event_log.summarize_by_day(store.read(event_log.EVENTS))


BEHAVIOR_LOG_APPEND_SQL = f"""
    WITH {COMBINED_CTE}
    SELECT {DAY_NO_EXPR} AS day_no, count(*) FILTER (NOT is_new) AS stored_events,
        count(*) FILTER (is_new) AS new_events, count(DISTINCT user_id) AS user_count
    FROM combined
    GROUP BY day_no"""


def page_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labeled page files and return the typed records."""
    store = loading.load_pages(
        spark, table_path(data_dir, "page_lines"), scratch_path(spark, "load")
    )
    return store.read("pages").drop("line_no")


PAGE_TSV_LOAD_SQL = f"""
    WITH {parsed_pages_cte("page_lines", 17)}
    SELECT file_name, fields[1] AS url, fields[3] AS snippet, fields[4] AS category,
        {", ".join(f"numbers[{position}] AS {name}" for position, name in enumerate(MEASURES, start=5))},
        numbers[17]::INT AS label
    FROM page_lines_parsed
    WHERE reason IS NULL"""


def page_tsv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines from the labeled and unlabeled page files, with the rejection reason."""

    def get_rejects(source: str, labeled: bool) -> DataFrame:
        store = loading.audit_pages(
            spark, table_path(data_dir, source), scratch_path(spark, "audit"), labeled
        )
        return (
            store.read(QUARANTINE)
            .select(F.lit(source).alias("source"), "*")
            .drop("line")
        )

    return get_rejects("page_lines", labeled=True).unionByName(
        get_rejects("new_page_lines", labeled=False)
    )


PAGE_TSV_REJECTS_SQL = f"""
    WITH {parsed_pages_cte("page_lines", 17)}, {parsed_pages_cte("new_page_lines", 16)}
    SELECT source, file_name, line_no, len(fields)::INT AS field_count, reason,
        (CASE reason WHEN 'bad_measure' THEN bad_measure WHEN 'bad_label' THEN 17 END)::INT AS bad_field
    FROM (
        SELECT 'page_lines' AS source, * FROM page_lines_parsed
        UNION ALL
        SELECT 'new_page_lines', * FROM new_page_lines_parsed)
    WHERE reason IS NOT NULL"""
