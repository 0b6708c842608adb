"""Run a batch or streaming job, or show one of its output tables."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs import (
    behavior_report,
    event_log,
    factor_recommendations,
    integer_batch,
    item_inquiry,
    itemsets,
    loading,
    model_search,
    page_models,
    page_prediction,
    purchase_forecast,
    purchase_model,
    revisit_batches,
    session_profiles,
    session_table,
    similarity_table,
    user_counts,
    user_history,
    user_segments,
)
from shoptrail.ml.families import MODEL_FAMILIES
from shoptrail.ml.search import ForestGrid, Grid, LogisticGrid, TreeGrid
from shoptrail.sources.store import Store
from shoptrail.streaming import (
    baskets,
    cooccurrence,
    ingest,
    page_scoring,
    revisits,
    sessions,
)
from shoptrail.streaming.runner import FileStreamSource, await_all
from shoptrail.streaming.user_counts import start_user_counts
from shoptrail.workspace import create_local_df

# Optional job arguments, keyed by parameter name. Omitted options fall back to the job's default.
_OPTIONS = {
    "batch_items": {"type": int, "help": "items per batch"},
    "batches_per_commit": {"type": int, "help": "batches that a stop can lose"},
    "family": {"choices": list(MODEL_FAMILIES), "help": "kind of classifier"},
    "first_batch": {"type": int, "help": "first batch to score, from 0"},
    "gap_s": {"type": int, "help": "longest pause within a session, in seconds"},
    "horizon_s": {
        "type": int,
        "help": "how long after a purchase an event is a follow-up, in seconds",
    },
    "k": {"type": int, "help": "neighbors per item, or recommendations per user"},
    "labeled": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether the lines end with a label",
    },
    "last_batch": {"type": int, "help": "last batch to score"},
    "max_actions": {
        "type": int,
        "help": "store a longer session as several records of this many actions",
    },
    "max_delay_s": {
        "type": int,
        "help": "how long after it happened an event is accepted, in seconds",
    },
    "max_rejects": {"type": int, "help": "fail with more malformed lines than this"},
    "max_train_rows": {
        "type": int,
        "help": "fit on a sample of at most this many train examples",
    },
    "min_support": {
        "type": float,
        "help": "least share of baskets that hold an itemset",
    },
    "rows": {"type": int, "help": "rows to print"},
    "seed": {"type": int, "help": "seed of the splits and models"},
    "segments": {"type": int, "help": "number of segments"},
    "window_s": {"type": int, "help": "length of a basket's window, in seconds"},
    "zone": {"help": "time zone of weekdays and hours"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by ``spark-submit``, or in a local session."""
    arguments = vars(build_parser().parse_args(argv))
    handler, command, ui_enabled = (
        arguments.pop(name) for name in ("run", "command", "ui")
    )
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"shoptrail {command}")
        .config("spark.ui.enabled", ui_enabled)
        .getOrCreate()
    )
    handler(spark, **arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    registry = _CommandRegistry(parser)

    registry.on_files("load-behavior", loading.load_behavior, "max_rejects")
    registry.on_files("load-behavior-strictly", loading.load_behavior_strictly)
    registry.on_files("audit-behavior", loading.audit_behavior)
    registry.on_files("load-pages", loading.load_pages, "labeled", "max_rejects")
    registry.on_files("audit-pages", loading.audit_pages, "labeled")

    registry.on_files(
        "session-profiles",
        session_profiles.write_profiles,
        "gap_s",
        "zone",
        "max_actions",
    )
    registry.on_files("behavior-report", behavior_report.write_report, "horizon_s")
    registry.on_files(
        "frequent-itemsets", itemsets.mine_itemsets, "window_s", "min_support"
    )
    registry.on_files("item-similarity", similarity_table.write_similarity)
    registry.on_table("item-neighbors", similarity_table.write_neighbors, "k")
    batch_options = ("first_batch", "last_batch", "batch_items", "batches_per_commit")
    registry.on_table(
        "revisit-batches", revisit_batches.score_batches, *batch_options, "horizon_s"
    )
    registry.on_table("purchase-model", purchase_model.score_sessions, "gap_s", "seed")
    registry.on_table("user-segments", user_segments.segment_users, "segments", "seed")
    registry.on_table(
        "user-histories", user_history.write_histories, "gap_s", and_files=True
    )
    registry.on_table(
        "factor-recommendations",
        factor_recommendations.recommend_by_factors,
        "k",
        "seed",
        and_files=True,
    )
    forecast_parser = registry.on_table(
        "purchase-forecast", purchase_forecast.forecast_purchases
    )
    for cutoff in ("train_cutoff_s", "forecast_cutoff_s"):
        forecast_parser.add_argument(cutoff, type=int, help="in Unix seconds")
    inquiry_parser = registry.command(
        "item-inquiry",
        _run_item_inquiry,
        ["input_path", "output"],
        ["horizon_s"],
        item_inquiry.inquire.__doc__,
    )
    items_group = inquiry_parser.add_mutually_exclusive_group(required=True)
    items_group.add_argument(
        "--items", nargs="+", type=int, help="one item id, or several"
    )
    items_group.add_argument(
        "--item-table", help="a Parquet table with an item_id column"
    )
    registry.on_table("integer-batch", integer_batch.run_integer_batch, "seed")

    registry.on_table("create-log", event_log.create_log)
    registry.on_files("append-to-log", event_log.append_to_log)
    registry.on_table("create-user-counts", user_counts.create_user_counts)
    registry.on_files("merge-user-counts", user_counts.merge_user_counts)
    registry.on_table("create-sessions", session_table.create_sessions, "gap_s")
    registry.on_files("merge-sessions", session_table.merge_sessions)
    registry.on_table("create-similarity", similarity_table.create_similarity)
    registry.on_files("refresh-similarity", similarity_table.refresh_similarity)

    registry.search("search-trees", TreeGrid)
    registry.search("search-forests", ForestGrid)
    registry.search("search-logistic", LogisticGrid)
    registry.on_table("split-pages", page_models.write_splits, "seed")
    registry.on_table("fit-page-model", page_models.fit_page_model, "family", "seed")
    registry.on_table("compare-page-models", page_models.compare_page_models, "seed")
    registry.command(
        "train", page_prediction.train_on_files, ["training_path", "output"], ["family"]
    )
    registry.command(
        "classify",
        page_prediction.classify_files,
        ["input_path", "model_folder", "output"],
    )
    registry.command(
        "predict-pages",
        page_prediction.train_and_classify,
        ["training_path", "input_path", "output"],
    )

    registry.stream("stream-ingest", ingest.start_ingest)
    registry.stream("stream-sessions", sessions.start_sessions, "gap_s", "max_delay_s")
    registry.stream("stream-baskets", baskets.start_baskets, "max_delay_s")
    registry.stream(
        "stream-revisits", revisits.start_revisits, "horizon_s", "max_delay_s"
    )
    registry.stream("stream-user-counts", start_user_counts)
    registry.stream("stream-cooccurrence", cooccurrence.start_cooccurrence)
    registry.stream(
        "stream-page-scoring",
        page_scoring.start_page_scoring,
        paths=["model_folder", "output"],
    )

    registry.command("show", _show_table, ["output", "table"], ["rows"])
    registry.command("show-profile", _show_profile, ["output"], ["rows"]).add_argument(
        "user_id", type=int
    )
    registry.command("show-history", _show_history, ["output"]).add_argument(
        "user_id", type=int
    )
    registry.command("show-open-sessions", _show_open_sessions, ["output"], ["rows"])
    return parser


class _CommandRegistry:
    """Registers subcommands whose argument names match their handler's parameter names."""

    def __init__(self, parser: argparse.ArgumentParser):
        self._commands = parser.add_subparsers(
            dest="command", required=True, metavar="command"
        )

    def command(
        self,
        name: str,
        handler: Callable,
        paths: Sequence[str],
        options: Sequence[str] = (),
        description: str | None = None,
    ) -> argparse.ArgumentParser:
        description = (description or handler.__doc__).replace("``", "")
        parser = self._commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        for path in paths:
            parser.add_argument(path)
        for option in options:
            parser.add_argument(_format_flag(option), **_OPTIONS[option])
        parser.set_defaults(run=handler)
        return parser

    def on_files(self, name: str, job: Callable[..., Store], *options: str) -> None:
        self.command(name, job, ["input_path", "output"], options)

    def on_table(
        self,
        name: str,
        job: Callable[..., Store],
        *options: str,
        and_files: bool = False,
    ) -> argparse.ArgumentParser:
        def run(spark: SparkSession, parquet_table: str, **arguments) -> None:
            job(spark.read.parquet(parquet_table), **arguments)

        inputs = ["parquet_table", "input_path"] if and_files else ["parquet_table"]
        return self.command(name, run, [*inputs, "output"], options, job.__doc__)

    def search(self, name: str, grid_type: type[Grid]) -> None:
        param_names = {field.name for field in fields(grid_type)}

        def run(spark: SparkSession, **arguments) -> None:
            grid = grid_type(
                **{
                    param: arguments.pop(param)
                    for param in param_names.intersection(arguments)
                }
            )
            model_search.search_models(spark, grid=grid, **arguments)

        description = (
            f"Search judged page files for the best model. {grid_type.__doc__}"
        )
        parser = self.command(
            name, run, ["input_path", "output"], ["seed", "max_train_rows"], description
        )
        for field in fields(grid_type):
            parser.add_argument(
                _format_flag(field.name),
                nargs="+",
                type=_parse_grid_value,
                help=f"default: {field.default}",
            )

    def stream(
        self,
        name: str,
        start_queries: Callable[..., list[StreamingQuery]],
        *options: str,
        paths: Sequence[str] = ("output",),
    ) -> None:
        def run(
            spark: SparkSession,
            inbox: str,
            every: str | None,
            max_files: int | None,
            **arguments,
        ) -> None:
            await_all(
                start_queries(
                    spark, FileStreamSource(inbox, every, max_files), **arguments
                )
            )

        parser = self.command(
            name, run, ["inbox", *paths], options, start_queries.__doc__
        )
        parser.add_argument(
            "--every",
            default=None,
            help='keep running at an interval, such as "5 minutes"',
        )
        parser.add_argument(
            "--max-files", default=None, type=int, help="most files per micro-batch"
        )


def _run_item_inquiry(
    spark: SparkSession,
    items: Sequence[int] = (),
    item_table: str | None = None,
    **arguments,
) -> None:
    items_df = (
        spark.read.parquet(item_table)
        if item_table
        else create_local_df(spark, zip(items), "item_id long")
    )
    _show(
        item_inquiry.inquire(items_df, **arguments)
        .read(item_inquiry.ANSWERS)
        .orderBy("item_id"),
        rows=20,
    )


def _show_table(spark: SparkSession, output: str, table: str, rows: int = 20) -> None:
    """Print the schema and first rows of a table in an output directory."""
    _show(Store(spark, output).read(table), rows)


def _show_profile(
    spark: SparkSession, output: str, user_id: int, rows: int = 20
) -> None:
    """Print the first sessions in a user's stored profile."""
    profile = session_profiles.fetch_profile(spark, output, user_id)
    _show(
        profile.orderBy(
            [name for name in ("session_no", "part_no") if name in profile.columns]
        ),
        rows,
    )


def _show_history(spark: SparkSession, output: str, user_id: int) -> None:
    """Print a user's full event history in order, one JSON line per event."""
    for event in user_history.fetch_history(spark, output, user_id).toLocalIterator():
        print(json.dumps(event.asDict(), ensure_ascii=False))


def _show_open_sessions(spark: SparkSession, output: str, rows: int = 20) -> None:
    """Preview the open sessions that a stream has not emitted yet."""
    _show(sessions.read_open_sessions(Store(spark, output)), rows)


def _show(table: DataFrame, rows: int) -> None:
    table.printSchema()
    table.show(rows, truncate=80)


def _format_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _parse_grid_value(text: str) -> int | float | str:
    if text.isalpha():
        return text
    return int(text) if text.isdigit() else float(text)
