"""Streaming classification of pages from incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs.intake import QUARANTINE
from shoptrail.jobs.page_prediction import PREDICTIONS, predict
from shoptrail.sources.lines import add_split_order
from shoptrail.sources.page_tsv import check_lines
from shoptrail.sources.store import Commit, Store
from shoptrail.streaming.runner import FileStreamSource, start_idempotent_query


def start_page_scoring(
    spark: SparkSession, inbox: FileStreamSource, model_folder: str, output: str
) -> list[StreamingQuery]:
    """Start a stream that scores pages with the model saved in ``model_folder`` and appends to ``predictions``.

    Headers and malformed lines go to ``quarantine``. Each file must be complete when it arrives, because
    its first line is used to detect repeated headers.
    """
    model = Store(spark, model_folder).load_model()

    def score_batch(lines: DataFrame, commit: Commit) -> None:
        parsed = check_lines(add_split_order(lines), labeled=False)
        commit.append(PREDICTIONS, predict(model, parsed.pages))
        commit.append(QUARANTINE, parsed.rejects)

    return [
        start_idempotent_query(
            inbox.lines(spark), inbox, Store(spark, output), "page_scoring", score_batch
        )
    ]
