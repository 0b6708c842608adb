"""Backfilling a stream from a stored table.

Streams that finalize windows need their input in delivery order, but a table's files are not ordered
that way. Processing the whole table as one micro-batch would be correct, but would hold all of its
state at once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.streaming.runner import FileStreamSource, await_all
from shoptrail.workspace import scratch_path


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_stream: Callable[[FileStreamSource], Sequence[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay all rows, unchanged, through a stream in batches of roughly equal size.

    Args:
        arrival_order: A non-null numeric column that orders the rows. Rows with equal values share a batch.
        start_stream: Starts the stream on a file source. It is called once per batch and resumes from its
            checkpoint.
    """
    inbox = FileStreamSource(scratch_path(df.sparkSession, "inbox.parquet"))
    quantiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(arrival_order, quantiles)).first()[0] or ())
    )[:-1]
    for lower_bound, upper_bound in zip([None, *boundaries], [*boundaries, None]):
        batch_df = df if lower_bound is None else df.filter(arrival_order > lower_bound)
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(arrival_order <= upper_bound)
        )
        batch_df.write.mode("append").parquet(inbox.path)
        await_all(start_stream(inbox))
