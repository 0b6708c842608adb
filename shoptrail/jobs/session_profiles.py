"""Build JSON session profiles for every user from raw behavior files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions import clock
from shoptrail.jobs.intake import ingest_events
from shoptrail.jobs.user_buckets import COUNTS, write_bucketed_by_user, read_user_rows
from shoptrail.operators.sessions import (
    SESSION_GAP_S,
    session_profile_parts,
    session_profiles,
)
from shoptrail.sources.store import Store

logger = logging.getLogger(__name__)


def write_profiles(
    spark: SparkSession,
    input_path: str,
    output: str,
    gap_s: int = SESSION_GAP_S,
    zone: str = clock.UTC,
    max_actions: int | None = None,
) -> Store:
    """Sessionize behavior files and write each session, with its features and actions, as a JSON line.

    Writes ``profiles``, ``counts`` (rows, users and items) and ``quarantine``. Profiles are hash-bucketed
    by user, with the bucket count scaled to the input size, so ``fetch_profile`` reads a single bucket
    without needing a file per user. Each session is one record, unless ``max_actions`` is set to split
    it into numbered parts.
    """
    store = Store(spark, output)
    with store.commit() as commit:
        events = ingest_events(commit, input_path)
        if max_actions is None:
            profiles = session_profiles(events, gap_s, zone)
        else:
            profiles = session_profile_parts(events, max_actions, gap_s, zone)
        write_bucketed_by_user(commit, "profiles", profiles, events, "json")
        counts = commit.read_back(COUNTS).first()
        logger.info(
            "%d events of %d users on %d items",
            counts.row_count,
            counts.user_count,
            counts.item_count,
        )
    return store


def fetch_profile(spark: SparkSession, output: str, user_id: int) -> DataFrame:
    """Return one user's sessions from the output of ``write_profiles``."""
    return read_user_rows(Store(spark, output), "profiles", user_id)
