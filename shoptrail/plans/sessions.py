"""User timelines, sessionization and session-based analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import join_ids
from shoptrail.jobs import purchase_model, session_table, user_history, user_segments
from shoptrail.jobs.session_profiles import write_profiles
from shoptrail.operators import estimates, markov, sessions, timeline
from shoptrail.plans.shared_sql import COMBINED_CTE, DELIVERED_CTE, sessions_cte
from shoptrail.sources.tables import behavior_log, table_path
from shoptrail.workspace import scratch_path


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events in time order, with the seconds since their previous event."""
    return timeline.user_timeline(behavior_log(spark, data_dir))


USER_TIMELINE_SQL = """
    SELECT user_id, row_number() OVER steps AS step_no, item_id, category_id, behavior, epoch_s,
        epoch_s - lag(epoch_s) OVER steps AS gap_s
    FROM behavior_log
    WINDOW steps AS (
        PARTITION BY user_id ORDER BY epoch_s, item_id, behavior NULLS FIRST, category_id NULLS FIRST)"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to sessions, starting a new session after more than 20 minutes of inactivity."""
    return sessions.sessionize(behavior_log(spark, data_dir)).drop("session_end_s")


SESSIONIZE_EVENTS_SQL = f"""
    WITH {sessions_cte("behavior_log")}
    SELECT user_id, item_id, category_id, behavior, epoch_s, session_no, start_s AS session_start_s
    FROM sessionized JOIN sessions USING (user_id, session_no)"""


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time features, event and behavior counts, and outcome flags for sessions with positive duration."""
    return sessions.session_features(behavior_log(spark, data_dir))


SESSION_FEATURES_SQL = f"""
    WITH {sessions_cte("behavior_log")}
    SELECT user_id, session_no, session_no = max(session_no) OVER (PARTITION BY user_id) AS is_last,
        start_s, end_s, duration_s, day_of_week, hour_of_day, steps,
        pv_count, buy_count, cart_count, fav_count, has_buy, has_cart, has_fav
    FROM sessions
    QUALIFY duration_s > 0"""


def finished_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session features in UTC+8, excluding each user's last session because it may still be open."""
    return sessions.session_features(
        behavior_log(spark, data_dir), keep_last=False, zone="+08:00"
    ).drop("is_last")


FINISHED_SESSION_FEATURES_SQL = f"""
    SELECT * EXCLUDE (is_last, on_the_clock)
        REPLACE ((isodow(on_the_clock) - 1)::INT AS day_of_week, hour(on_the_clock)::INT AS hour_of_day)
    FROM (
        SELECT *, make_timestamp(start_s * 1000000) + INTERVAL 8 HOUR AS on_the_clock
        FROM ({SESSION_FEATURES_SQL}))
    WHERE NOT is_last"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and sizes across inactivity timeouts from 5 to 60 minutes."""
    timeouts_s = [60 * minutes for minutes in (5, 10, 20, 30, 60)]
    return timeline.session_stats_by_gap(behavior_log(spark, data_dir), timeouts_s)


SESSION_GAP_SENSITIVITY_SQL = " UNION ALL ".join(f"""
    (WITH {sessions_cte("behavior_log", timeout_s)}
    SELECT {timeout_s} AS gap_limit_s, count(*) AS session_count, avg(steps) AS mean_steps,
        avg(duration_s) AS mean_duration_s
    FROM sessions)""" for timeout_s in (300, 600, 1200, 1800, 3600))


def session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the ordered events of each session with positive duration to a string."""
    profiles = sessions.session_profiles(behavior_log(spark, data_dir))
    actions = sessions.actions_as_text(F.col("actions")).alias("actions")
    return profiles.select("user_id", "session_no", "steps", actions)


SESSION_ACTIONS_SQL = f"""
    WITH {sessions_cte("behavior_log")}
    SELECT user_id, session_no, count(*) AS steps,
        string_agg(concat(epoch_s, ',', item_id, ',', behavior, ',', category_id), '|'
            ORDER BY epoch_s, item_id, behavior NULLS FIRST, category_id NULLS FIRST) AS actions
    FROM sessionized
    GROUP BY user_id, session_no
    HAVING max(epoch_s) > min(epoch_s)"""


def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session features into one row per user."""
    return sessions.summarize_users(session_features(spark, data_dir))


USER_SESSION_SUMMARY_SQL = f"""
    WITH {sessions_cte("behavior_log")}
    SELECT user_id, count(*) AS session_count, count(*) FILTER (has_buy = 1) AS buying_sessions,
        sum(duration_s)::BIGINT AS total_duration_s, max(duration_s) AS max_duration_s,
        avg(steps) AS mean_steps, first(hour_of_day ORDER BY in_hour DESC, hour_of_day) AS usual_hour
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id, hour_of_day) AS in_hour
        FROM sessions WHERE duration_s > 0)
    GROUP BY user_id"""


def weekly_session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and conversion rates for every weekday and hour."""
    return sessions.weekly_grid(session_features(spark, data_dir))


WEEKLY_SESSION_GRID_SQL = f"""
    WITH {sessions_cte("behavior_log")}
    SELECT day_of_week, hour_of_day, count(user_id) AS session_count,
        count(*) FILTER (has_cart = 1) AS cart_sessions, count(*) FILTER (has_fav = 1) AS fav_sessions,
        count(*) FILTER (has_buy = 1) AS buy_sessions, avg(has_buy) AS buy_rate
    FROM (SELECT (range // 24)::INT AS day_of_week, (range % 24)::INT AS hour_of_day FROM range(168))
    LEFT JOIN (SELECT * FROM sessions WHERE duration_s > 0) USING (day_of_week, hour_of_day)
    GROUP BY day_of_week, hour_of_day"""


def session_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON session profiles from the behavior files and return them with each session's item sequence."""
    store = write_profiles(
        spark, table_path(data_dir, "behavior_lines"), scratch_path(spark, "profiles")
    )
    profiles = store.read("profiles").withColumn(
        "item_path", join_ids(F.col("actions.item_id"))
    )
    return profiles.drop("session_no", "end_s", "actions", "user_bucket")


SESSION_PROFILES_JOB_SQL = f"""
    WITH {DELIVERED_CTE}, {sessions_cte("delivered")}
    SELECT user_id, start_s, duration_s, day_of_week, hour_of_day, steps,
        pv_count, buy_count, cart_count, fav_count, has_buy, has_cart, has_fav,
        string_agg(item_id, ' ' ORDER BY epoch_s, item_id) AS item_path
    FROM sessions JOIN sessionized USING (user_id, session_no)
    WHERE duration_s > 0
    GROUP BY ALL"""


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table from the event log, merge in the behavior files and return the result."""
    output_path = scratch_path(spark, "sessions")
    session_table.create_sessions(behavior_log(spark, data_dir), output_path)
    store = session_table.merge_sessions(
        spark, table_path(data_dir, "behavior_lines"), output_path
    )
    return store.read(session_table.SESSIONS)


SESSION_TABLE_MERGE_SQL = f"""
    WITH {COMBINED_CTE},
    marked AS (
        SELECT *, NOT is_new AND coalesce(epoch_s - lag(epoch_s) OVER alone > 1200, true) AS opened_stored
        FROM combined
        WINDOW alone AS (PARTITION BY user_id, is_new ORDER BY epoch_s)),
    {sessions_cte("marked")}
    SELECT user_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS steps,
        count(*) FILTER (behavior = 'buy') AS buy_count, count(*) FILTER (is_new) AS new_events,
        count(*) FILTER (opened_stored) AS stored_sessions
    FROM sessionized
    GROUP BY user_id, session_no"""


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event gaps, session durations and session lengths."""
    return estimates.estimate_session_quantiles(behavior_log(spark, data_dir))


def session_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model and predict the probability that each session contains a purchase."""
    return purchase_model.score_sessions(
        behavior_log(spark, data_dir), scratch_path(spark, "model")
    ).read("scores")


def item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-step Markov transition matrix for items within a session."""
    return timeline.transition_matrix(behavior_log(spark, data_dir))


ITEM_TRANSITIONS_SQL = """
    SELECT item_id, next_item_id, count(*) AS transition_count,
        count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS probability
    FROM (
        SELECT item_id, lead(item_id) OVER steps AS next_item_id, lead(epoch_s) OVER steps - epoch_s AS gap_s
        FROM behavior_log
        WINDOW steps AS (PARTITION BY user_id ORDER BY epoch_s, item_id))
    WHERE gap_s <= 1200
    GROUP BY item_id, next_item_id"""


def behavior_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-step Markov transition matrix for behaviors within a session."""
    return timeline.transition_matrix(behavior_log(spark, data_dir), "behavior")


BEHAVIOR_TRANSITIONS_SQL = """
    SELECT behavior, next_behavior, count(*) AS transition_count,
        count(*) / sum(count(*)) OVER (PARTITION BY behavior) AS probability
    FROM (
        SELECT behavior, lead(behavior) OVER steps AS next_behavior, lead(epoch_s) OVER steps - epoch_s AS gap_s
        FROM behavior_log
        WHERE behavior IS NOT NULL
        WINDOW steps AS (PARTITION BY user_id ORDER BY epoch_s, item_id, behavior))
    WHERE gap_s <= 1200
    GROUP BY behavior, next_behavior"""


def item_markov_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank probability after 20 iterations over the transition matrix."""
    events = behavior_log(spark, data_dir)
    return markov.random_walk_probabilities(events, timeline.transition_matrix(events))


ITEM_MARKOV_RANK_SQL = f"""
    WITH RECURSIVE transitions AS MATERIALIZED ({ITEM_TRANSITIONS_SQL}),
    walk AS (
        SELECT 0 AS step, item_id, 1 / count(*) OVER () AS mass FROM behavior_log GROUP BY item_id
        UNION ALL
        SELECT step + 1, item_id, followed + (1 - sum(followed) OVER ()) / count(*) OVER ()
        FROM (
            SELECT step, item_id, 0.85 * coalesce(arriving, 0) AS followed
            FROM walk LEFT JOIN (
                SELECT next_item_id AS item_id, sum(mass * probability) AS arriving
                FROM walk JOIN transitions USING (item_id)
                GROUP BY next_item_id) USING (item_id))
        WHERE step < 20)
    SELECT item_id, mass AS probability FROM walk WHERE step = 20"""


def user_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments and return their session totals, segment and distance to its centroid."""
    store = user_segments.segment_users(
        behavior_log(spark, data_dir), scratch_path(spark, "segments")
    )
    return store.read(user_segments.USERS)


def user_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return user timelines built from the union of the event log and the behavior files."""
    input_path = table_path(data_dir, "behavior_lines")
    output_path = scratch_path(spark, "histories")
    store = user_history.write_histories(
        behavior_log(spark, data_dir), input_path, output_path
    )
    return store.read(user_history.TIMELINES).drop("user_bucket")


USER_HISTORY_JOB_SQL = f"""
    WITH {DELIVERED_CTE},
    history AS (
        SELECT * FROM behavior_log
        UNION ALL BY NAME
        SELECT user_id, item_id, category_id, behavior, epoch_s, file_name, line_no FROM delivered),
    {sessions_cte("history")}
    SELECT user_id, row_number() OVER in_order AS step_no, item_id, category_id, behavior, epoch_s, file_name, line_no,
        session_no, duration_s = 0 AS is_lone
    FROM sessionized JOIN sessions USING (user_id, session_no)
    WINDOW in_order AS (
        PARTITION BY user_id
        ORDER BY epoch_s, item_id, behavior NULLS FIRST, category_id NULLS FIRST, file_name NULLS FIRST, line_no)"""
