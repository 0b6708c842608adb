"""Common table expressions (CTEs) shared by the SQL queries."""

from shoptrail.schemas import MEASURES


def _parse_integer_expr(position: int) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN try_cast({field} AS BIGINT) END"


BEHAVIOR_COUNT_EXPRS = """
    count(*) FILTER (behavior = 'pv') AS pv_count,
    count(*) FILTER (behavior = 'buy') AS buy_count,
    count(*) FILTER (behavior = 'cart') AS cart_count,
    count(*) FILTER (behavior = 'fav') AS fav_count"""

DAY_NO_EXPR = "floor(epoch_s / 86400)::BIGINT"

# Defines `parsed` (all behavior lines with their fields and rejection reason) and `delivered` (valid lines only).
DELIVERED_CTE = f"""
    parsed AS (
        SELECT *,
            len(fields)::INT AS field_count,
            {_parse_integer_expr(1)} AS user_id,
            {_parse_integer_expr(2)} AS item_id,
            {_parse_integer_expr(3)} AS category_id,
            fields[4] AS behavior,
            {_parse_integer_expr(5)} AS epoch_s,
            CASE WHEN field_count < 5 THEN 'too_few_fields'
                WHEN user_id IS NULL THEN 'bad_user_id'
                WHEN item_id IS NULL THEN 'bad_item_id'
                WHEN category_id IS NULL THEN 'bad_category_id'
                WHEN epoch_s IS NULL THEN 'bad_epoch_s' END AS reason
        FROM (SELECT *, string_split(line, ',') AS fields FROM behavior_lines)),
    delivered AS (SELECT * FROM parsed WHERE reason IS NULL)"""

# Extends DELIVERED_CTE with `timely`: events delivered within three days of their event time.
ON_TIME_CTE = f"""{DELIVERED_CTE},
    timely AS (SELECT * FROM delivered WHERE epoch(delivered_at) - epoch_s BETWEEN 0 AND 259200)"""

# Extends DELIVERED_CTE with `combined`: the union of stored and newly delivered events.
COMBINED_CTE = f"""{DELIVERED_CTE},
    combined AS (
        SELECT user_id, item_id, behavior, epoch_s, false AS is_new FROM behavior_log
        UNION ALL
        SELECT user_id, item_id, behavior, epoch_s, true FROM delivered)"""


def sessions_cte(events_table: str, gap_s: int = 1200) -> str:
    """Build the `sessionized` (events with session numbers) and `sessions` (no duration filter) CTEs."""
    return f"""
    sessionized AS (
        SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY epoch_s)::BIGINT AS session_no
        FROM (
            SELECT *, coalesce(epoch_s - lag(epoch_s) OVER in_time > {gap_s}, true)::INT AS opens
            FROM {events_table}
            WINDOW in_time AS (PARTITION BY user_id ORDER BY epoch_s))),
    sessions AS (
        SELECT *,
            end_s - start_s AS duration_s,
            (isodow(make_timestamp(start_s * 1000000)) - 1)::INT AS day_of_week,
            hour(make_timestamp(start_s * 1000000))::INT AS hour_of_day,
            (buy_count > 0)::INT AS has_buy,
            (cart_count > 0)::INT AS has_cart,
            (fav_count > 0)::INT AS has_fav
        FROM (
            SELECT user_id, session_no, min(epoch_s) AS start_s, max(epoch_s) AS end_s,
                count(*) AS steps, {BEHAVIOR_COUNT_EXPRS}
            FROM sessionized
            GROUP BY user_id, session_no))"""


def revisits_cte(events_table: str) -> str:
    """Build the `revisits` CTE: purchase and post-purchase revisit counts per item."""
    return f"""
    revisits AS (
        SELECT item_id, buy_count, coalesce(pairs, 0) AS revisit_count
        FROM (SELECT item_id, count(*) FILTER (behavior = 'buy') AS buy_count FROM {events_table} GROUP BY item_id)
        LEFT JOIN (
            SELECT item_id, count(*) AS pairs
            FROM {events_table} AS buy JOIN {events_table} AS later USING (user_id, item_id)
            WHERE buy.behavior = 'buy' AND later.epoch_s - buy.epoch_s BETWEEN 1 AND 2419200
            GROUP BY item_id) USING (item_id))"""


def edges_cte(events_table: str, cte_name: str = "edges") -> str:
    """Build a CTE of interaction counts per user and item, with per-item totals."""
    return f"""
    {cte_name} AS (
        SELECT user_id, item_id, count(*) AS interaction_count,
            sum(count(*)) OVER (PARTITION BY item_id)::BIGINT AS item_count,
            count(*) OVER (PARTITION BY item_id) AS item_users
        FROM {events_table}
        WHERE behavior <> 'pv'
        GROUP BY user_id, item_id)"""


def similarities_cte(events_table: str, cte_name: str = "similarities") -> str:
    """Build CTEs that compute the directed similarity of all co-occurring item pairs."""
    return f"""{edges_cte(events_table, f"{cte_name}_edges")},
    {cte_name} AS (
        SELECT a.item_id, b.item_id AS other_item_id, a.item_count,
            sum(b.interaction_count)::BIGINT AS co_count,
            sqrt(sum(b.interaction_count) / a.item_count) AS similarity
        FROM {cte_name}_edges AS a JOIN {cte_name}_edges AS b USING (user_id)
        GROUP BY a.item_id, b.item_id, a.item_count)"""


# Defines `edges` and `cosines`: user counts and cosine similarity per co-occurring item pair in the behavior log.
COSINES_CTE = f"""{edges_cte("behavior_log")},
    cosines AS (
        SELECT a.item_id, b.item_id AS other_item_id, a.item_users, b.item_users AS other_users,
            count(*) AS common_users, count(*) / sqrt(a.item_users * b.item_users) AS cosine
        FROM edges AS a JOIN edges AS b ON a.user_id = b.user_id AND a.item_id < b.item_id
        GROUP BY a.item_id, b.item_id, a.item_users, b.item_users)"""


def parsed_pages_cte(lines_table: str, field_count: int) -> str:
    """Build the `<lines_table>_parsed` CTE: page lines with `fields`, parsed `numbers` and a rejection reason."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""
    {lines_table}_parsed AS (
        SELECT *,
            CASE WHEN is_header THEN 'header'
                WHEN len(fields) <> {field_count} THEN 'wrong_field_count'
                WHEN bad_measure IS NOT NULL THEN 'bad_measure'
                WHEN len(fields) = 17 AND (fields[17] = '?' OR coalesce(numbers[17], 2) NOT IN (0, 1))
                    THEN 'bad_label' END AS reason
        FROM (
            SELECT *, 4 + list_position([value IS NULL FOR value IN numbers[5:16]], true) AS bad_measure
            FROM (
                SELECT *,
                    [CASE WHEN field = '?' THEN 0
                        WHEN regexp_full_match(field, '{number_pattern}') AND isfinite(try_cast(field AS DOUBLE))
                            THEN try_cast(field AS DOUBLE) END
                    FOR field IN fields] AS numbers
                FROM (
                    SELECT *, string_split(replace(line, '"', ''), chr(9)) AS fields,
                        line = first(line) OVER (PARTITION BY file_name ORDER BY line_no) AS is_header
                    FROM {lines_table}))))"""


# Defines `cleaned` (stored pages with their measures as a list) and `judged` (labeled pages only).
LABELED_PAGES_CTE = f"""
    cleaned AS (
        SELECT page_id, label, coalesce(category, '?') AS category,
            [if(isfinite(value), value, 0) FOR value IN [{", ".join(MEASURES)}]] AS measures
        FROM labeled_pages),
    judged AS (SELECT * FROM cleaned WHERE label IN (0, 1))"""


def features_sql(pages_table: str, train_table: str) -> str:
    """Build a query with one row per page and feature, one-hot encoding the training set's categories."""
    return f"""
    SELECT *,
        unnest(['category=' || name FOR name IN names] || {list(MEASURES)}) AS feature,
        unnest(range(len(names) + {len(MEASURES)}))::INT AS slot,
        unnest([(category = name)::DOUBLE FOR name IN names] || measures) AS value
    FROM (SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM {train_table}) AS names FROM {pages_table})"""


def scaled_features_sql(pages_table: str, train_table: str) -> str:
    """Build a query that standardizes ``features_sql`` with the training set's means and standard deviations."""
    return f"""
    SELECT * REPLACE (if(varies, (value - mean) / deviation, 0) AS value)
    FROM ({features_sql(pages_table, train_table)})
    JOIN (
        SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation, min(value) < max(value) AS varies
        FROM ({features_sql(train_table, train_table)})
        GROUP BY feature) USING (feature)"""
