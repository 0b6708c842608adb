"""Small edge-case tables with skew, duplicates, nulls, boundary values and malformed lines.

All data, including the corrupted lines, is synthetic.
"""

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail import schemas
from tests.support import SECONDS_PER_DAY, BASE_EPOCH_S, PAGE_HEADER, make_page_line

ROBOT, VOUCHER = 1, 5
BEHAVIORS = ["pv"] * 6 + ["buy", "cart", "fav"] * 2 + ["", "PV", "buy ", "收藏"]
CATEGORIES = ["cooking"] * 5 + [
    "matchday",
    "matchday",
    "Cooking",
    "cooking ",
    "?",
    "",
    "园艺",
]
HORIZON_S = 28 * SECONDS_PER_DAY
WINDOW = 84_600

EDGE_CASE_BEHAVIOR_LINES = [
    "",
    "",
    ",,,,",
    "1,2,3,pv",
    "user_id,item_id,category_id,behavior,epoch_s",
    f'"1",2,3,pv,{BASE_EPOCH_S}',
    f"1,2.0,3,pv,{BASE_EPOCH_S}",
    f"1,2,\t3,pv,{BASE_EPOCH_S}",
    f"1,2,٣,pv,{BASE_EPOCH_S}",
    f"1,2,3,pv,{BASE_EPOCH_S} ",
    "1,2,3,pv,9223372036854775808",
    f" +7 ,-0008, 3 ,,{BASE_EPOCH_S + 5},more,fields",
    f'9223372036854775807,-9223372036854775808,3,"buy",{BASE_EPOCH_S + 9}',
]

EDGE_CASE_MEASURES = [
    "n/a",
    "NaN",
    "",
    "1,5",
    "1e999",
    "1d",
    " ?",
    "0x10",
    " 2.5 ",
    "+.5",
    "3.",
    "-1E-2",
    "?",
]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)
    tables = {
        "behavior_log": (schemas.EVENT_SCHEMA, _generate_behavior_log(rng)),
        "behavior_lines": (schemas.LINE_SCHEMA, _generate_behavior_lines(rng)),
        "item_watchlist": (
            schemas.WATCHLIST_SCHEMA,
            [(None,), (11,), (11,), (-3,), (31,), (999,)],
        ),
        "labeled_pages": (schemas.PAGE_SCHEMA, _generate_labeled_pages(rng)),
        "page_lines": (schemas.LINE_SCHEMA, _generate_page_lines(rng, labeled=True)),
        "new_page_lines": (
            schemas.LINE_SCHEMA,
            _generate_page_lines(rng, labeled=False),
        ),
        "int_draws": (
            schemas.INT_DRAW_SCHEMA,
            [(3 * i, rng.choice([7, rng.randint(-20, 120)])) for i in range(400)],
        ),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )


def _generate_visits(rng, num_visits, first_s, last_s):
    """Yield bursts of events, about a third from the bot user, with gaps below, at and above the session gap."""
    for _ in range(num_visits):
        user = ROBOT if rng.random() < 1 / 3 else rng.randint(-2, 25)
        epoch_s = rng.randint(first_s, last_s)
        for _ in range(rng.randint(1, 6)):
            regular_item = (
                rng.randint(-3, 60)
                if user == ROBOT
                else user % 4 * 10 + rng.randint(0, 7)
            )
            item = VOUCHER if rng.random() < 1 / 3 else regular_item
            yield user, item, item // 10 + (rng.random() < 0.1), rng.choice(
                BEHAVIORS
            ), epoch_s
            epoch_s += rng.choice([0, 0, 1, 30, 600, 1199, 1200, 1201])


def _generate_behavior_log(rng):
    pre_epoch_s = -1_300
    rows = list(
        _generate_visits(
            rng,
            220,
            BASE_EPOCH_S - 35 * SECONDS_PER_DAY,
            BASE_EPOCH_S + SECONDS_PER_DAY,
        )
    )
    rows += [
        (user, item, None, None, epoch_s) for user, item, _, _, epoch_s in rows[::25]
    ]
    rows += [(ROBOT, VOUCHER, 0, "buy", BASE_EPOCH_S)] * 150
    rows += [
        (ROBOT, VOUCHER, 0, "pv", BASE_EPOCH_S + delay)
        for delay in (0, 1, HORIZON_S, HORIZON_S + 1)
    ]
    rows += [
        (3, 11, 1, "cart", pre_epoch_s + offset)
        for offset in (0, 1_200, 1_301, SECONDS_PER_DAY - 1, SECONDS_PER_DAY)
    ]
    rows += [
        (8, 12, 1, "cart", BASE_EPOCH_S + 18 * SECONDS_PER_DAY + offset)
        for offset in (-1, 0, SECONDS_PER_DAY - 1, SECONDS_PER_DAY)
    ]
    rows += [
        (90, 70, None, None, 2_090_000_000),
        (91, 71, 7, "buy", BASE_EPOCH_S),
        (91, 71, 7, "pv", BASE_EPOCH_S + HORIZON_S + 1),
    ]
    return rows + [
        (92, 11, 1, "pv", BASE_EPOCH_S + offset) for offset in (0, 2_400, 4_801)
    ]


def _generate_behavior_lines(rng):
    first_s = BASE_EPOCH_S - 40 * WINDOW
    rows = []
    for day in range(8):
        delivered_s = BASE_EPOCH_S + (day + 1) * SECONDS_PER_DAY + 7_500
        events = list(
            _generate_visits(
                rng,
                60 if day == 2 else 14,
                BASE_EPOCH_S + (day - 1) * SECONDS_PER_DAY,
                BASE_EPOCH_S + (day + 1) * SECONDS_PER_DAY,
            )
        )
        events += [
            (4, 12, 1, "buy", delivered_s - delay)
            for delay in (-1, 0, 5, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 1)
        ]
        events += [
            (6, VOUCHER, 0, "fav", first_s + window_no * WINDOW)
            for window_no in (0, 40 + day)
        ]
        events += [
            (92, 11, 1, "buy", BASE_EPOCH_S + 1_200),
            (90, 70, 7, "share", BASE_EPOCH_S),
            (93, 72, 7, "", BASE_EPOCH_S),
        ]
        lines = [",".join(map(str, event)) for event in events]
        if day % 3 == 0:
            lines = EDGE_CASE_BEHAVIOR_LINES[day:] + lines
        delivered_at = datetime.fromtimestamp(delivered_s, timezone.utc)
        rows += [
            (f"day {day}.csv", 2 * i + 3, delivered_at, line)
            for i, line in enumerate(lines)
        ]
    return rows + [("only junk.csv", 1, rows[0][2], "junk")]


def _generate_labeled_pages(rng):
    rows = []
    for page_id in range(160):
        label = rng.choice([0, 1] * 6 + [None, 2])
        special_values = [None, float("nan"), float("inf"), float("-inf"), -0.0]
        measures = [
            (
                rng.choice(special_values)
                if rng.random() < 0.15
                else rng.randint(0, 3 + i) / 2 + (label == 1) * (i % 3)
            )
            for i in range(len(schemas.MEASURES) - 1)
        ]
        rows.append(
            (
                page_id,
                "https://shop.example/",
                None,
                rng.choice([*CATEGORIES, None]),
                *measures,
                0.1,
                label,
            )
        )
    return rows


def _generate_page_lines(rng, labeled):
    def make_line(**overrides):
        measures = {name: rng.randint(0, 9) for name in schemas.MEASURES[:-1]}
        defaults = {
            "category": rng.choice(CATEGORIES),
            "label": rng.choice("01") if labeled else None,
            **measures,
        }
        return make_page_line(**defaults | overrides)

    header = PAGE_HEADER if labeled else PAGE_HEADER.rpartition("\t")[0]
    edge_cases = [make_line(link_count=text) for text in EDGE_CASE_MEASURES]
    edge_cases += [
        make_line(label=text) for text in ("2", "?", "", "yes", " 1.0 ", "-0")
    ]
    edge_cases += [
        "",
        make_line(snippet="a\tb"),
        make_line(snippet='say ""hi""'),
        make_line().replace('"', ""),
        make_line()[:40],
    ]
    edge_cases += [
        make_line(category="cooking" if labeled else "unseen"),
        make_line(word_count="x", load_ms="y"),
    ]
    duplicate_line = make_line()
    lines_by_file = {
        "usual.tsv": [
            header,
            *(make_line() for _ in range(60)),
            header,
            duplicate_line,
            duplicate_line,
            *edge_cases,
        ],
        "short.tsv": [header],
        "headless.tsv": [duplicate_line, make_line(), header, duplicate_line],
    }
    return [
        (name, line_no, None, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=4)
    ]
