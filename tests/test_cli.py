import inspect
import json
import subprocess
import sys
from pathlib import Path

import pytest

from shoptrail import cli
from shoptrail.sources.store import Store
from tests.support import (
    SECONDS_PER_DAY,
    BASE_EPOCH_S,
    assert_rows,
    make_event_csv_lines,
    write_input_file,
    make_events_df,
)

EVENTS = [
    (1, 10, "pv", 0),
    (1, 11, "buy", 30),
    (1, 12, "pv", 200),
    (1, 12, "cart", 210),
]


def get_subcommands():
    (action,) = [
        action for action in cli.build_parser()._actions if action.dest == "command"
    ]
    return action.choices


@pytest.mark.parametrize("name", get_subcommands())
def test_subcommand_arguments_match_handler_signature(name):
    parser = get_subcommands()[name]
    arguments = {
        action.dest: None for action in parser._actions if action.dest != "help"
    }
    inspect.signature(parser.get_default("run")).bind(spark=None, **arguments)
    assert parser.format_help()


def test_batch_job_reads_csv_and_show_commands_print_output(
    spark, tmp_path, output, capsys
):
    cli.main(
        [
            "session-profiles",
            write_input_file(tmp_path / "in", "a.csv", make_event_csv_lines(EVENTS)),
            output,
            "--gap-s",
            "60",
        ]
    )
    assert_rows(Store(spark, output).read("profiles"), [(30,), (10,)], "duration_s")
    cli.main(["show-profile", output, "1"])
    cli.main(["show", output, "counts"])
    stdout = capsys.readouterr().out
    assert "11, buy" in stdout and "row_count" in stdout


def test_batch_job_reads_parquet_table(spark, tmp_path, output):
    make_events_df(spark, EVENTS).write.parquet(str(tmp_path / "log"))
    cli.main(["create-sessions", str(tmp_path / "log"), output])
    assert_rows(Store(spark, output).read("sessions"), [(4,)], "steps")


def test_stream_processes_available_files_and_stops(spark, tmp_path, output):
    cli.main(
        [
            "stream-ingest",
            write_input_file(
                tmp_path / "in",
                "a.csv",
                make_event_csv_lines(EVENTS),
                at=SECONDS_PER_DAY,
            ),
            output,
        ]
    )
    assert Store(spark, output).read("events").count() == 4


def test_open_session_state_is_readable_from_another_application(
    spark, tmp_path, output
):
    cli.main(
        [
            "stream-sessions",
            write_input_file(
                tmp_path / "in",
                "a.csv",
                make_event_csv_lines(EVENTS),
                at=SECONDS_PER_DAY,
            ),
            output,
        ]
    )
    command = [sys.executable, "-m", "shoptrail", "show-open-sessions", output]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert f"{BASE_EPOCH_S}|{BASE_EPOCH_S + 210}" in result.stdout, result.stderr


def test_item_inquiry_for_single_item(spark, tmp_path, output):
    cli.main(
        [
            "item-inquiry",
            write_input_file(tmp_path / "in", "a.csv", make_event_csv_lines(EVENTS)),
            output,
            "--items",
            "11",
        ]
    )
    assert_rows(Store(spark, output).read("answers"), [(11, 1, 1, 0, 1.0, 1, 12, 1.0)])
    assert_rows(
        Store(spark, output).read("neighbors"),
        [(11, 12, 1.0)],
        "item_id",
        "other_item_id",
        "similarity",
    )


def test_user_history_includes_single_event_sessions(spark, tmp_path, output, capsys):
    make_events_df(spark, [(1, 9, None, -1_201), (2, 9, "pv", 0)]).write.parquet(
        str(tmp_path / "log")
    )
    cli.main(
        [
            "user-histories",
            str(tmp_path / "log"),
            write_input_file(
                tmp_path / "in", "a.csv", make_event_csv_lines(EVENTS[1::-1])
            ),
            output,
        ]
    )
    cli.main(["show-history", output, "1"])
    history = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    actual = [
        (event["item_id"], event["line_no"], event["session_no"], event["is_lone"])
        for event in history
    ]
    assert actual == [(9, None, 1, True), (10, 2, 2, False), (11, 1, 2, False)]
