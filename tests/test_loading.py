"""Tests for loading text files from disk. The malformed lines are synthetic."""

import gzip

import pytest

from shoptrail import settings
from shoptrail.jobs import loading
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources import behavior_csv
from shoptrail.sources import lines as lines_module
from shoptrail.sources.lines import assign_line_numbers, read_lines, read_new_files
from shoptrail.workspace import create_local_df
from tests.support import (
    PAGE_HEADER,
    assert_rows,
    write_input_file,
    make_page_line,
    get_physical_plan,
)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "large.csv": [f"line {i}" * (i % 4) for i in range(400)],
        "small.csv": ["a", "", "a"],
    }
    for name, lines in lines_by_file.items():
        write_input_file(tmp_path, name, lines)
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.select("place.split").distinct().count() > 5
        numbered_df = assign_line_numbers(lines_df)
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows(numbered_df, expected, "file_name", "line_no", "line")


def test_every_behavior_line_is_loaded_or_quarantined(spark, tmp_path, output):
    lines = [
        "1,2,3,pv,4",
        "",
        " +1 ,2,3,,-4,extra",
        '"1",2,3,pv,4',
        "1,2,3,pv,4",
        "1,2,3,pv,4.0",
        "1,,x,pv,4",
    ]
    store = loading.load_behavior(
        spark, write_input_file(tmp_path / "in", "a.csv", lines), output
    )
    assert_rows(
        store.read("events"),
        [(1, 2, 3, "pv", 4), (1, 2, 3, "pv", 4), (1, 2, 3, "", -4)],
        *EVENT_SCHEMA.names,
    )
    assert_rows(
        store.read("quarantine"),
        [
            ("a.csv", 2, lines[1], 1, "too_few_fields"),
            ("a.csv", 4, lines[3], 5, "bad_user_id"),
            ("a.csv", 6, lines[5], 5, "bad_epoch_s"),
            ("a.csv", 7, lines[6], 5, "bad_item_id"),
        ],
    )


def test_load_fails_when_malformed_lines_exceed_max_rejects(spark, tmp_path, output):
    input_dir = write_input_file(
        tmp_path / "behavior", "a.csv", ["1,2,3,pv,4", "1,2,3,pv,x", ""]
    )
    with pytest.raises(
        loading.TooManyRejectsError,
        match="2 malformed, first a.csv line 2: bad_epoch_s",
    ):
        loading.load_behavior(spark, input_dir, output, max_rejects=1)
    assert not (tmp_path / "output").exists()

    input_dir = write_input_file(
        tmp_path / "pages", "a.tsv", [PAGE_HEADER, make_page_line()]
    )
    assert (
        loading.load_pages(spark, input_dir, output, max_rejects=0)
        .read("pages")
        .count()
        == 1
    )


def test_reads_gzip_file_with_crlf_and_special_characters_in_name(spark, tmp_path):
    (tmp_path / "day 1+2 (50%).csv.gz").write_bytes(
        gzip.compress(b"1,2,3,pv,4\r\n5,6,7,buy,8")
    )
    events_df = behavior_csv.read_behavior_files(spark, str(tmp_path)).events
    assert_rows(
        events_df,
        [("day 1+2 (50%).csv.gz", 4), ("day 1+2 (50%).csv.gz", 8)],
        "file_name",
        "epoch_s",
    )


def test_already_loaded_file_is_not_opened(spark, tmp_path):
    (tmp_path / "old one.csv.gz").write_bytes(
        b"reading this would fail, as it is not gzip"
    )
    loaded_files_df = create_local_df(spark, [("old one.csv.gz",)], "file_name string")
    lines_df = read_new_files(
        spark, write_input_file(tmp_path, "new one.csv", ["a"]), loaded_files_df
    )
    assert_rows(lines_df, [("new one.csv", "a")], "file_name", "line")


def test_reads_all_new_files_when_name_filter_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lines_module, "_MOST_NAMED_FILES", 1)
    for name in "abcd":
        write_input_file(tmp_path, name, [name])
    loaded_files_df = create_local_df(spark, [("b",)], "file_name string")
    assert_rows(
        read_new_files(spark, str(tmp_path), loaded_files_df), zip("acd"), "line"
    )


def test_files_with_same_name_are_distinguished_by_relative_path(
    spark, tmp_path, output
):
    write_input_file(tmp_path / "in box", "day=1/c1.csv", ["1,2,3,pv,4"] * 3)
    input_dir = write_input_file(
        tmp_path / "in box", "day=2/late/c1.csv", ["5,2,3,pv,4", "x"]
    )
    manifest_df = loading.load_behavior_strictly(spark, input_dir, output).read(
        "manifest"
    )
    assert_rows(
        manifest_df,
        [
            ("day=1/c1.csv", 3, 0, None, "loaded", 3),
            ("day=2/late/c1.csv", 2, 1, 2, "refused", 0),
        ],
    )
    assert_rows(
        read_lines(spark, f"file://{input_dir}/*=1/").select("file_name").distinct(),
        [("day=1/c1.csv",)],
    )
    assert_rows(
        read_lines(spark, f"{input_dir}/day=1/c1.csv").select("file_name").distinct(),
        [("c1.csv",)],
    )

    write_input_file(tmp_path / "pages", "a/p.tsv", [PAGE_HEADER, make_page_line()])
    store = loading.load_pages(
        spark,
        write_input_file(
            tmp_path / "pages", "b/p.tsv", ["another header", make_page_line()]
        ),
        output,
    )
    assert_rows(
        store.read("quarantine"),
        [("a/p.tsv", 1, "header"), ("b/p.tsv", 1, "header")],
        "file_name",
        "line_no",
        "reason",
    )


def test_events_plan_has_no_line_number_join(spark, tmp_path):
    events_df = behavior_csv.read_behavior_files(
        spark, write_input_file(tmp_path, "a.csv", ["1,2,3,pv,4"])
    ).events
    assert "Join" not in get_physical_plan(events_df)


def test_strict_load_rejects_only_files_with_malformed_lines(spark, tmp_path, output):
    write_input_file(tmp_path / "in", "clean.csv", ["1,2,3,pv,4"] * 2)
    input_dir = write_input_file(
        tmp_path / "in", "broken.csv", ["5,2,3,pv,4", "5,2", "5,2,3,pv,4", "x"]
    )
    store = loading.load_behavior_strictly(spark, input_dir, output)
    assert_rows(
        store.read("manifest"),
        [("clean.csv", 2, 0, None, "loaded", 2), ("broken.csv", 4, 2, 2, "refused", 0)],
    )
    assert_rows(store.read("events"), [(1,), (1,)], "user_id")


def test_preview_returns_first_lines_of_each_file(spark, tmp_path):
    write_input_file(tmp_path, "long.csv", ["z,1, y ", "", "b,", "a"])
    lines_df = read_lines(spark, write_input_file(tmp_path, "short.csv", ["only"]))
    assert_rows(
        behavior_csv.preview(lines_df),
        [
            ("long.csv", 1, "z,1, y ", 3, "z", " y "),
            ("long.csv", 2, "", 1, "", ""),
            ("long.csv", 3, "b,", 2, "b", ""),
            ("short.csv", 1, "only", 1, "only", "only"),
        ],
    )


def test_page_headers_are_quarantined_at_any_position(
    spark, tmp_path, output, any_size
):
    lines = [
        PAGE_HEADER,
        make_page_line(category="?", word_count="?", snippet='a ""b""'),
        PAGE_HEADER,
        make_page_line(snippet="a\tb"),
        make_page_line(link_count="NaN", load_ms=""),
        make_page_line(label="2"),
    ]
    store = loading.load_pages(
        spark, write_input_file(tmp_path / "in", "a.tsv", lines), output
    )
    assert_rows(
        store.read("pages"),
        [(2, "a b", "?", 0.0, 1)],
        "line_no",
        "snippet",
        "category",
        "word_count",
        "label",
    )
    assert_rows(
        store.read("quarantine").drop("file_name", "line"),
        [
            (1, 17, "header", None),
            (3, 17, "header", None),
            (4, 18, "wrong_field_count", None),
            (5, 17, "bad_measure", 7),
            (6, 17, "bad_label", 17),
        ],
    )
