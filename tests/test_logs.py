"""Tests for concatenating and parsing rotated logs. All log text, including corrupt input, is synthetic."""

from __future__ import annotations

import logging
import random
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from cellarbook.errors import InputError
from cellarbook.logs import ingest
from cellarbook.logs.entries import (
    split_files,
    build_boundary_fragments,
    select_file_boundaries,
    extract_log_entries,
    raw_entries,
    records,
    parse_records_by_type,
    get_rejected_entries,
)
from cellarbook.logs.files import normalize_file_texts, read_log_folder
from cellarbook.logs.lines import (
    MERGED_LOG,
    build_line_blocks,
    number_entries,
    explode_line_blocks,
    save_merged_log,
    with_boundary_lines,
)
from cellarbook.sources.location import NAMES_PER_TASK
from cellarbook.sources.store import Store
from tests.builders import at, files, write_folder, read_part_files
from tests.comparison import assert_same_rows

NOON = "2024-01-10 12:00:00"
LOG_ENTRIES = [
    f"{NOON} | ORDER | t1 | sell RED-1 4",
    f"{NOON} | RESULT | t1 | é | 🍷",
    f"{NOON} | RESULT | t2",
    f"{NOON} | RESPONSE | t1 | ok",
]


def test_merge_rejoins_split_lines_and_adds_blank_line_after_trailing_newline(spark):
    log_files = files(
        spark,
        {
            "log_10.txt": "e\rf",
            "log_2.txt": "c\r\nd\n",
            "log_02.txt": "b",
            "log_1.txt": "a",
            "log_3.txt": "",
            "x_log_4.txt": "no",
        },
    )
    assert_same_rows(
        explode_line_blocks(build_line_blocks(log_files)),
        enumerate(["", "abc", "d", "", "", "e", "f"], 1),
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.sets(st.integers(1, len("\n".join(LOG_ENTRIES)) - 1)))
@example(set(range(1, len("\n".join(LOG_ENTRIES)))))
def test_entries_are_independent_of_file_boundaries(spark, split_offsets):
    text = "\n".join(LOG_ENTRIES)
    starts = [0, *sorted(split_offsets)]
    log_files = files(
        spark,
        {
            f"log_{start}.txt": text[start:end]
            for start, end in pairwise([*starts, len(text)])
        },
    )
    entry_file_starts = [
        max(start for start in starts if start <= text.index(entry))
        for entry in LOG_ENTRIES
    ]
    assert_same_rows(
        extract_log_entries(log_files),
        [
            (f"log_{start}.txt", entry)
            for start, entry in zip(entry_file_starts, LOG_ENTRIES)
        ],
    )


def test_adjacent_or_overlapping_delimiters_are_parsed_left_to_right(spark):
    lines = [
        f"{NOON} | RESULT | {suffix}"
        for suffix in ("| t | a", " | b", "t | | c | | d |  | e", "t | |")
    ]
    expected = [(at(NOON), *line.split(" | ", 3)[1:]) for line in lines]
    assert_same_rows(
        records(extract_log_entries(files(spark, {"log_1.txt": "\n".join(lines)}))),
        expected,
    )


def test_parses_multiline_records_and_rejects_incomplete_entries(spark):
    first_file_lines = [
        "boot noise",
        f"{NOON} | RESPONSE |  t1  | ok | cached",
        f"{NOON} | ERROR | t1 | late",
        f" {NOON} | RESULT | t1 | indented {NOON} | RESULT | t1 | same line\u3000",
        f"{NOON} | RESULT | t2 | \t",
        "2024-02-30 00:00:00 | RESULT | t3 | no such day",
        f"{NOON} | ORDER | t4 | sell\n",
    ]
    entries = extract_log_entries(
        files(spark, {"log_1.txt": "\n".join(first_file_lines), "log_2.txt": "RED-1 5"})
    )
    merged_details = f"ok | cached {NOON} | ERROR | t1 | late  {NOON} | RESULT | t1 | indented {NOON} | RESULT | t1 | same line"
    assert_same_rows(
        records(entries),
        [
            (at(NOON), "RESPONSE", " t1 ", merged_details),
            (None, "RESULT", "t3", "no such day"),
            (at(NOON), "ORDER", "t4", "sell  RED-1 5"),
        ],
    )
    assert_same_rows(
        get_rejected_entries(entries), [("log_1.txt", f"{NOON} | RESULT | t2 |")]
    )


def test_merged_log_preserves_order_across_part_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    contents = {f"log_{i}.txt": f"end {i}\nwhole\n\nstart {i}," for i in range(30)}
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        save_merged_log(
            transaction,
            with_boundary_lines(normalize_file_texts(files(spark, contents))),
        )
    parts = read_part_files(store.folders(MERGED_LOG))
    assert len(parts) > 1
    assert "".join(parts) == "\n" + "".join(contents.values()) + "\n"


def test_read_log_folder_keeps_empty_files_and_skips_non_matching_names(
    spark, tmp_path, caplog
):
    expected = {"log_1.txt": "\ufeffa\r\n", "log_2.txt": ""}
    folder = write_folder(
        tmp_path / "gateway logs",
        {**expected, "log_old.txt": b"\xff", "log_1.txt.bak": "b"},
    )
    with caplog.at_level(logging.INFO, "cellarbook"):
        assert_same_rows(read_log_folder(spark, folder), expected.items())
    assert "log_1.txt.bak, log_old.txt" in caplog.text


def test_read_log_folder_never_opens_non_log_files_and_rejects_partition_directories(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    folder = write_folder(
        tmp_path, {"log_1.txt": "short", "core.dump": "too long to be read"}
    )
    write_folder(tmp_path / "old", {"log_2.txt": "nested"})
    assert_same_rows(read_log_folder(spark, folder), [("log_1.txt", "short")])
    write_folder(tmp_path / "year=2020", {"log_3.txt": "nested"})
    with pytest.raises(InputError, match="Move year=2020 out of"):
        read_log_folder(spark, folder)


def test_parse_records_by_type_matches_only_the_type_field(spark):
    suffixes = [
        "ORDER |\na | 2",
        "ORDER |x | b | c",
        "RESULT | d | ORDER | e",
        "TRANSACTION | f | ORDER | 1",
        "ORDER | g",
    ]
    log_files = files(
        spark, {"log_1.txt": "\n".join(f"{NOON} | {suffix}" for suffix in suffixes)}
    )
    parsed = parse_records_by_type(raw_entries(log_files), "ORDER", "TRANSACTION").drop(
        "timestamp"
    )
    assert_same_rows(parsed, [("ORDER", "a", "2"), ("TRANSACTION", "f", "ORDER | 1")])


def test_large_folder_is_read_by_file_name_without_relisting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.read),
        "load",
        lambda *_: pytest.fail("The folder was listed for a scan"),
    )
    expected = {f"log_{i}.txt": f"line {i}" for i in range(NAMES_PER_TASK)}
    expected |= {
        "log_1.txt": "\ufeffé\r\n",
        "log_2.txt": "",
        "log_3.txt": "long " * 2**20,
    }
    folder = write_folder(
        tmp_path / "gateway logs", {**expected, "log_old.txt": b"\xff"}
    )
    write_folder(tmp_path / "gateway logs" / "log_00.txt", {"log_4.txt": "nested"})
    assert sorted(map(tuple, read_log_folder(spark, folder).collect())) == sorted(
        [*expected.items(), ("log_00.txt", "")]
    )

    # The invalid UTF-8 bytes are synthetic test data.
    write_folder(tmp_path / "gateway logs", {"log_7.txt": b"\xc3("})
    with pytest.raises(InputError, match=r"log_7\.txt is not valid UTF-8"):
        read_log_folder(spark, folder)


def test_invalid_utf8_and_missing_folder_errors_include_path(spark, tmp_path):
    with pytest.raises(InputError, match=r"log_2\.txt is not valid UTF-8"):
        read_log_folder(
            spark, write_folder(tmp_path, {"log_1.txt": "fine", "log_2.txt": b"\xc3("})
        )
    with pytest.raises(InputError, match="nowhere does not exist"):
        read_log_folder(spark, str(tmp_path / "nowhere"))


def test_late_arriving_file_rebuilds_adjacent_boundary_records(spark, tmp_path):
    initial_files = {
        "log_1.txt": f"{LOG_ENTRIES[1]}\n{LOG_ENTRIES[3]}\n{NOON} | ORDER | t1 | se",
        "log_3.txt": f"SULT | t9 | done\n{LOG_ENTRIES[3]}",
    }
    late_files = {"log_2.txt": f"ll RED-1 4\n{NOON} | RE"}
    store = Store(spark, str(tmp_path))

    def collect_stored_records() -> list[tuple]:
        return (
            ingest.read_stored_records(store).select("file_name", "details").collect()
        )

    unchanged_records = [
        ("log_1.txt", "é | 🍷"),
        ("log_1.txt", "ok"),
        ("log_3.txt", "ok"),
    ]
    assert ingest.load_log_files(store, files(spark, initial_files)) == 2
    assert_same_rows(
        collect_stored_records(),
        [*unchanged_records, ("log_1.txt", "seSULT | t9 | done")],
    )
    initial_folders = store.folders(ingest.INNER_RECORDS_TABLE)

    assert ingest.load_log_files(store, files(spark, initial_files | late_files)) == 1
    assert ingest.load_log_files(store, files(spark, late_files)) == 0
    assert_same_rows(
        collect_stored_records(),
        [*unchanged_records, ("log_1.txt", "sell RED-1 4"), ("log_2.txt", "done")],
    )
    assert store.folders(ingest.INNER_RECORDS_TABLE)[:1] == initial_folders


def test_long_preamble_is_excluded_from_fragment_aggregation(spark):
    warnings = f"{NOON} | WARN | t1 | disk is slow\n" * 50
    text = warnings * 200 + "\n".join(LOG_ENTRIES)
    # Every split falls inside a timestamp, so the next file is needed to distinguish a warning from an entry.
    split_offsets = [0, *range(10, len(text), len(warnings)), len(text)]
    log_files = files(
        spark,
        {
            f"log_{i}.txt": text[start:end]
            for i, (start, end) in enumerate(pairwise(split_offsets))
        },
    )
    fragments = build_boundary_fragments(
        select_file_boundaries(split_files(normalize_file_texts(log_files)))
    )
    group_lengths = (
        fragments.where(col("start").isNotNull())
        .groupBy("start")
        .agg(F.sum(length("text")))
    )
    assert (
        max(row[1] for row in group_lengths.collect()) <= max(map(len, LOG_ENTRIES)) + 1
    )

    numbered_entries = number_entries(
        split_files(with_boundary_lines(normalize_file_texts(log_files)))
    )
    file_names = ["log_200.txt", *["log_201.txt"] * 3]
    assert_same_rows(
        numbered_entries,
        zip(file_names, LOG_ENTRIES, range(50 * 200 + 2, 50 * 200 + 6)),
    )


def test_out_of_order_loads_access_only_neighboring_partitions(
    spark, tmp_path, folders_read
):
    rng = random.Random(5)
    text = "".join(
        f"{NOON} | RESULT | t{i} | note\n" + "more\n" * (i % 3) for i in range(150)
    )
    split_offsets = [0, *sorted(rng.choices(range(len(text)), k=120)), len(text)]
    contents = [
        (f"log_{i}.txt", text[start:end])
        for i, (start, end) in enumerate(pairwise(split_offsets))
    ]
    late_file = contents.pop(65)
    rng.shuffle(contents)
    store = Store(spark, str(tmp_path))
    loaded_files = {}
    for batch in (contents[:70], contents[70:], [late_file]):
        unaffected_partitions = [str(i) for i in (0, 1, 2, 3, 4, 8, 9, 10, 11)]
        folders_before = {
            name: store.folders(name, unaffected_partitions)
            for name in (ingest.LOADED_FILES_TABLE, ingest.BOUNDARY_RECORDS)
        }
        folders_read.clear()
        ingest.load_log_files(store, files(spark, dict(batch)), numbers_per_range=10)
        scanned_folders = set(folders_read)
        loaded_files = loaded_files | dict(batch)
        assert_same_rows(
            ingest.read_stored_records(store),
            records(extract_log_entries(files(spark, loaded_files)), "file_name"),
        )
    for name, folders in folders_before.items():
        assert (
            folders
            and store.folders(name, unaffected_partitions) == folders
            and scanned_folders.isdisjoint(folders)
        )
