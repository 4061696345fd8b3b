"""Tests for parsing and loading the raw feeds. All malformed JSON is synthetic."""

from __future__ import annotations

import gzip
import json
import random
from pathlib import Path

import pytest

from playmart.errors import RejectedRecordsError
from playmart.quality.profiles import log_key_inventory
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.sources import feeds, loading
from playmart.sources.records import parse_records, split_json_path
from tests.support.compare import assert_same_rows
from tests.support.rows import JSON_PATHS, make_event, log_line, song, table

SPEC = TableSpec(
    "values", {"text": "string", "small": "int", "large": "bigint", "real": "double"}
)


def make_lines_df(spark, *bodies, file_path="log.json"):
    rows = [(file_path, line_no, body) for line_no, body in enumerate(bodies, start=1)]
    return table(spark, rows, file_path="string", line_no="bigint", body="string")


def parse(spark, *bodies, paths=None):
    return (
        parse_records(make_lines_df(spark, *bodies), SPEC, paths)
        .orderBy("line_no")
        .collect()
    )


def write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_valid_values_are_cast_to_column_type(spark):
    cases = [
        ("text", r'"a\"é\\"', 'a"é\\'),
        ("text", '""', ""),
        ("text", '"null"', "null"),
        ("text", "null", None),
        ("text", "true", "true"),
        ("text", '[1,{"a":2}]', '[1,{"a":2}]'),
        ("small", '"39"', 39),
        ("small", '""', None),
        ("small", "-2147483648", -(2**31)),
        ("large", "9223372036854775807", 2**63 - 1),
        ("real", "152.92036", 152.92036),
        ("real", '"-1.5E3"', -1500.0),
        ("real", "7", 7.0),
    ]
    rows = parse(spark, *(f'{{"{column}": {text}}}' for column, text, _ in cases))
    assert {row.verdict for row in rows} == {"loaded"}
    assert [row[case[0]] for row, case in zip(rows, cases)] == [
        case[2] for case in cases
    ]


def test_records_with_invalid_values_are_rejected(spark):
    invalid_values = {
        "small": [
            "2147483648",
            "1.0",
            "1e2",
            '"+1"',
            '" 1"',
            r'"1\n"',
            '"007"',
            "true",
            "[7]",
        ],
        "large": ["9223372036854775808", '"guest"', '"١"', "{}"],
        "real": ['"3:41"', '"NaN"', '"1d"', '".5"', "1e999", '"1e999"'],
    }
    cases = [
        (column, text) for column, texts in invalid_values.items() for text in texts
    ]
    rows = parse(spark, *(f'{{"{column}": {text}}}' for column, text in cases))
    assert [(row.reason, row.column_name) for row in rows] == [
        ("bad_value", c) for c, _ in cases
    ]


def test_reports_first_invalid_column_in_schema_order(spark):
    (row,) = parse(spark, '{"real": "x", "small": "y"}')
    assert (row.column_name, row.body) == ("small", '{"real": "x", "small": "y"}')


def test_record_must_be_a_single_json_object(spark):
    bodies = [
        *("null", "7", '"text"', "[{}]", "plain words", '{"small": 1', "{'small': 1}"),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{},",
            "{}}",
            "{}]}",
            '{"small": 1,}',
            '{"real": NaN}',
        ),
        *(r'{"text": "\q,"small": 1}', '{}],"items":[{}', '{},{"__seal__": "0"}]} x'),
    ]
    assert [row.reason for row in parse(spark, *bodies)] == ["not_an_object"] * len(
        bodies
    )


def test_blank_bodies_are_skipped(spark):
    assert {row.verdict for row in parse(spark, None, "", "  ", "\t\r\n")} == {
        "skipped"
    }


def test_validation_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(3)
    valid_json = json.dumps({"text": 'a"b', "other": [1.5, {"k": None}], "z": "\\"})
    bodies = []
    for _ in range(3000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\ 0e-\t']
            )
        bodies.append("".join(chars))

    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    loaded_flags = [row.verdict == "loaded" for row in parse(spark, *bodies)]
    assert [
        body for body, loaded in zip(bodies, loaded_flags) if loaded != is_object(body)
    ] == []
    inventory = log_key_inventory(make_lines_df(spark, *bodies), []).collect()
    expected_key_count = sum(
        len(json.loads(body)) for body in bodies if is_object(body)
    )
    assert sum(row.line_count for row in inventory) == expected_key_count


def test_json_paths_map_to_columns_by_position_and_are_case_sensitive(spark):
    body = '{"id": 1, "ID": 2, "a.b": "dotted", "nested": {"list": [0, 2.5]}}'
    (row,) = parse(
        spark, body, paths=["$['a.b']", '$["ID"]', "$.id", "$.nested.list[1]"]
    )
    assert (row.text, row.small, row.large, row.real) == ("dotted", 2, 1, 2.5)


def test_invalid_json_paths_raise_value_error(spark):
    with pytest.raises(ValueError, match="exactly 4"):
        parse(spark, "{}", paths=["$.a"])
    with pytest.raises(ValueError, match="not a JSON path"):
        split_json_path("artist")


def test_key_inventory_distinguishes_quoted_and_unquoted_values(spark):
    bodies = [
        '{"ts": 1, "a\\"b": "true", "n": {"in": []}}',
        '{"ts": "1", "n": null}',
        "[]",
    ]
    inventory_df = log_key_inventory(make_lines_df(spark, *bodies), JSON_PATHS)
    assert_same_rows(
        inventory_df["json_key", "json_type", "mapped"].collect(),
        [
            ("ts", "number", True),
            ("ts", "string", True),
            ('a"b', "string", False),
            ("n", "object", False),
            ("n", "null", False),
        ],
    )


def test_rejected_line_numbers_are_correct_across_file_splits(
    spark, warehouse, tmp_path
):
    bodies = [log_line(make_event(ts=line_no)) for line_no in range(1, 301)]
    bodies[0], bodies[149], bodies[200], bodies[299] = (
        "cut off {",
        "[]",
        "",
        '{"ts": "x"}',
    )
    write(tmp_path / "logs/2024/12/large.json", "\r\n".join(bodies))
    (tmp_path / "logs/2024/packed.json.gz").write_bytes(
        gzip.compress(b"{}\n\nbroken\n")
    )
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    lines_df = feeds.read_lines(small_split_spark, str(tmp_path / "logs"))
    assert lines_df.rdd.getNumPartitions() > 10

    staging_table = loading.load_events(warehouse, lines_df, JSON_PATHS, "first")
    assert staging_table.read().count() == 296 + 1
    assert_same_rows(
        [
            (Path(row.file_path).name, row.line_no)
            for row in staging_table.read_quarantine().collect()
        ],
        [
            ("large.json", 1),
            ("large.json", 150),
            ("large.json", 300),
            ("packed.json.gz", 3),
        ],
    )


def test_song_files_at_any_depth_are_compacted(spark, warehouse, tmp_path):
    records = [song(song_id=f"S{index}") for index in range(12)]
    for index, record in enumerate(records):
        document = json.dumps({"extra": 1, **dict(reversed(record.items()))}, indent=2)
        write(
            tmp_path.joinpath("songs", *"ABC"[: index % 4], f"{index}.json"), document
        )
    write(tmp_path / "songs/A/two.json", "{}\n{}")

    documents_df = feeds.read_documents(spark, str(tmp_path / "songs"))
    staging_table = loading.load_songs(warehouse, documents_df, "first")
    assert_same_rows(
        staging_table.read().collect(), (record.values() for record in records)
    )
    assert len(staging_table.read().inputFiles()) == 1
    (rejected,) = staging_table.read_quarantine().collect()
    assert rejected.file_path.endswith("songs/A/two.json") and rejected.line_no == 1


def test_strict_load_writes_nothing_if_any_record_is_rejected(spark, warehouse):
    lines_df = make_lines_df(spark, "{}", "", "oops")
    with pytest.raises(RejectedRecordsError, match=r"1 row.*log\.json:3"):
        loading.load_events(warehouse, lines_df, JSON_PATHS, "first", strict=True)
    with pytest.raises(RejectedRecordsError):
        loading.load_songs(warehouse, lines_df.drop("line_no"), "first", strict=True)
    assert (
        not warehouse.table(STAGING_EVENTS).loads()
        + warehouse.table(STAGING_SONGS).loads()
    )

    staging_table = loading.load_events(
        warehouse, make_lines_df(spark, "{}", ""), JSON_PATHS, "first", strict=True
    )
    assert staging_table.read().count() == 1


def test_invalid_line_rejects_only_its_own_file(spark, warehouse):
    valid_df = make_lines_df(
        spark,
        log_line(make_event(userid=1)),
        " ",
        log_line(make_event(userid=1)),
        file_path="good",
    )
    invalid_df = make_lines_df(
        spark, log_line(make_event(userid=2)), "oops", "[]", file_path="bad"
    )
    for _ in range(2):
        audit_df = loading.load_whole_log_files(
            warehouse, valid_df.union(invalid_df), JSON_PATHS, "first"
        )
        assert_same_rows(
            audit_df.collect(),
            [("good", 3, 0, None, "loaded", 2), ("bad", 3, 2, 2, "failed", 0)],
        )
        assert [
            row.userid for row in warehouse.table(STAGING_EVENTS).read().collect()
        ] == [1, 1]


def test_numbers_in_string_column_preserve_original_formatting(spark):
    texts = [
        "1.50",
        "1e3",
        "12345678901234567890.123",
        "1e999",
        "-0",
        '[1.10,{"2":"3\\"4.0"},5]',
    ]
    rows = parse(
        spark, *(f'{{"real": 2.50, "text": {text}}}' for text in [*texts, '"1.0 <1>"'])
    )
    assert [row.text for row in rows] == [*texts, "1.0 <1>"]
    assert {row.real for row in rows} == {2.5}
