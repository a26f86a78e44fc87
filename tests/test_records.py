"""Tests for strict JSON parsing and type coercion. The malformed lines are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.samples import make_df
from threadloom import Field, LineTable, Profile
from threadloom.ingest.queries import ENGAGEMENT
from threadloom.ingest.records import parse_lines, read_records
from threadloom.ingest.reports import key_census
from threadloom.profiles import get_profile

FULL_PROFILE = get_profile("full", "submissions")

REJECT_REASONS = {
    '{"id":"a"}': None,
    ' \t{"id":"a"} \r': None,
    '{"id":""}': None,
    '{"id":0}': None,
    '{"id":null,"id":"last"}': None,
    '{"\\u0069d":"a"}': None,
    '{"id":"a","score":{"x":[1]},"broken":"yes"}': None,
    '{"id":"a","other":{"x":1,"x":2}}': None,
    '{"id":"a","score":{"x":1,"x":2}}': None,
    '{"id":"a","score":[{"y":{"x":1,"x":2}}],"title":"t"}': None,
    "": "blank",
    " \t\r": "blank",
    "\xa0": "malformed",
    '{"id":"a"': "malformed",
    '{"id":"a"}{"id":"b"}': "malformed",
    '{"id":"a"},{"id":"b"}': "malformed",
    '{"id":"a"},{"id":"b"}]}': "malformed",
    '{"id":"a"} trailing': "malformed",
    '{"id":"a"}]': "malformed",
    '{"id":"a",}': "malformed",
    "{'id':'a'}": "malformed",
    '{"id":"a","score":NaN}': "malformed",
    '{"id":"a","other":01}': "malformed",
    '{"id":"a","title":"raw\t,"score":1}': "malformed",
    '\ufeff{"id":"a"}': "malformed",
    '[{"id":"a"}]': "malformed",
    "null": "malformed",
    '""': "malformed",
    "5": "malformed",
    "{}": "missing_id",
    '{"ID":"a"}': "missing_id",
    '{"id":"first","id":null}': "missing_id",
    '{"inner":{"id":"a"}}': "missing_id",
}

# JSON text: (as bigint, as boolean, as string)
VALUES = {
    "12": (12, None, "12"),
    '"12"': (12, None, "12"),
    "12.0": (12, None, "12.0"),
    '"-12.00"': (-12, None, "-12.00"),
    "12.5": (None, None, "12.5"),
    '"1.2e1"': (12, None, "1.2e1"),
    '"1e-30"': (None, None, "1e-30"),
    '"12\\n"': (None, None, "12\n"),
    "1": (1, True, "1"),
    "1.0": (1, None, "1.0"),
    '"0"': (0, False, "0"),
    "2": (2, None, "2"),
    "true": (1, True, "true"),
    '"false"': (0, False, "false"),
    '"True"': (None, None, "True"),
    '""': (None, None, ""),
    "null": (None, None, None),
    "9223372036854775807": (2**63 - 1, None, "9223372036854775807"),
    "-9223372036854775808": (-(2**63), None, "-9223372036854775808"),
    "9223372036854775808": (None, None, "9223372036854775808"),
    "[1]": (None, None, "[1]"),
    '{"a":"é"}': (None, None, '{"a":"é"}'),
    '"\\u00e9\\ud83d\\ude42\\u0000"': (None, None, "é🙂\0"),
}


def make_lines_df(spark, lines):
    return make_df(
        spark, "dump_lines", [("a_comments.zst", *row) for row in enumerate(lines)]
    )


def parse(spark, lines, profile=FULL_PROFILE):
    return (
        parse_lines(make_lines_df(spark, lines), profile).orderBy("line_no").collect()
    )


def test_line_must_be_single_json_object_with_id(spark):
    rows = parse(spark, REJECT_REASONS)
    assert dict(zip(REJECT_REASONS, (row.reason for row in rows))) == REJECT_REASONS
    assert [row.line for row in rows] == [
        line if reason else None for line, reason in REJECT_REASONS.items()
    ]


def test_values_are_coerced_to_column_type_or_null(spark):
    rows = parse(
        spark, [f'{{"id":"a","score":{v},"hidden":{v},"title":{v}}}' for v in VALUES]
    )
    assert (
        dict(zip(VALUES, ((row.score, row.hidden, row.title) for row in rows)))
        == VALUES
    )


def test_numeric_coercion_preserves_precision(spark):
    numbers = ["9007199254740993.0", "12.0000000000000000001", "1e3", "1.5e300", "-0.0"]
    rows = parse(spark, [f'{{"id":"a","score":{number}}}' for number in numbers])
    assert [row.score for row in rows] == [9007199254740993, None, 1000, None, 0]


def test_accepts_lines_with_very_long_strings_and_numbers(spark):
    line = json.dumps({"id": "a", "selftext": "x" * 21_000_000, "score": 10**2000})
    [row] = parse(spark, [line])
    assert (row.reason, row.score) == (None, None) and len(row.selftext) == 21_000_000


def test_ids_are_always_prefixed_except_in_wide_profile(spark):
    lines = ['{"id":"t3_a"}', '{"id":7}', "{}"]
    assert [row.id for row in parse(spark, lines)] == ["t3_t3_a", "t3_7", None]
    wide_rows = parse(spark, lines, get_profile("wide", "submissions"))
    assert [(row.id, row.reason) for row in wide_rows] == [
        ("t3_a", None),
        ("7", None),
        (None, None),
    ]


def test_field_expressions_respect_json_types(spark):
    lines = [
        '{"id":"a","edited":"1600000000.0","gildings":{"gid_1":"3"},"all_awardings":[null,{}]}',
        '{"id":"b","edited":true,"gildings":"{\\"gid_1\\":3}","all_awardings":"[1]"}',
    ]
    rows = parse(spark, lines, ENGAGEMENT)
    assert [(r.edited_utc, r.gid_1, r.n_awards) for r in rows] == [
        (1600000000, 3, 2),
        (None, None, 0),
    ]


@pytest.mark.parametrize("names", [["id", "ID"], ["line"]])
def test_rejects_conflicting_column_names(names):
    with pytest.raises(ValueError, match="column names"):
        Profile("mine", "comments", [Field(name) for name in names])


def test_key_census_uses_last_value_of_duplicate_keys(spark):
    lines = [
        '{"id":null,"x":1,"id":"a","x":"1","created_utc":"5","y":{"z":1,"z":2}}',
        '{"id":"a","id":null}',
    ]
    key_stats_df = key_census(LineTable(make_lines_df(spark, lines)))
    key_types = [
        ("id", "string"),
        ("x", "string"),
        ("created_utc", "string"),
        ("y", "object"),
    ]
    assert_same_rows(
        key_stats_df, [("comments", "1970", *pair, 1, 1.0) for pair in key_types]
    )


def test_each_line_is_parsed_once(spark):
    records_df = read_records(
        spark.range(3).selectExpr("'f' file", "id line_no", "string(id) line"),
        FULL_PROFILE,
    )
    assert (
        records_df._jdf.queryExecution().optimizedPlan().toString().count("Generate")
        == 1
    )


values = st.none() | st.booleans() | st.integers() | st.text('01.-e"\\é }', max_size=4)
objects = st.dictionaries(
    st.sampled_from([*FULL_PROFILE.columns, "other"]), values | st.lists(values)
)


@st.composite
def damaged_lines(draw):
    line = json.dumps({"id": "a", **draw(objects)}, ensure_ascii=draw(st.booleans()))
    pos = draw(st.integers(0, len(line)))
    junk = draw(st.text('{}[]",: \\', max_size=2))
    return draw(
        st.sampled_from([line, line[:pos], line + junk, line[:pos] + junk + line[pos:]])
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_lines(), min_size=30, max_size=30))
def test_records_match_reference_json_parser(spark, lines):
    expected = [
        tuple(row.values()) for row in brute_force.parse_typed_rows(lines, FULL_PROFILE)
    ]
    assert_same_rows(
        read_records(make_lines_df(spark, lines), FULL_PROFILE).select(
            *FULL_PROFILE.columns
        ),
        expected,
    )


def test_string_columns_preserve_number_formatting(spark):
    values = [
        "9007199254740993.0",
        "1e400",
        "-12.50",
        '{"a":[1.10,"\\"2.0",3]}',
        '"1.0 \\"x"',
    ]
    lines = [f'{{"id":12345678.0,"score":7.0,"title":{value}}}' for value in values]
    result_df = read_records(make_lines_df(spark, lines), FULL_PROFILE).select(
        "id", "score", "title"
    )
    assert_same_rows(
        result_df, [("t3_12345678.0", 7, title) for title in [*values[:-1], '1.0 "x']]
    )


def test_deeply_nested_unused_key_does_not_drop_record(spark):
    lines = [
        f'{{"x":{"[" * depth}{"]" * depth},"id":"a","score":1}}'
        for depth in (999, 50_000)
    ]
    result_df = read_records(make_lines_df(spark, lines), FULL_PROFILE).select(
        "id", "score"
    )
    assert_same_rows(result_df, [("t3_a", 1)] * 2)
