import datetime
import decimal

import pytest

from tests.helpers import NOTE, create_df, collect_rows
from vectorload import SchemaMismatchError, UnsupportedTypeError, define_class
from vectorload.functions.faults import ERRORS_COLUMN, HAS_ERRORS_COLUMN
from vectorload.operators.conform import conform
from vectorload.options import Roles

SHELF = define_class(
    "Shelf", books=[{"pages": "int", "author": {"name": "text", "age": "int"}}]
)


def test_column_matching_ignores_order_and_case(spark):
    conformed_df = conform(
        create_df(spark, [(3, "a")], "STARS tinyint, Title string"), NOTE
    )
    assert conformed_df.dtypes[:2] == [("title", "string"), ("stars", "int")]
    assert collect_rows(conformed_df) == [("a", 3, [], False)]


def test_matches_nested_fields_by_name_and_preserves_nulls(spark):
    df = create_df(
        spark,
        [([((40, "x"), 7), None, (None, None)],), (None,)],
        "books array<struct<AUTHOR struct<age bigint, Name string>, pages smallint>>",
    )
    expected_books = [
        {"pages": 7, "author": {"name": "x", "age": 40}},
        None,
        {"pages": None, "author": None},
    ]
    assert collect_rows(conform(df, SHELF), "books") == [(None,), (expected_books,)]


@pytest.mark.parametrize(
    ("definition", "schema", "named"),
    [
        (
            NOTE,
            "title string, stars int, rank int, by string",
            "extra columns: rank, by",
        ),
        (NOTE, "title string", "missing columns: stars"),
        (NOTE, "title string, TITLE string, stars int", "repeated columns: title"),
        (
            SHELF,
            "books array<struct<pages int, author struct<name string>>>",
            r"books\[\].author.age",
        ),
    ],
)
def test_schema_mismatch_error_lists_mismatched_columns(
    spark, definition, schema, named
):
    with pytest.raises(SchemaMismatchError, match=named):
        conform(spark.createDataFrame([], schema), definition)


def test_passthrough_column_is_preserved_and_required(spark):
    roles = Roles(keep=("seq",))
    assert (
        "seq"
        in conform(
            create_df(spark, [], "title string, stars int, seq int"), NOTE, roles
        ).columns
    )
    with pytest.raises(SchemaMismatchError, match="missing columns: seq"):
        conform(create_df(spark, [], "title string, stars int"), NOTE, roles)


@pytest.mark.parametrize(
    ("class_type", "given", "wanted"),
    [
        ("int", "string", "int"),
        ("text", "map<string,string>", "string"),
        ("text", "binary", "string"),
        ("date", "string", "date"),
        ("boolean", "int", "boolean"),
        ("number[]", "double", "array<double>"),
        ("number[]", "array<array<double>>", "double"),
        ("number", "interval day", "double"),
    ],
)
def test_unsupported_type_error_reports_column_and_expected_type(
    spark, class_type, given, wanted
):
    with pytest.raises(
        UnsupportedTypeError, match=f"Column value.* convert it to {wanted}"
    ):
        conform(
            spark.createDataFrame([], f"value {given}"),
            define_class("C", value=class_type),
        )


def test_widening_casts(spark):
    definition = define_class(
        "C", f="number", d="number", t="date", n="text", b="blob", v="int[]"
    )
    df = create_df(
        spark,
        [
            (
                0.01,
                decimal.Decimal("1.50"),
                datetime.datetime(1969, 12, 31, 23),
                7,
                b"\xff" * 60,
                [1],
            )
        ],
        "f float, d decimal(3,2), t timestamp_ntz, n bigint, b binary, v array<bigint>",
    )
    assert collect_rows(conform(df, definition)) == [
        (
            0.009999999776482582,
            1.5,
            datetime.date(1969, 12, 31),
            "7",
            "/" * 80,
            [1],
            [],
            False,
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_overflow_is_flagged_at_any_depth_without_wraparound(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    definition = define_class("C", n="int", deep=[{"n": "int[]"}])
    df = create_df(
        session,
        [(2**31 - 1, None), (2**31, [([None],)]), (None, [None, ([1, -(2**31) - 1],)])],
        "n bigint, deep array<struct<n array<bigint>>>",
    )
    assert collect_rows(
        conform(df, definition), "n", f"{ERRORS_COLUMN}.column_name", HAS_ERRORS_COLUMN
    ) == [
        (2**31 - 1, [], False),
        (None, ["deep"], True),
        (None, ["n"], True),
    ]
