"""Value-level tests for column expressions. Malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from talentlake.functions.json import (
    extract_leaf_fields,
    parse_object,
    parse_value,
    text_at,
)
from talentlake.functions.numbers import (
    floor_div,
    to_double,
    to_int,
    written_amount,
    years_of_experience,
)
from talentlake.functions.text import answer_list, fingerprint, folded, words
from talentlake.functions.times import (
    resolve_collection_date,
    collection_day,
    format_iso_timestamp,
    to_instant,
    utc_date,
)
from talentlake.sources.parquet import create_small_df
from tests.support import assert_rows


def assert_function_outputs(spark, function, cases: dict) -> None:
    input_df = create_small_df(spark, list(zip(cases)), "text string")
    assert_rows(input_df.select("text", function(F.col("text"))), cases.items())


def test_folded_lowercases_and_trims_only_ascii_spaces(spark):
    assert_function_outputs(
        spark, folded, {" ÉCOLE ": "école", "\tA\xa0": "\ta\xa0", "  ": "", None: None}
    )


def test_words_tokenizes_letters_digits_and_symbols(spark):
    assert_function_outputs(
        spark,
        words,
        {"C++/C#, déjà-vu_3": ["C++", "C#", "déjà", "vu", "3"], "…": [], None: None},
    )


def test_answer_list_drops_blanks_na_and_duplicates(spark):
    assert_function_outputs(
        spark, answer_list, {"Go; SQL ;;go;NA": ["go", "sql"], "NA": [], None: []}
    )


def test_fingerprints_are_distinct_and_at_most_32_bytes(spark):
    texts = ["", "a", "a" * 31, "a" * 32, "a" * 50_000, "a" * 50_000 + "b"]
    df = create_small_df(spark, list(zip(texts)), "text string")
    fingerprints = [bytes(row[0]) for row in df.select(fingerprint("text")).collect()]
    assert len(set(fingerprints)) == len(texts)
    assert max(map(len, fingerprints)) == 32


def test_to_double_parses_only_numeric_strings(spark):
    valid = {
        " 12 ": 12.0,
        "\t-1.5e3\n": -1500.0,
        "+.5": 0.5,
        "7.": 7.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    assert_function_outputs(
        spark,
        to_double,
        {
            **valid,
            **dict.fromkeys(
                ["450d", "1f", "0x1p3", "45k", "52,000", "NA", ".", "", None]
            ),
        },
    )


def test_written_amount_parses_thousands_separators_and_k_suffix(spark):
    valid = {
        "52,000": 52000.0,
        " 1,234,567.5 ": 1234567.5,
        "45k": 45000.0,
        "37.5K": 37500.0,
        "4e4": 40000.0,
    }
    assert_function_outputs(
        spark,
        written_amount,
        {**valid, **dict.fromkeys(["52,00", "5200,000", "k", "45kk", "NA", None])},
    )


def test_to_int_parses_only_32_bit_integers(spark):
    assert_function_outputs(
        spark,
        to_int,
        {
            " 12 ": 12,
            "-3": -3,
            **dict.fromkeys(["12.0", "1e3", "NA", "3000000000", "", None]),
        },
    )


def test_years_of_experience(spark):
    assert_function_outputs(
        spark,
        years_of_experience,
        {"7": 7, "Under 1 year": 0, "Over 50 years": 51, "100": None, "7\n": None},
    )


def test_floor_div_is_exact_for_negative_and_large_numbers(spark):
    assert_function_outputs(
        spark,
        lambda text: floor_div(text.cast("bigint"), 10),
        {str(n): n // 10 for n in (-1, 19, 2**62 + 9)},
    )


def test_timestamps_without_offset_are_parsed_as_utc(spark):
    equivalent = [
        "2025-05-05T08:30:00Z",
        "2025-05-05T10:30:00+02:00",
        "2025-05-05 08:30",
        " 2025-05-05T03:30-0500 ",
    ]
    invalid = [
        "unknown",
        "2025",
        "08:30",
        "2025-02-30T00:00:00Z",
        "2025-13-40T25:61:00Z",
        "now",
        "",
        None,
    ]
    cases = {
        **dict.fromkeys(equivalent, datetime(2025, 5, 5, 8, 30)),
        **dict.fromkeys(invalid),
        "2025-05-05": datetime(2025, 5, 5),
        "2025-09-28T03:00:00.000123": datetime(2025, 9, 28, 3, 0, 0, 123),
    }
    assert_function_outputs(spark, to_instant, cases)


def test_iso_timestamp_round_trips_across_dst_transition(spark):
    # DST ends between these instants, so both have the same local time in the session time zone.
    instants = [datetime(2025, 4, 5, 13, 30, 0, 7), datetime(2025, 4, 5, 14, 30, 0, 7)]
    assert_function_outputs(
        spark,
        lambda text: to_instant(format_iso_timestamp(to_instant(text))),
        {instant.isoformat(): instant for instant in instants},
    )


def test_utc_date_uses_utc_day_boundaries(spark):
    cases = {
        "2025-05-05T23:59:59Z": date(2025, 5, 5),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_function_outputs(spark, lambda text: utc_date(to_instant(text)), cases)


def test_collection_day_returns_null_for_invalid_dates(spark):
    assert_function_outputs(
        spark,
        collection_day,
        {"20240229": date(2024, 2, 29), **dict.fromkeys(["20250229", "2025011", "x"])},
    )


@pytest.mark.parametrize("text", ["2025-07-14", "20250230", "../20250714"])
def test_resolve_collection_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        resolve_collection_date(text)


def test_parse_object_accepts_only_strict_json_objects(spark):
    valid = {
        '{"a": 12}': "12",
        '{"a": "x", "a": "y"}': "y",
        '{"a": {"b": [true]}}': '{"b":[true]}',
        ' {"a": ""}\n': "",
    }
    invalid = ['{"a": 1} x', '{"a": 1}, {"a": 2}', '{"a": 1}]', "{'a': 1}"]
    invalid += ['[{"a": 1}]', '{"a": 1, "b": NaN}', '{"a": 1']
    assert_function_outputs(
        spark,
        lambda text: parse_object(text, "a string")["a"],
        {**valid, **dict.fromkeys(invalid)},
    )


def test_json_parsers_reject_input_that_closes_wrapper_array(spark):
    # Synthetic inputs: arrays missing the opening bracket, and trailing text after a closing bracket.
    invalid = [
        '{"a":"1"},{"a":"2"}]',
        '{"a":"3"},null] junk',
        '{"results":[{"id":"1"}]},{"results":[]}]',
        "1,{}]",
    ]
    assert_function_outputs(
        spark,
        lambda text: parse_object(text, "a string").isNull(),
        dict.fromkeys(invalid, True),
    )
    assert_function_outputs(
        spark, lambda text: parse_value(text).isNull(), dict.fromkeys(invalid, True)
    )


def test_extract_leaf_fields_handles_deep_nesting_and_preserves_arrays(spark):
    nested = {"leaf": 1}
    for _ in range(30):
        nested = {"n": nested}
    fields = {
        **nested,
        "list": [{"x": 1}],
        "none": None,
        "empty": {},
        "text": '{"x": 1}',
        "a.'\"?": {"b": False},
    }
    record_df = spark.range(1).select(
        parse_value(F.lit(json.dumps(fields))).alias("record")
    )
    paths = [
        tuple(path)
        for path in record_df.select(
            extract_leaf_fields(F.col("record"))["path"]
        ).first()[0]
    ]
    values = record_df.select(
        *[text_at(F.col("record"), path) for path in paths]
    ).first()
    assert dict(zip(paths, values)) == {
        ("n",) * 30 + ("leaf",): "1",
        ("list",): '[{"x":1}]',
        ("none",): None,
        ("text",): '{"x": 1}',
        ("a.'\"?", "b"): "false",
    }
