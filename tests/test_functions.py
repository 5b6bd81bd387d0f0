"""Edge-case tests for column expressions. All lines are synthetic, some deliberately malformed."""

import time
from datetime import datetime, timedelta
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st

from logstrata.functions import addresses, log_format, sizes, text, times, urls
from logstrata.website import SHOP
from tests import naive
from tests.awkward import DST_GAP_TIME
from tests.support import evaluate, make_log_line, read_table_rows

parse_all_fields = partial(log_format.line_fields, names=log_format.LINE_GROUPS)

DELIMITERS = [" - - [", '] "', " ", " ", "/", '" ', " ", ' "', '" "', '"']
NOISE_STRATEGY = st.lists(
    st.sampled_from([*DELIMITERS, "x", "]", "\\", "$1", "ü", "\u2028"]), max_size=2
)


@st.composite
def confusing_lines(draw) -> str:
    """Generate a line with the log format's delimiters in order and extra ones inside fields."""
    return "".join(
        "".join(draw(NOISE_STRATEGY | st.just(["x"]))) + delimiter
        for delimiter in DELIMITERS
    )


def assert_evaluates_to(
    spark, expression, expected: dict, input_type: str = "string"
) -> None:
    assert evaluate(spark, expression, expected, input_type) == expected


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(confusing_lines(), min_size=20, max_size=40))
def test_linear_regex_extracts_same_fields_as_lazy_regex(spark, lines):
    assert_evaluates_to(
        spark,
        parse_all_fields,
        {line: list(naive.fields(line).values()) for line in lines},
    )


def test_parser_avoids_catastrophic_backtracking(spark):
    line = '1.2.3.4 - - [t] "GET ' + 'a/b c" ' * 20_000
    start_time = time.monotonic()
    assert_evaluates_to(spark, parse_all_fields, {line: [""] * 9})
    assert time.monotonic() - start_time < 30


def test_parses_long_url_without_truncation(spark):
    url = "/" + "ü" * 500_000
    (fields,) = evaluate(spark, parse_all_fields, [make_log_line(url=url)]).values()
    assert fields[3] == url


def test_bytes_to_kb_rounds_half_up_and_returns_null_for_non_numeric(spark):
    numeric_cases = {
        "0": 0.0,
        "128": 0.13,
        "384": 0.38,
        "30577": 29.86,
        str(2**33): 8388608.0,
    }
    assert_evaluates_to(
        spark,
        sizes.bytes_to_kb,
        numeric_cases | dict.fromkeys(["-", "", "NaN", "1d", "1 2", None]),
    )


def test_parse_log_time_accepts_only_valid_timestamps_in_strict_format(spark):
    expected = {
        "29/Feb/2024:23:59:59 +0330": datetime(2024, 2, 29, 23, 59, 59),
        "10/MAR/2024:02:30:00": DST_GAP_TIME,
        "29/Feb/2023:01:00:00 +0000": None,
        "4/Mar/2024:01:00:00 +0000": None,
        "04/Mar/2024:010:00:00 +0000": None,
        "04/Mar/2024:24:00:00 +0000": None,
        "04/Mar/2024:01:00:60 +0000": None,
        "04/Mar/0000:01:00:00 +0000": None,
        "Mar/04/2024:01:00:00 +0000": None,
        "04/Mar/2024:01:00:00\n": None,
    }
    assert_evaluates_to(spark, times.parse_log_time, expected)


def test_offset_minutes_accepts_up_to_eighteen_hours(spark):
    invalid_cases = dict.fromkeys(
        ["t +1801", "t +0060", "t  +0100", "+0100", "t +0100 "]
    )
    assert_evaluates_to(
        spark,
        times.offset_minutes,
        {"t +0330": 210, " -0001": -1, "t -1800": -1080} | invalid_cases,
    )


def test_extracts_timestamp_from_first_brackets(spark, awkward_dir):
    lines = [row["value"] for row in read_table_rows(awkward_dir, "access_lines")]
    lines += [
        "] [04/Mar/2024:01:00:00 -0130]",
        "04/Mar/2024:01:00:00 +0000]",
        f"[{make_log_line()}",
    ]
    assert_evaluates_to(
        spark,
        lambda line: times.from_epoch_seconds(
            times.parse_utc_epoch_seconds(times.extract_bracketed_timestamp(line))
        ),
        {line: naive.parse_utc_timestamp(line) for line in lines},
    )


def test_hour_functions_handle_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        DST_GAP_TIME,
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    expected = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(hours=1) for ts in timestamps
    }
    assert_evaluates_to(spark, times.hour_number, expected, "timestamp_ntz")
    assert_evaluates_to(
        spark,
        times.day_hour,
        {DST_GAP_TIME: "2024-03-10 2", None: None},
        "timestamp_ntz",
    )


def test_tidy_strips_only_ascii_whitespace(spark):
    assert_evaluates_to(
        spark,
        text.tidy,
        {" \ta b\r\n": "a b", " ": None, "": None, "\xa0a\x01": "\xa0a\x01"},
    )


def test_strip_punctuation_preserves_slashes_and_plus_signs(spark):
    assert_evaluates_to(
        spark,
        urls.strip_punctuation,
        {"a!\"#$%&'()*+,-./:;<=>?@[]|_~ü": "a!'()*+/:;<>@[]_~ü"},
    )


def test_section_returns_first_path_segment(spark):
    assert_evaluates_to(
        spark,
        urls.section,
        {"/": "", "/a": "a", "/a/b": "a", "//a": "", "a/b": None, "": None},
    )


def test_host_returns_normalized_hostname(spark):
    expected = {
        "HTTP://WWW.A.example:80/": "a.example",
        "a://www.www.b?c": "www.b",
        "1://a": "",
    }
    assert_evaluates_to(spark, urls.host, expected)


def test_lookalike_hosts_are_external(spark):
    non_external_cases = dict.fromkeys(
        ["https://shop.example", "HTTPS://Shop.Example/a", "NA"], False
    )
    external_cases = dict.fromkeys(
        ["https://shop.example.test/", "https://shopxexample/"], True
    )
    assert_evaluates_to(
        spark,
        partial(urls.is_outside_link, site=SHOP),
        non_external_cases | external_cases,
    )


def test_form_values_are_decoded_strictly(spark):
    valid_cases = {
        "a+b%20c": "a b c",
        "%C3%A4ü": "äü",
        "%ef%bf%bd": "\ufffd",
        "%2541": "%41",
    }
    assert_evaluates_to(
        spark,
        urls.decode_form_value,
        valid_cases | dict.fromkeys(["%", "%-1", "%C3", "%ED%A0%80"]),
    )


def test_converts_ipv4_addresses_to_integers(spark):
    valid_cases = {"0.0.1.2": 258, "255.255.255.255": 2**32 - 1, "000.0.0.010": 10}
    invalid_cases = dict.fromkeys(
        ["1.2.3.256", "1.2.3", " 1.2.3.4", "1.2.3.4\n", "::1", None]
    )
    assert_evaluates_to(spark, addresses.ipv4_number, valid_cases | invalid_cases)


def test_mask_address_keeps_only_ipv4_network_prefix(spark):
    assert_evaluates_to(
        spark, addresses.mask_address, {"1.2.3.44": "1.2.3.0", "::1": None, "NA": None}
    )
