"""Tests for the log amplifier. All template lines are synthetic."""

from collections import Counter

import pytest

from logstrata import schemas
from logstrata.operators.amplify import amplify
from logstrata.plans.amplifier import amplify_log
from logstrata.reports.direct import count_lines_by_hour
from logstrata.sources.log_files import read_lines
from tests import naive
from tests.support import (
    time_at,
    collect_dicts,
    frame,
    make_log_line,
    add_row_numbers,
    collect_sorted_tuples,
)

# The URL contains the day, octet and method to verify that replacing them leaves the URL intact.
URL = "/04/255/GET"
TIME = time_at(hours=23)


def template(spark, values):
    rows = add_row_numbers(({"value": value} for value in values), "line_no")
    return frame(spark, rows, schemas.TABLES["template_lines"])


def test_rules_change_only_target_fields_with_uniform_distribution(spark):
    rows = collect_sorted_tuples(
        amplify(
            template(spark, [make_log_line("10.4.255.255", TIME, url=URL)] * 330), 200
        )
    )
    assert [row[:2] for row in rows] == [
        (p, n) for p in range(1, 201) for n in range(330)
    ]
    hours = Counter()
    days = Counter()
    octets = Counter()
    for _, line_no, value in rows:
        is_ninth, is_tenth, is_eleventh = (
            line_no < 300 and (line_no + 1) % n == 0 for n in (9, 10, 11)
        )
        fields = naive.fields(value)
        time = naive.parse_local_timestamp(fields["datetime"])
        octet = int(fields["client_ip"].split(".")[3])
        assert value == make_log_line(
            f"10.4.255.{octet if is_tenth else 255}",
            TIME.replace(
                hour=time.hour if is_ninth or is_tenth else 23,
                day=time.day if is_eleventh else 4,
            ),
            "POST" if is_ninth else "GET",
            URL,
        )
        hours[time.hour] += is_ninth or is_tenth
        days[time.day] += is_eleventh
        octets[octet] += is_tenth
    for observed, expected_values in (
        (+hours, range(12)),
        (+days, range(10, 32)),
        (+octets, range(255)),
    ):
        assert sorted(observed) == list(expected_values)
        mean = observed.total() / len(expected_values)
        chi_squared = sum((count - mean) ** 2 / mean for count in observed.values())
        assert (
            chi_squared < len(expected_values) + 5 * (2 * len(expected_values)) ** 0.5
        )


def test_lines_without_target_fields_are_unchanged(spark):
    values = ["", "$1 \\ [warn] reopening", "2001:db8::1 - - [-]"] * 40
    rows = collect_sorted_tuples(amplify(template(spark, values), 1))
    assert [value for _, _, value in rows] == values


def test_output_depends_on_seed_but_not_partitioning(spark):
    template_df = template(spark, [make_log_line()] * 40)
    rows = collect_sorted_tuples(amplify(template_df, 5, seed=1))
    assert collect_sorted_tuples(amplify(template_df.repartition(3), 5, seed=1)) == rows
    assert collect_sorted_tuples(amplify(template_df, 5, seed=2)) != rows


def test_rejects_zero_passes(spark):
    with pytest.raises(ValueError):
        amplify(template(spark, []), 0)


def test_each_run_appends_lines_readable_by_raw_layer(spark, awkward_dir, tmp_path):
    run_dfs = [
        amplify_log(spark, awkward_dir, str(tmp_path), seed=seed) for seed in (1, 2)
    ]
    written_rows = collect_sorted_tuples(read_lines(spark, str(tmp_path / "logs")))
    assert len(written_rows) == 2 * 1000 * 40
    assert written_rows == collect_sorted_tuples(
        run_dfs[0].union(run_dfs[1]).select("value")
    )


def test_amplified_lines_are_well_formed_and_cover_all_sampled_hours(spark):
    lines_df = amplify(template(spark, [make_log_line()] * 110), 3000)
    report = collect_dicts(count_lines_by_hour(lines_df))
    expected_hours = {
        f"2024-03-{day:02d} {hour}" for day in (4, *range(10, 32)) for hour in range(12)
    }
    assert {row["day_hour"] for row in report} == expected_hours
    for row in report:
        assert (
            row["no_of_clients"]
            == row["count_of_records"]
            == row["no_get"] + row["no_post"]
        )
