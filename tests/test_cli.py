"""Test the command-line interface."""

from datetime import date

import pytest

from starloom.cli import parse_arguments, run
from starloom.jobs import JOBS
from tests.support import assert_matches_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_derived_from_job_parameters():
    args = parse_arguments(["low_review_risk", "raw", "--cutoff", "2018-01-01"])
    assert args.cutoff == date(2018, 1, 1)
    for invalid_argv in (
        ["orphan_items", "raw", "--target", "t"],
        ["dim_date", "raw", "--database", "d"],
    ):
        with pytest.raises(SystemExit):
            parse_arguments(invalid_argv)


def test_full_refresh_registers_queryable_tables(spark, sample, tmp_path):
    options = [
        "--target",
        f"{tmp_path}/star",
        "--database",
        "shop",
        "--output",
        f"{tmp_path}/out",
    ]
    run(spark, parse_arguments(["full_refresh", sample, *options]))
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), "full_refresh", sample)
    assert_matches_sql(
        spark.sql("SELECT * FROM shop.fact_orders"), "fact_orders", sample
    )
