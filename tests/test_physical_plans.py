"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest

from tests.support import data_dir, physical_plan
from txflow.catalog import all_queries
from txflow.records import cards, is_accepted, retail, trips
from txflow.sources.tables import read_table
from txflow.streaming.card_enrich import enrich


@pytest.fixture
def plan_of(spark):
    return lambda name: physical_plan(all_queries()[name](spark, data_dir("sf0.001")))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("retail_high_value_total")
    assert "GreaterThan(tran_amount,100.0)" in plan
    assert "ReadSchema: struct<tran_amount:double>" in plan


@pytest.mark.parametrize(
    "name", ["file_first_lines", "card_top_accounts_by_month", "subject_top_students"]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "greet_names",
        "student_descriptions",
        "retail_high_value",
        "top_chars_per_document",
    ],
)
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    ("table", "parse"),
    [
        ("card_messages", cards.parse_messages),
        ("retail_lines", retail.parse_clean),
        ("retail_lines", retail.parse_verbatim),
    ],
)
def test_parser_splits_once_without_python_udfs(spark, table, parse):
    plan = physical_plan(
        parse(read_table(spark, data_dir("sf0.001"), table)).filter(is_accepted())
    )
    assert plan.count("split(") == 1
    assert "Python" not in plan


def test_trip_parser_evaluates_regex_once(spark):
    plan = physical_plan(
        trips.parse_trips(read_table(spark, data_dir("sf0.001"), "taxi_lines"))
    )
    assert plan.count("regexp_extract(") == 1


def test_typical_amounts_are_formatted_with_codegen(spark):
    messages_df = read_table(spark, data_dir("sf0.001"), "card_messages")
    plan_nodes = physical_plan(enrich(cards.parse_transactions(messages_df))).split(
        "\n\n"
    )
    fast_path, fallback = (node for node in plan_nodes if "Transaction(" in node)
    assert "Project [codegen id" in fast_path and "java_method" not in fast_path
    assert "java_method" in fallback
