"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from patentloom.operators.relational.joins import HotKeys
from patentloom.queries import all_queries
from tests.support import data_dir, session_conf


def capture_explain_output(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_query_plan(spark, name):
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return capture_explain_output(all_queries()[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "clean_patents",
        "inventor_names",
        "inventor_modal_country",
        "patent_details",
        "patent_count_cube",
        "subclass_cooccurrence",
        "synth_company_links",
        "section_keywords",
        "emerging_terms",
        "run_named_queries",
        "dashboard_snapshot",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(spark, name)
    )


@pytest.mark.parametrize("name", ["term_counts", "tfidf_weights", "top_document_terms"])
def test_per_document_queries_require_no_shuffle_and_tokenise_once(spark, name):
    plan = get_query_plan(spark, name)
    assert "ENSURE_REQUIREMENTS" not in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name", ["inventor_links", "company_links", "clean_cpc", "cpc_section_trend"]
)
def test_link_queries_prune_patent_text_columns(spark, name):
    assert not re.search("ReadSchema: .*(title|abstract)", get_query_plan(spark, name))


def test_year_filter_is_pushed_down_to_scan(spark):
    assert "GreaterThanOrEqual(patent_date,2020-01-01)" in get_query_plan(
        spark, "clean_patents"
    )


@pytest.mark.parametrize("name", ["top_inventors", "top_countries", "recent_patents"])
def test_top_n_queries_avoid_global_sort(spark, name):
    plan = get_query_plan(spark, name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_country_leaderboard_applies_group_limit_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(spark, "country_leaderboard")
    )


@pytest.mark.parametrize(
    ("name", "joins"), [("read_zipped_tsv", 0), ("conform_feed_columns", 1)]
)
def test_raw_lines_are_shuffled_at_most_once(spark, as_if_large, name, joins):
    plan = get_query_plan(spark, name)
    assert (plan.count("Join "), plan.count("Exchange ")) == (joins, 2 * joins)


@pytest.mark.parametrize(
    "name",
    [
        "patent_details",
        "inventor_modal_country",
        "conform_feed_columns",
        "top_countries",
    ],
)
def test_hot_key_detection_does_not_recompute_shuffles(
    spark, as_if_large, monkeypatch, name
):
    input_plans = []
    original_largest_shares = HotKeys._largest_shares

    def spy_largest_shares(hot_keys, digest):
        input_plans.append(capture_explain_output(hot_keys._rows))
        return original_largest_shares(hot_keys, digest)

    monkeypatch.setattr(HotKeys, "_largest_shares", spy_largest_shares)
    get_query_plan(spark, name)
    assert input_plans and not any("Exchange" in plan for plan in input_plans)
