"""Physical plans stay distributed: no Python in the hot path, one scan per landed table."""

from __future__ import annotations

import re

import pytest

from minileague.functions import starters
from minileague.operators.validation import key_violations
from minileague.plans import league as league_plans
from minileague.plans import reports, squads, standings
from minileague.plans.league import League
from tests.conftest import assert_same_rows, data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def league(spark):
    return League.from_folder(spark, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda lg: lg.player_info,
        lambda lg: lg.labelled_picks,
        lambda lg: standings.season_standings(lg, 2),
        lambda lg: standings.standings_all_gameweeks(lg),
        lambda lg: reports.mean_points(lg, "web_name"),
    ],
)
def test_no_python_evaluation(league, build):
    text = plan_text(build(league))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", text)


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_squad_pages_are_scanned_once(league):
    """Choosing pages reads them once; reports then start from the stored choice."""
    text = formatted(league.chosen_pages)
    scans = set(re.findall(r"\((\d+)\) Scan parquet[^\n]*\n(?:[^\n]*\n){0,3}?Location: [^\n]*entry_pages", text))
    assert len(scans) == 1
    assert text.count("from_json") <= 2  # named in the operator's arguments and in its summary
    assert "entry_pages" not in formatted(league.player_info)


def test_scan_prunes_columns(league):
    text = plan_text(league.chosen_pages)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text)
    assert schema is not None
    assert "fetch_id" in schema.group(1) and "body" in schema.group(1)


def test_breakdown_top_k_is_one_operator(league):
    text = reports.mean_points(league, "web_name")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text


def test_table_gaps_never_window_over_managers(league):
    """The only single-partition window runs over distinct totals, not manager rows."""
    df = standings.season_standings(league, 2)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # Every window in the plan is fed by the aggregate over distinct totals.
    for block in text.split("Window [")[1:]:
        assert "_first" in block.split("\n")[0] or "total" in block.split("\n")[0]


def test_breakdowns_start_from_shared_totals(league):
    totals = league.starter_totals.collect()
    plain = league.labelled_picks.where(starters())
    assert sum(row.picks for row in totals) == plain.count()
    assert len(totals) == plain.select("gw", "web_name", "element_type", "team", "against").distinct().count()


@pytest.mark.parametrize("build", [lambda lg: lg.picks, squads.player_ownership])
def test_only_pages_naming_a_player_twice_are_checked_for_repeated_keys(spark, monkeypatch, build):
    keys, checked = ["gw", "ent_id", "el_id"], []

    def check(df, columns):
        if columns == keys:
            checked.append(df)
        return key_violations(df, columns)

    monkeypatch.setattr(league_plans, "key_violations", check)
    league = League.from_folder(spark, data_dir("sf0.001"))
    build(league)
    repeated = key_violations(league.pick_candidates, keys)
    pages = repeated.select("gw", "ent_id").distinct()
    assert [df.count() for df in checked] == [league.pick_candidates.join(pages, ["gw", "ent_id"]).count()]
    assert_same_rows(league.pick_violations.collect(), repeated.collect())
