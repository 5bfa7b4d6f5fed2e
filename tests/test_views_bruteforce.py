"""Serving views against a brute-force pandas computation over the same league table."""

import math

import pytest

from playvalue.constants import FLOOR_MIN_POSS
from playvalue.operators import views
from playvalue.plans import jobs


@pytest.fixture(scope="module")
def table(spark, sf001):
    return jobs._lt(spark, sf001).toPandas()


def test_metric_ranges_season_profile(spark, sf001, table):
    got = {r.metric: r for r in jobs.metric_ranges(spark, sf001).collect()}
    assert len(got) == 42
    for label, kind, group in views.shaded_metrics():
        col = table[label]
        if kind == "prf":
            mask = col.notna()
        else:
            mask = col.notna() & (table["Possessions"] >= FLOOR_MIN_POSS)
            if kind == "rortg":
                mask &= table[f"{group} Plays/g"] >= 5
        vals = col[mask]
        assert got[label].n_rows == len(vals), label
        if len(vals):
            assert got[label].min_value == pytest.approx(vals.min())
            assert got[label].max_value == pytest.approx(vals.max())
        else:
            assert got[label].min_value is None


def test_heat_score_laws(spark, sf001):
    for r in jobs.heat_scores(spark, sf001).collect():
        if r.score is None:
            continue
        kind = "prf" if " PRF/" in r.metric else "other"
        if kind == "prf":
            assert 0.0 <= r.score <= 1.0
        else:
            assert -1.0 <= r.score <= 1.0
            assert math.copysign(1, r.score) == math.copysign(1, r.value) or r.value == 0


def test_best_seasons_and_peaks(spark, sf001, table):
    value = "Total PC/g (floor raising adj.)"
    regular = table[(table["Season type"] == "Regular Season") & table[value].notna()]
    expected = {}
    for pid, grp in regular.groupby("player_id"):
        vals = sorted(grp[value], reverse=True)
        expected[pid] = (len(vals), vals[:15], sum(vals[:5]) / min(5, len(vals)))
    best = {r.player_id: r for r in jobs.best_seasons(spark, sf001).collect()}
    assert set(best) == set(expected)
    for pid, (n, top, _) in expected.items():
        row = best[pid]
        assert row.n_seasons == n
        got = [row[f"best_{i}"] for i in range(1, 16)]
        assert got[:len(top)] == pytest.approx(top)
        assert all(v is None for v in got[len(top):])
    peaks = jobs.all_time_peaks(spark, sf001).collect()
    assert sorted(r["rank"] for r in peaks) == list(range(1, len(peaks) + 1))
    for r in peaks:
        assert r.peak == pytest.approx(expected[r.player_id][2])
    ordered = sorted(peaks, key=lambda r: r["rank"])
    keys = [(-r.peak, r.player_id) for r in ordered]
    assert keys == sorted(keys)


def test_season_summary_is_one_qualified_season(spark, sf001, table):
    rows = jobs.season_summary(spark, sf001, season="2024-25").collect()
    season = table[(table["Year"] == "2024-25") & (table["Season type"] == "Regular Season")
                   & (table["Possessions"] >= FLOOR_MIN_POSS)]
    assert len(rows) == len(season)
    adj = [r.total_pc_adj for r in sorted(rows, key=lambda r: r["rank"])]
    known = [v for v in adj if v is not None]
    assert known == sorted(known, reverse=True)


def test_custom_table_filters_and_ranks(spark, sf001, table):
    cols = ["Total PC/g (floor raising adj.)", "On-ball Plays/g"]
    criteria = (views.L("On-ball Plays/g") >= 5) | (views.L("Transition PRF/g") > 3)
    rows = jobs.custom_table(spark, sf001, columns=cols, criteria=criteria).collect()
    t = table
    space_bad = (t["Off-ball: Space PRF/g"].fillna(0) > 0) & (t["Off-ball: Space Plays/g"].fillna(0) == 0)
    keep = ((t["Total Plays/g"] * t["Games"] >= 150) & ~space_bad
            & ((t["On-ball Plays/g"] >= 5) | (t["Transition PRF/g"] > 3)))
    assert len(rows) == int(keep.sum())
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))
    known = [r[cols[0]] for r in ordered if r[cols[0]] is not None]
    assert known == sorted(known, reverse=True)


def test_search_matches_every_word(spark, sf001, table):
    text = "Regular  Jr"
    got = sorted(tuple(r) for r in jobs.search_players(spark, sf001, text=text).collect())
    words = [w.lower() for w in text.split()]
    hay = (table["Player"].fillna("") + " " + table["Tm"].fillna("") + " " + table["Year"]
           + " " + table["Season type"]).str.lower()
    mask = hay.apply(lambda h: all(w in h for w in words))
    want = sorted(zip(table[mask]["Player"], table[mask]["Year"], table[mask]["Season type"],
                      table[mask]["Tm"]))
    assert got == want and got


def test_team_summary_rows_and_order(spark, sf001, table):
    season = table[(table["Year"] == "2024-25") & (table["Season type"] == "Regular Season")]
    team = sorted(season["Tm"].dropna().unique())[0]
    rows = jobs.team_summary(spark, sf001, team=team, season="2024-25").collect()
    keep = season[(season["Tm"] == team) & (season["Total Plays/g"] * season["Games"] >= 150)]
    assert len(rows) == len(keep)
    ordered = sorted(rows, key=lambda r: r["rank"])
    prf = [r.total_prf_g for r in ordered if r.total_prf_g is not None]
    assert prf == sorted(prf, reverse=True)
