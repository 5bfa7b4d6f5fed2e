"""League rates and names on rows made up for these tests; player and filter pages against the league table."""

import pytest
from pyspark.sql import functions as F

from playvalue.constants import HALF_COURT_SLUGS, OBS_SLUGS
from playvalue.operators import identity, model
from playvalue.plans import jobs

GROUPS = ["On-ball", "Off-ball: Partner", "Off-ball: Space", "Off-ball: Crash", "Transition", "Total"]


def player(number, **values):
    row = {"season": "2020-21", "season_type": "Playoffs", "player_id": number, "transition_has": True}
    for slug in {*HALF_COURT_SLUGS, *OBS_SLUGS}:
        row |= {f"{slug}_st": None, f"{slug}_pts": None, f"{slug}_sp": None, f"{slug}_has": False}
    return row | values


def test_league_rates_of_two_players(spark):
    rows = [player(1, transition_pts=30.0, transition_poss=25.0, transition_tt=3.0, transition_sp=20.0, off_poss=1000.0, p=40.0, x=30.0, pass_tovs=4.0,
                   obs=60.0, hc_c=15.0, iso_st=2.0, spotup_pts=60.0, spotup_sp=50.0, cut_pts=9.0, cut_sp=10.0, offrebound_pts=30.0, offrebound_sp=10.0),
            player(2, transition_pts=20.0, transition_poss=15.0, transition_tt=1.0, transition_sp=10.0, off_poss=250.0, p=20.0, x=10.0, pass_tovs=1.0,
                   obs=20.0, hc_c=5.0, iso_st=3.0, spotup_pts=50.0, spotup_sp=50.0, spotup_has=True)]
    columns = sorted(set(rows[0]) | set(rows[1]))
    kind = lambda c: "string" if c.startswith("season") else "long" if c == "player_id" else "boolean" if c.endswith("_has") else "double"
    players = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} {kind(c)}" for c in columns))
    params = spark.createDataFrame([("2020-21", "Playoffs", 1.0, -0.5)], "season string, season_type string, h double, k double")
    r = model.league_rates(players, params).first()
    assert (r.tr_ppp, r.tr_tov, r.tr_freq, r.ratio) == (1.25, 0.1, 3.0, 1.25)
    assert (r.l, r.r, r.h_tov) == (1.5, pytest.approx(0.1), pytest.approx(0.95))
    # Better than the half court, worse than it, always equal to it, and without plays.
    assert (r.base_spotup, r.base_cut, r.base_offrebound, r.base_iso) == (1.1, 1.0, 1.0, 1.0)
    assert (r.n_transition, r.n_spotup) == (2, 1)


def test_names_take_the_last_alias_or_stay(spark):
    names = spark.createDataFrame([("a", " José Díaz"), ("a", "J. Diaz"), ("b", "Unknown Ñame"), ("b", "..."), ("b", None)], "season string, player string")
    aliases = spark.createDataFrame([("josediaz", "José Diaz (old)", "nba", "josediaz", (1,)), ("josediaz", "Jose Diaz", "bbi", "josediaz", (2,)),
                                     ("josediaz", "Jose Diaz", "pbp", "jdiaz", (3,))],
                                    "player_key string, display_name string, source string, source_key string, ordinal struct<n: int>")
    found = {r.player: (r.canonical_name, r.matched) for r in identity.canonicalize(names.where("player is not null"), "player", aliases).collect()}
    assert found == {" José Díaz": ("Jose Diaz", True), "J. Diaz": ("Jose Diaz", True), "Unknown Ñame": ("Unknown Name", False), "...": ("...", False)}
    assert [tuple(r) for r in identity.unmapped_names(names, "player", aliases, ["season"]).collect()] == [("b", "Unknown Ñame", "unknownname")]
    assert [tuple(r) for r in identity.player_dimension(aliases.where("source != 'nba'")).collect()] == [("josediaz", "Jose Diaz")]


@pytest.fixture(scope="module")
def table(spark, sf001):
    return jobs.league_table(spark, sf001).collect()


def test_career_and_profile_of_one_player(spark, sf001, table):
    seasons = {}
    for r in table:
        seasons.setdefault(r.player_id, []).append(r)
    who, rows = max(seasons.items(), key=lambda kv: (len(kv[1]), kv[0]))
    rows.sort(key=lambda r: (r.Year, r["Season type"] != "Regular Season"))
    career = jobs.player_career(spark, sf001, who).collect()
    assert [tuple(c) for c in career] == [(r.Year, r["Season type"], r.Tm, r.Games, r.Possessions, r["Total PRF/g"], r["Total Plays/g"], r["Total rORTG"],
                                           r["Total PC/g (floor raising adj.)"]) for r in rows]
    last = [r for r in rows if r["Season type"] == "Regular Season"][-1]
    profile = jobs.player_role_profile(spark, sf001, who).collect()
    assert [p.role_group for p in profile] == GROUPS
    for p in profile:
        want = [last[f"{p.role_group} {c}"] for c in ("PRF/g", "Plays/g", "rORTG", "PC/g (ex. floor raising)" if p.role_group == "Total" else "PC/g")]
        assert [p.prf_g, p.plays_g, p.rortg, p.pc_g] == want and p.in_chart == (p.role_group != "Total" and None not in want)


def test_filter_menus_list_every_value_once(spark, sf001, table):
    found = {r.facet: r.values for r in jobs.facet_values(spark, sf001).groupBy("facet").agg(F.sort_array(F.collect_list("value")).alias("values")).collect()}
    for facet, label in {"season": "Year", "team": "Tm", "player": "Player"}.items():
        assert found[facet] == sorted({r[label] for r in table if r[label] and r[label].strip()})
