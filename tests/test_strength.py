"""Team ratings and match forecasts against direct solutions on small seasons made up for the tests."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import fitting
from tidemark.operators.sequence import Layout
from tidemark.plans import strength
from tidemark.sources.tables import SCHEMAS

SCHEMA = SCHEMAS["football_matches"]


def matches_of(rng, seasons=("2021/22", "2022/23", "2023/24"), teams=9, n=70):
    rows = []
    for s, season in enumerate(seasons):
        for i in range(n):
            home, away = rng.sample(range(1, teams + 1), 2)
            played = rng.random() > 0.05
            goals = [max(0, round(rng.gauss(1.3 + x, 1))) if played else None for x in (0.3 + home / 9, away / 9)]
            rows.append((len(rows), "cup", season, date(2021 + s, 8, 1) + timedelta(days=i), home, away, *goals, "played" if played else "postponed", None))
    return rows


def written(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/football_matches.parquet")
    return folder


def direct_ratings(rows):
    out = {}
    for season in {r[2] for r in rows}:
        own = list({r[0]: r for r in rows if r[2] == season and r[6] is not None and r[7] is not None and r[4] and r[5] and r[4] != r[5]}.values())
        teams = sorted({t for r in own for t in (r[4], r[5])})
        a = np.zeros((len(own) + len(teams), len(teams) + 1))
        y = np.zeros(len(a))
        for i, r in enumerate(own):
            a[i, teams.index(r[4])], a[i, teams.index(r[5])], a[i, -1], y[i] = 1, -1, 1, r[6] - r[7]
        a[len(own):, :-1] = np.eye(len(teams))
        x = np.linalg.lstsq(a, y, rcond=None)[0]
        out |= {(season, t): (sum(t in r[4:6] for r in own), x[i], x[-1]) for i, t in enumerate(teams)}
    return out


def test_ratings_equal_a_direct_solution(spark, scratch_dir):
    rng = random.Random(3)
    rows = matches_of(rng)
    odd = [(900, "cup", "2030/31", date(2030, 9, 1), 1, 2, 5, 0, "played", None), (901, "cup", "2030/31", date(2030, 9, 1), 3, None, 5, 0, "played", None),
           (902, "cup", "2031/32", date(2031, 9, 1), 4, 4, 1, 0, "played", None)]
    got = strength.team_strength(spark, written(spark, scratch_dir, rows + rows[:9] + odd)).collect()
    want = direct_ratings(rows + odd)
    assert {(r.season, r.team): r.matches for r in got} == {k: v[0] for k, v in want.items()} and len(got) == len(want)
    for r in got:
        assert abs(r.rating - want[r.season, r.team][1]) < 1e-4 and abs(r.home_edge - want[r.season, r.team][2]) < 1e-4
    for season in {r.season for r in got}:
        assert abs(sum(r.rating for r in got if r.season == season)) < 1e-3


def test_no_matches_give_no_ratings_and_no_forecast(spark, scratch_dir):
    root = written(spark, scratch_dir, [])
    assert strength.team_strength(spark, root).count() == 0
    assert strength.match_outcome_forecast(spark, root).count() == 0


def test_systems_of_any_size_are_solved_side_by_side(spark):
    rng = np.random.default_rng(1)
    entries, right, want = [], [], {}
    for system, n in (("a", 1), ("b", 12), ("c", 30)):
        m = rng.normal(size=(n, n))
        m, y = m @ m.T + np.eye(n), rng.normal(size=n)
        entries += [(system, i, j, float(m[i, j])) for i in range(n) for j in range(n)]
        right += [(system, i, float(y[i])) for i in range(n)]
        want |= {(system, i): x for i, x in enumerate(np.linalg.solve(m, y))}
    got = fitting.solve_systems(spark.createDataFrame(entries, "system string, node int, other int, value double"),
                                spark.createDataFrame(right, "system string, node int, value double")).collect()
    assert len(got) == len(want) and all(abs(r.x - want[r.system, r.node]) < 1e-5 for r in got)


def test_a_diagonal_of_any_spread_takes_few_steps(spark):
    n = 40
    m = np.diag(1.5 ** np.arange(n)) + np.eye(n, k=1) * 0.1 + np.eye(n, k=-1) * 0.1
    entries = [("a", i, j, float(m[i, j])) for i in range(n) for j in range(n) if m[i, j]]
    got = fitting.solve_systems(spark.createDataFrame(entries, "system string, node int, other int, value double"),
                                spark.createDataFrame([("a", i, 1.0) for i in range(n)], "system string, node int, value double"), most_steps=12).collect()
    want = np.linalg.solve(m, np.ones(n))
    assert len(got) == n and all(abs(r.x - want[r.node]) < 1e-5 for r in got)


def loss(w, x, y):
    z = x @ w
    return np.logaddexp(0, np.where(y, -z, z)).sum() + (w[1:] ** 2).sum() / 2


@pytest.mark.parametrize("spread", [1.0, 60.0])
def test_logistic_weights_are_the_best(spark, spread):
    rng = np.random.default_rng(5)
    x = np.c_[np.ones(300), rng.normal(size=(300, 2)) * [1, spread]]
    y = rng.random(300) < 1 / (1 + np.exp(-(x @ [0.5, 1.0, -3.0 / spread])))
    rows = spark.createDataFrame([(float(a), float(b), bool(c)) for (_, a, b), c in zip(x, y)], "a double, b double, won boolean")
    model = fitting.fit_logistic(rows, ["a", "b"], "won")
    w = np.array([model.intercept, *model.weights.values()])
    best = loss(w, x, y)
    assert all(loss(w + d, x, y) >= best for d in np.r_[np.eye(3), -np.eye(3)] * 1e-4)
    assert fitting.fit_logistic(rows.where("won"), ["a", "b"], "won") is None


def test_forecast_uses_only_what_was_known_before(spark, scratch_dir):
    rng = random.Random(11)
    rows = matches_of(rng, n=120)
    rows.append((rows[-1][0] + 1, "cup", "2023/24", date(2024, 3, 1), 1, None, 2, 2, "played", None))
    root = written(spark, scratch_dir, rows + rows[5:9])
    got = {r.match_id: r for r in strength.match_outcome_forecast(spark, root).collect()}
    history, known = {}, {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        sides = []
        for team, goals, conceded in ((r[4], r[6], r[7]), (r[5], r[7], r[6])):
            before = history.setdefault(team, [])
            last = [g for g, _ in before[-5:]]
            sides.append((sum(last) / 5 if len(last) == 5 and None not in last and team else None, sum(d for _, d in before if d is not None)))
        for team, goals, conceded in ((r[4], r[6], r[7]), (r[5], r[7], r[6])):
            history[team].append((goals, None if goals is None else goals - conceded))
        if sides[0][0] is not None and sides[1][0] is not None:
            known[r[0]] = (sides[0][0], sides[1][0], sides[0][1] - sides[1][1])
    latest = {r[0] for r in rows if r[2] == "2023/24"} & set(known)
    assert set(got) == latest and latest
    train = [r for r in rows if r[2] != "2023/24" and r[0] in known and r[6] is not None]
    x, y = np.array([[1, *known[r[0]]] for r in train], float), np.array([r[6] > r[7] for r in train])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0, 1, 1, 1]), x.T @ (p - y) + w * [0, 1, 1, 1])
    for i, r in got.items():
        assert (r.home_form, r.away_form, r.diff_gap) == pytest.approx(known[i])
        assert r.home_win_probability == pytest.approx(1 / (1 + math.exp(-(w @ [1, *known[i]]))), abs=1e-5)
