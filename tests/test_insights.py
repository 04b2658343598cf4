"""Analyses over time, of certainty and of likes, against SQL, a search through all pairs, and made-up rows."""

import datetime as dt
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstats.plans import confidence, liked, listings, reach
from reelstats.plans.months import month_paths

RATINGS = "user_id bigint, movie_id bigint, rating double, rating_ts timestamp, src string"
CATALOG = "movie_id int, title string, genres string, release_year int"


def rated(spark, *rows):
    """Ratings by user, movie, value and month since 2020."""
    return spark.createDataFrame([(u, m, float(r), dt.datetime(2020 + t // 12, t % 12 + 1, 5), "s") for u, m, r, t in rows], RATINGS)


def test_new_ratings_change_only_the_summaries_of_their_months(spark, tmp_path):
    movies = spark.createDataFrame([(1, "t", "A|B", 2000)], CATALOG)
    reach.add_ratings(rated(spark, (1, 1, 3, 0), (2, 1, 3, 1)), movies, str(tmp_path))
    before = month_paths(spark, str(tmp_path))
    reach.add_ratings(rated(spark, (1, 1, 3, 1), (2, 1, 4, 1), (3, 1, 4, 12)), movies, str(tmp_path))
    after = month_paths(spark, str(tmp_path))
    assert before[2020, 1] == after[2020, 1] and before[2020, 2] != after[2020, 2]
    rows = {(r.genre, r.first_year, r.last_year): (r.total_ratings, round(r.est_users)) for r in reach.reach_by_period(spark, str(tmp_path)).collect()}
    assert rows == {(g, *p): n for g in "AB" for p, n in {(2020, 2020): (4, 2), (2020, 2021): (5, 3), (2021, 2021): (1, 1)}.items()}
    assert reach.reach_by_period(spark, str(tmp_path / "none")).collect() == []


def test_summaries_read_new_ratings_once(spark, tmp_path):
    def noted(batches, folder=str(tmp_path)):
        for batch in batches:
            with open(f"{folder}/rows", "a") as file:
                file.write("x" * batch.num_rows)
            yield batch

    ratings = rated(spark, (1, 1, 3, 0), (2, 1, 3, 1), (3, 1, 4, 12)).coalesce(1).mapInArrow(noted, RATINGS)
    reach.add_ratings(ratings, spark.createDataFrame([(1, "a", "A", 2000)], CATALOG), str(tmp_path / "reach"))
    assert (tmp_path / "rows").read_text() == "xxx"


def test_confidence_agrees_with_weights_drawn_for_every_rating(spark):
    rnd = np.random.default_rng(7)
    votes = {m: rnd.integers(1 + m % 4, 11, 20 + 7 * m) / 2 for m in range(14)}
    rows = rated(spark, *[(u, m, r, 0) for m, values in votes.items() for u, r in enumerate(values)], (1, 99, 5, 0))
    found = {r.movie_id: r for r in confidence.top_movies_confidence(rows).collect()}
    assert found.keys() == votes.keys()
    draws, top = {}, dict.fromkeys(votes, 0)
    for m, values in votes.items():
        weights = rnd.poisson(1, (4000, len(values)))
        draws[m] = (weights @ values / weights.sum(1), weights.sum(1))
    for i in range(4000):
        order = sorted(votes, key=lambda m: (-np.floor(draws[m][0][i] * 100 + 0.5), -draws[m][1][i], m))
        for m in order[:10]:
            top[m] += 1 / 4000
    for m, values in votes.items():
        slack = values.std(ddof=1) / len(values) ** 0.5 / 2 + 0.01
        low, high = np.quantile(draws[m][0], [0.025, 0.975])
        assert (found[m].total_ratings, found[m].avg_rating) == (len(values), pytest.approx(values.mean()))
        assert abs(found[m].top10_share - top[m]) < 0.08
        assert abs(found[m].mean_low - low) < slack and abs(found[m].mean_high - high) < slack
    assert confidence.top_movies_confidence(rows.limit(0)).collect() == []


def test_halves_are_rounded_up_on_the_stored_value():
    assert confidence.rounded(np.array([2.505, 4.975, float("nan"), 3.0])).tolist() == [2.51, 4.97, -1.0, 3.0]


def test_threes_are_counted_alike_in_one_pass_or_many(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    rows = spark.createDataFrame([(u, m, 4.0) for u in range(60) for m in range(8) if rnd.random() < 0.6],
                                 "user_id long, movie_id long, rating double")
    once = sorted(map(tuple, liked.liked_together_rules(rows, 0.2).collect()))
    monkeypatch.setattr(liked.passes, "__defaults__", (1,))
    assert once and sorted(map(tuple, liked.liked_together_rules(rows, 0.2).collect())) == once
    assert liked.liked_together_rules(rows.limit(0)).collect() == []


def edits(a, b):
    """Characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_near_duplicates(entries):
    """All pairs of entries ``(id, title, year)`` compared one by one."""
    best, same = {}, set()
    entries = sorted(set(entries), key=lambda e: e[2])
    for i, (a, title, year) in enumerate(entries):
        for b, other, later in entries[i + 1:]:
            if later > year + 1:
                break
            pair = (min(a, b), max(a, b))
            if (title, year) == (other, later):
                same.add(pair)
                continue
            shorter = min(len(title), len(other))
            most = 2 if shorter >= 10 else 1 if shorter >= 5 else 0
            if a != b and abs(len(title) - len(other)) <= most and (d := edits(title, other)) <= most:
                best[pair] = min(best.get(pair, (9, 9)), (d, later - year))
    return sorted((*p, *v) for p, v in best.items() if p not in same)


def simplified(title):
    title = re.sub(r"(?s)^(.*), (the|an|a)\Z", r"\2 \1", title.lower())
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in title)
    return re.sub(" +", " ", kept).strip()


def test_misspelt_titles_of_all_lengths_are_found(spark):
    rnd = np.random.default_rng(5)
    letters = list("abcdefgh é")
    titles = []
    for length in [*range(1, 16), *range(35, 48), 300]:
        for _ in range(6):
            text = list("".join(rnd.choice(letters, length)))
            titles.append("".join(text))
            for _ in range(rnd.integers(1, 4)):
                at, kind = rnd.integers(len(text)), rnd.integers(3)
                text[at:at + (kind > 0)] = [rnd.choice(letters)] if kind < 2 else []
                text = text or ["x"]
            titles.append("".join(text))
    rows = [(i, t, "A", 2000 + int(rnd.integers(3))) for i, t in enumerate(titles)]
    found = listings.near_duplicate_films(spark.createDataFrame([*rows, *rows[:3], (None, "x", "A", 2000)], CATALOG))
    expected = plain_near_duplicates([(i, simplified(t), y) for i, t, _, y in rows if simplified(t)])
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected


def test_a_title_is_spelt_once_however_often_it_is_listed(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(listings, "stored", lambda df, label: kept.setdefault(label, df.localCheckpoint()))
    rows = [(60 * k + y, title, "A", 1960 + y) for k, title in enumerate(("Amber River Nights", "Amber River Night")) for y in range(60)]
    found = listings.near_duplicate_films(spark.createDataFrame(rows, CATALOG)).collect()
    assert kept["titles"].count() == 2
    assert len(found) == 60 + 2 * 59 + 2 * 59
