"""Factorization jobs: property checks and a brute-force check of the full ranking."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from souk.operators import factorization as fz
from souk.operators.ranking_metrics import average_precision
from souk.plans import recommend as plans
from souk.sources.movies import ratings_from_table


@pytest.fixture(scope="module")
def rated(spark, sf_mid):
    return ratings_from_table(spark.read.parquet(f"{sf_mid}/movie_ratings.parquet")).select("user_id", "item_id", "rating").cache()


@pytest.fixture(scope="module")
def model(rated):
    return fz.fit_als(rated)


def test_factors_cover_rated_ids_and_fit(spark, sf_mid, rated):
    factors = plans.train_als_factors(spark, sf_mid)
    users = {r.id for r in factors.filter("kind = 'user'").collect()}
    items = {r.id for r in factors.filter("kind = 'item'").collect()}
    assert users == {r.user_id for r in rated.select("user_id").distinct().collect()}
    assert items == {r.item_id for r in rated.select("item_id").distinct().collect()}
    f = {(r.kind, r.id): np.array(r.features, dtype=np.float64) for r in factors.collect()}
    assert all(len(v) == 50 and np.all(np.isfinite(v)) for v in f.values())
    errs = [(r.rating - f[("user", r.user_id)] @ f[("item", r.item_id)]) ** 2 for r in rated.collect()]
    assert math.sqrt(np.mean(errs)) <= 0.8


def test_pairs_and_errors(spark, sf_mid, rated, model):
    pairs = spark.createDataFrame([(1, 21), (1, 21), (999999, 21), (1, 999999)], "user_id bigint, item_id bigint")
    got = fz.predict_pairs(model, pairs).collect()
    assert [(r.user_id, r.item_id) for r in got] == [(1, 21), (1, 21)]
    report = plans.recommendation_error_report(spark, sf_mid).collect()[0]
    assert report.n_pairs == rated.count()
    assert report.rmse == pytest.approx(math.sqrt(report.mse), rel=1e-12)
    assert report.mse_check == pytest.approx(report.mse, rel=1e-9) and report.rmse_check == pytest.approx(report.rmse, rel=1e-9)
    assert report.mse <= 0.64


def test_top_k_is_a_top_k(spark, model):
    recs = fz.recommend_all(model, 10).collect()
    users = {r.user_id: np.array(r.features, dtype=np.float64) for r in model.user_factors().collect()}
    items = {r.item_id: np.array(r.features, dtype=np.float64) for r in model.item_factors().collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == min(10, len(items))
        assert len({r.item_id for r in rows}) == len(rows)
        scores = [r.score for r in rows]
        assert all(a >= b - 1e-6 for a, b in zip(scores, scores[1:]))
        listed = {r.item_id for r in rows}
        best_other = max(float(users[u] @ v) for i, v in items.items() if i not in listed)
        assert best_other <= scores[-1] + 1e-6 * max(1.0, abs(scores[-1]))


def test_full_ranks_match_brute_force(spark, rated, model):
    ranks = {(r.user_id, r.item_id): r.rank for r in fz.full_ranks(model, rated, item_block_size=64, user_block_size=16).collect()}
    users = {r.user_id: np.array(r.features, dtype=np.float64) for r in model.user_factors().collect()}
    item_rows = sorted((r.item_id, r.features) for r in model.item_factors().collect())
    ids = np.array([i for i, _ in item_rows])
    mat = np.vstack([np.array(v, dtype=np.float64) for _, v in item_rows])
    pairs = {(r.user_id, r.item_id) for r in rated.select("user_id", "item_id").distinct().collect()}
    assert set(ranks) == pairs
    for u in list(users)[:30]:
        scores = (mat * users[u]).sum(axis=1)
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        position = {int(ids[j]): p + 1 for p, j in enumerate(order)}
        for (uu, i), rank in ranks.items():
            if uu == u:
                assert rank == position[i]


def test_average_precision_rules(spark):
    # relevant items with their ranks in a ranking [1, 2, 3]; K = 3
    actual = spark.createDataFrame([(1, 1), (1, 3), (1, 7), (1, 8), (2, 1), (2, 1)], "user_id bigint, item_id bigint")
    ranks = spark.createDataFrame([(1, 1, 1), (1, 3, 3), (2, 1, 1)], "user_id bigint, item_id bigint, rank bigint")
    trunc = {r.user_id: r.ap for r in average_precision(actual, ranks, 3).collect()}
    full = {r.user_id: r.ap for r in average_precision(actual, ranks, None).collect()}
    assert trunc[1] == pytest.approx(5 / 9) and full[1] == pytest.approx(5 / 12)
    assert trunc[2] == pytest.approx(0.5) and full[2] == pytest.approx(1.0)


def test_ranking_report_bounds(spark, sf_mid, rated):
    r = plans.recommendation_ranking_report(spark, sf_mid).collect()[0]
    assert r.users == rated.select("user_id").distinct().count()
    assert 0 <= r.map_at_2000 <= 1 and 0 <= r.mean_average_precision <= 1


def test_report_rows(spark, data_root):
    d = f"{data_root}/sf0.1"
    users = [r.user_id for r in spark.read.parquet(f"{d}/movie_ratings.parquet").groupBy("user_id").count().orderBy(F.desc("count")).limit(2).collect()]
    rows = plans.movie_recommendation_report(spark, d, users, 10).collect()
    for u in users:
        for lst in ("rated", "recommended"):
            mine = sorted((r for r in rows if r.user_id == u and r.list == lst), key=lambda r: r.rank)
            assert [r.rank for r in mine] == list(range(1, 11))
            if lst == "recommended":
                assert all(a.value >= b.value - 1e-6 for a, b in zip(mine, mine[1:]))


def test_both_precisions_in_one_pass(spark):
    from souk.operators.ranking_metrics import average_precisions

    actual = spark.createDataFrame([(1, 1), (1, 3), (1, 7), (1, 8), (2, 1), (2, 1), (3, 9)], "user_id bigint, item_id bigint")
    ranks = spark.createDataFrame([(1, 1, 1), (1, 3, 3), (1, 7, 5), (2, 1, 1)], "user_id bigint, item_id bigint, rank bigint")
    both = {r.user_id: (r.ap_k, r.ap_full) for r in average_precisions(actual, ranks, 3).collect()}
    k = {r.user_id: r.ap for r in average_precision(actual, ranks, 3).collect()}
    full = {r.user_id: r.ap for r in average_precision(actual, ranks, None).collect()}
    assert both == {u: (k[u], full[u]) for u in k}


def test_ids_beyond_32_bits(spark):
    """Made-up ids far apart train, predict and come back as they were; unknown ones give no row."""
    far = 3_000_000_000
    ratings = spark.createDataFrame([(far * u - 5, far * i, float((u * i) % 5 + 1)) for u in range(6) for i in range(5)], "user_id long, item_id long, rating double")
    model = fz.fit_als(ratings, rank=3, max_iter=2)
    ids = {(r.kind, r.id) for r in fz.factor_table(model).collect()}
    assert ids == {("user", far * u - 5) for u in range(6)} | {("item", far * i) for i in range(5)}
    pairs = spark.createDataFrame([(far - 5, far), (far - 5, far + 1), (far * 99, far)], "user_id long, item_id long")
    assert [(r.user_id, r.item_id) for r in fz.predict_pairs(model, pairs).collect()] == [(far - 5, far)]
    assert {r.item_id for r in fz.recommend_all(model, 5).collect()} == {far * i for i in range(5)}


def test_holdout_report_equals_a_plain_count(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/movie_ratings.parquet").toPandas().dropna(subset=["rating"])
    early = rows["rated_at"].astype(str) < "2025-01-01"
    train, later = rows[early], rows[~early]
    scored = later[later["user_id"].isin(train["user_id"]) & later["item_id"].isin(train["item_id"])]
    got = plans.recommendation_holdout_report(spark, sf_mid).collect()
    assert [(r.train_rows, r.eval_rows, r.scored_rows) for r in got] == [(len(train), len(later), len(scored))]
    assert got[0].baseline_rmse == pytest.approx(math.sqrt(((scored["rating"] - train["rating"].mean()) ** 2).mean()), rel=1e-9)
    assert got[0].rmse == pytest.approx(math.sqrt(got[0].mse), rel=1e-12)
    assert got[0].rmse < got[0].baseline_rmse


def test_holdout_jobs_without_earlier_or_later_ratings(spark, sf_mid):
    before_all = plans.recommendation_holdout_report(spark, sf_mid, cut="1990-01-01 00:00:00Z").first()
    assert (before_all.train_rows, before_all.scored_rows, before_all.rmse, before_all.baseline_rmse) == (0, 0, None, None)
    assert before_all.eval_rows > 0
    assert plans.tune_recommendation_model(spark, sf_mid, cut="1990-01-01 00:00:00Z").collect() == []
    after_all = plans.tune_recommendation_model(spark, sf_mid, ranks=(4, 2), regularizations=(0.1, 1.0), cut="2090-01-01 00:00:00Z").collect()
    assert [(r.rank, r.regularization) for r in after_all if r.chosen] == [(2, 1.0)]
    assert {(r.scored_rows, r.rmse, r.baseline_rmse) for r in after_all} == {(0, None, None)}


def test_tuning_keeps_the_best_model(spark, sf_mid, tmp_path):
    got = plans.tune_recommendation_model(spark, sf_mid, ranks=(3, 5), regularizations=(0.1, 1.0), model_dir=str(tmp_path / "model")).collect()
    assert len(got) == 4
    best = min(got, key=lambda r: r.rmse)
    assert [r for r in got if r.chosen] == [best]
    assert best.rmse < best.baseline_rmse
    saved = spark.read.parquet(str(tmp_path / "model"))
    assert {r.n for r in saved.select(F.size("features").alias("n")).distinct().collect()} == {best.rank}


@pytest.mark.parametrize("tied", [False, True])
def test_items_ahead_are_sorted_by_id_only_where_scores_tie(monkeypatch, tied):
    rng = np.random.default_rng(8)
    vectors, ids, u = rng.normal(size=(300, 7)).astype(np.float32), rng.permutation(300), rng.normal(size=7).astype(np.float32)
    if tied:
        vectors[100:200] = vectors[:100]
    else:
        monkeypatch.setattr(fz, "_ahead_exactly", None)
    scores = fz._scores(vectors.astype(np.float64), u.astype(np.float64))
    user = {"user_id": 1, "u": u, "rel_ids": ids[::3], "rel_scores": scores[::3]}
    found = next(fz._count_ahead(iter([pd.DataFrame({"users": [[user]], "block_ids": [ids], "block_vecs": [list(vectors)]})])))
    assert found["ahead"].tolist() == [int(((scores > s) | ((scores == s) & (ids < i))).sum()) for i, s in zip(ids[::3], scores[::3], strict=True)]


def test_tuning_numbers_the_earlier_ratings_once(spark, sf_mid, monkeypatch):
    numbered, number_ids = [], fz.number_ids
    monkeypatch.setattr(fz, "number_ids", lambda rows, *names: numbered.append(names) or number_ids(rows, *names))
    assert plans.tune_recommendation_model(spark, sf_mid, ranks=(2,), regularizations=(0.1, 1.0)).count() == 2
    assert len(numbered) == 4  # users and items, for all attempts and for the last fit
