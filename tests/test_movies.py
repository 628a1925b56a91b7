"""Movie readers, reports and stand-in ranking metrics against SQL statements."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from souk.operators import item_similarity
from souk.operators.item_similarity import similar_items
from souk.plans import movies as plans
from tests.compare import assert_same_rows

SQL_CASES = [
    (plans.user_profile_report, plans.USER_PROFILE_REPORT_SQL),
    (plans.user_ratings, plans.USER_RATINGS_SQL),
    (plans.items_per_user, plans.ITEMS_PER_USER_SQL),
    (plans.top_rated_items, plans.TOP_RATED_ITEMS_SQL),
    (plans.attach_titles, plans.ATTACH_TITLES_SQL),
    (plans.factor_rating_errors, plans.FACTOR_RATING_ERRORS_SQL),
    (plans.factor_mse_rmse, plans.FACTOR_MSE_RMSE_SQL),
    (plans.factor_item_ranking, plans.FACTOR_ITEM_RANKING_SQL),
    (plans.factor_rankings_with_relevant, plans.FACTOR_RANKINGS_WITH_RELEVANT_SQL),
    (plans.factor_ap_at_k, plans.FACTOR_AP_AT_K_SQL),
    (plans.factor_map_at_k, plans.FACTOR_MAP_AT_K_SQL),
    (plans.factor_mean_average_precision, plans.FACTOR_MEAN_AVERAGE_PRECISION_SQL),
    (plans.similar_movies, plans.SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_against_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables_against_sql(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_ranking_partition_independent(spark, sf_mid):
    a = sorted(plans.factor_item_ranking(spark, sf_mid, 25).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(plans.factor_item_ranking(spark, sf_mid, 25).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_text_readers_round_trip(spark, sf_mid, scratch):
    from souk.sources import movies as src

    ratings = spark.read.parquet(f"{sf_mid}/movie_ratings.parquet").select("user_id", "item_id", "rating")
    path = os.path.join(scratch, "ratings_tsv")
    src.write_split_text(ratings, path, "\t")
    got = sorted(src.read_ratings(spark, path).collect())
    expected = sorted((r.user_id, r.item_id, float(r.rating)) for r in ratings.filter("rating IS NOT NULL").collect())
    assert [tuple(r) for r in got] == expected


def test_active_users_in_parts_give_the_same_similar_items(spark, sf_mid):
    ratings = spark.read.parquet(f"{sf_mid}/movie_ratings.parquet")
    whole = sorted(similar_items(ratings, min_common=3).collect())
    assert whole and sorted(similar_items(ratings, min_common=3, part_ratings=4).collect()) == whole
    assert similar_items(ratings.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 3_000_000])
def test_a_tile_sums_each_pair_to_the_end(monkeypatch, scale):
    """Only pairs that enough users share leave a tile, each once, however few pairs are summed at a time."""
    monkeypatch.setattr(item_similarity, "SUMMED_PAIRS", 3)
    users = [{item: scale * ((user * item) % 5 + 1) for item in range(8) if (user + item) % 3} for user in range(9)]
    items, ratings = [list(u) for u in users], [list(u.values()) for u in users]
    tile = pa.table({"low": [0] * 9, "high": [0] * 9, "low_items": items, "low_ratings": ratings, "high_items": items, "high_ratings": ratings})
    found = [row for part in item_similarity._tile_pairs(tile, 4) for row in zip(*(column.tolist() for column in part), strict=True)]
    shared = {(a, b): [u[a] * u[b] for u in users if a in u and b in u] for a in range(8) for b in range(a + 1, 8)}
    assert sorted(found) == [(*pair, len(products), sum(products)) for pair, products in sorted(shared.items()) if len(products) >= 4]
