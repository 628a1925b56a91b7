"""Which items the same users rate alike: cosine similarity over co-ratings.

The table of all item pairs is a sparse matrix product of the ratings with
themselves. Items are dealt into groups, and each pair of groups is a tile of
the product that one task sums to the end: it gets both groups' ratings, user by
user, and keeps the pairs that enough users share. So ratings are shuffled, not
pairs, of which there are a hundred times as many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ratings per tile, about, and pairs that a task sums at a time.
PART_RATINGS, SUMMED_PAIRS = 200_000, 2_000_000


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per user and item: the latest, of equal times the highest; null ratings are left out."""
    last = F.max(F.struct("rated_at", "rating"))["rating"].cast("long").alias("rating")
    return ratings.filter("rating IS NOT NULL").groupBy("user_id", "item_id").agg(last)


def _tiles(rated: DataFrame, groups: int) -> DataFrame:
    """What each user adds to each tile: their ratings of the items of a low and of a high group."""
    entries = F.collect_list(F.struct("item_id", "rating")).alias("entries")
    lists = rated.groupBy("user_id", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group")).agg(entries)
    low, high = (
        lists.select(F.col("user_id").alias(f"{side}_user"), F.col("group").alias(side), F.col("entries.item_id").alias(f"{side}_items"), F.col("entries.rating").alias(f"{side}_ratings"))
        for side in ("low", "high")
    )
    return low.join(high, F.col("low_user").eqNullSafe(F.col("high_user")) & (F.col("low") <= F.col("high"))).drop("low_user", "high_user")


def _flat(tile: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy() for chunk in tile.column(name).chunks])


def _summed(pairs: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs, how often each occurs and the sum of its products."""
    least, span = int(products.min()), int(products.max()) - int(products.min()) + 1
    if (int(pairs.max()) + 1) * span < 2**63:  # both fit into one number, which sorts much faster
        pairs, products = np.divmod(np.sort(pairs * span + (products - least)), span)
        products += least
    else:
        order = np.argsort(pairs)
        pairs, products = pairs[order], products[order]
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.diff(np.append(starts, len(pairs))), np.add.reduceat(products, starts)


def _tile_pairs(tile: pa.Table, min_common: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Both items, common users and sum of products of the tile's pairs, some low items at a time."""
    items, places = np.unique(_flat(tile, "high_items"), return_inverse=True)
    ratings = _flat(tile, "high_ratings")
    lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in tile.column("high_items").chunks])
    starts = np.cumsum(lengths) - lengths
    low_items, low_ratings = _flat(tile, "low_items"), _flat(tile, "low_ratings")
    user = np.repeat(np.arange(tile.num_rows), np.concatenate([chunk.value_lengths().to_numpy() for chunk in tile.column("low_items").chunks]))
    order = np.argsort(low_items, kind="stable")
    low_items, low_ratings, user = low_items[order], low_ratings[order], user[order]
    same = tile.column("low")[0] == tile.column("high")[0]

    # All ratings of an item stay together, so its pairs are complete.
    firsts = np.flatnonzero(np.diff(low_items, prepend=low_items[0] - 1))
    sizes = np.add.reduceat(lengths[user], firsts)
    batch = (np.cumsum(sizes) - sizes) // SUMMED_PAIRS
    cuts = [*firsts[np.flatnonzero(np.diff(batch, prepend=-1))].tolist(), len(low_items)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        of = user[start:end]
        count = lengths[of]
        met = np.arange(count.sum()) + np.repeat(starts[of] - (np.cumsum(count) - count), count)
        known, local = np.unique(low_items[start:end], return_inverse=True)
        pairs, products = np.repeat(local * len(items), count) + places[met], np.repeat(low_ratings[start:end], count) * ratings[met]
        pairs, common, products = _summed(pairs, products)
        low, high = known[pairs // len(items)], items[pairs % len(items)]
        kept = (common >= min_common) & ((low < high) if same else True)
        yield np.minimum(low, high)[kept], np.maximum(low, high)[kept], common[kept], products[kept]


def similar_items(ratings: DataFrame, k: int = 10, min_common: int = 5, part_ratings: int = PART_RATINGS) -> DataFrame:
    """Each item's ``k`` most alike partners: item_id, rank, similar_item_id, common_users, similarity.

    ``ratings`` has ``user_id``, ``item_id``, ``rating`` and ``rated_at``. Two
    items are partners if ``min_common`` users rated both. The similarity is the
    sum of their products over the root of the product of both items' sums of
    squares, over all their raters, rounded to nine decimals. Ties go to the
    smaller item.
    """
    rated = latest_ratings(ratings)
    items = rated.groupBy("item_id").agg(F.count("*").alias("raters"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))
    items = items.filter(F.col("raters") >= min_common)  # others have no partner
    groups = max(1, math.ceil(math.sqrt(ratings.count() / part_ratings)))

    def sums(tile: pa.Table) -> pa.Table:
        columns = zip(*_tile_pairs(tile, min_common), strict=True)
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in columns], ["low_item", "high_item", "common_users", "product"])

    tiles = _tiles(rated.join(items.select("item_id"), "item_id", "left_semi"), groups).groupBy("low", "high")
    pairs = tiles.applyInArrow(sums, "low_item long, high_item long, common_users long, product long")
    for side in ("low_item", "high_item"):
        pairs = pairs.join(items.select(F.col("item_id").alias(side), F.col("squares").alias(f"{side}_squares")), side)
    norm = F.sqrt(F.col("low_item_squares").cast("double") * F.col("high_item_squares"))
    pairs = pairs.withColumn("similarity", F.round(F.col("product") / norm, 9))
    both = F.explode(F.array(*[F.struct(F.col(a).alias("item_id"), F.col(b).alias("similar_item_id")) for a, b in (("low_item", "high_item"), ("high_item", "low_item"))]))
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.asc("similar_item_id"))
    ranked = pairs.select(both.alias("pair"), "common_users", "similarity").select("pair.*", "common_users", "similarity").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "similar_item_id", "common_users", "similarity")
