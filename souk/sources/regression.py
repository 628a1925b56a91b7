"""Regression stream lines: ``label<TAB>x1,...,xN``.

A valid line has exactly one tab; the label is the text before it and the
features are the comma-separated values after it, exactly ``n_features`` of
them. Every value, stripped of surrounding white space, must be a finite
decimal number (``NaN`` and infinities are invalid). Invalid lines are set
aside with their ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.text import is_number, split_all, strip_ws

N_FEATURES = 100


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def tag_regression_lines(lines: DataFrame, n_features: int = N_FEATURES, line_col: str = "line") -> DataFrame:
    parts = split_all(F.col(line_col), "\t")
    label_text = strip_ws(F.get(parts, 0))
    feats_text = F.transform(split_all(F.get(parts, 1), ","), strip_ws)
    label = label_text.try_cast("double")
    feats = F.transform(feats_text, lambda t: t.try_cast("double"))
    valid = F.coalesce(
        (F.size(parts) == 2)
        & is_number(label_text)
        & _finite(label)
        & (F.size(feats_text) == n_features)
        & F.forall(feats_text, is_number)
        & F.forall(feats, _finite),
        F.lit(False),
    )
    return lines.select(
        "seq", "received_at", F.when(valid, label).alias("label"), F.when(valid, feats).alias("features"), valid.alias("valid"), F.col(line_col).alias("line")
    )


def parse_regression_lines(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """seq, received_at, label, features of the valid lines (replayed copies kept)."""
    return tag_regression_lines(lines, n_features).filter("valid").select("seq", "received_at", "label", "features")


def invalid_regression_lines(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    return tag_regression_lines(lines, n_features).filter(~F.col("valid")).select("seq", "line")
