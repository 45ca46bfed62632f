"""Table helpers: class filters, counts, previews, unions and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_label(df: DataFrame, value: int, label: str = "label") -> DataFrame:
    """Rows whose label equals ``value``."""
    return df.where(F.col(label) == F.lit(value))


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count ``n``, overall or per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order (a bounded top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack frames, matching columns by name in the first frame's order.

    Columns that only later frames have are dropped; a column the first frame
    has and a later one lacks is an error. Rows are not de-duplicated.
    """
    if not dfs:
        raise ValueError("nothing to union")
    cols = dfs[0].columns
    return reduce(lambda a, b: a.unionByName(b.select(*cols)), dfs[1:], dfs[0])


def hash_bucket(key: Column | str, seed: int | str, buckets: int = 10000) -> Column:
    """Bucket of a key: first 8 hex digits of ``md5(key + ':' + seed)`` modulo ``buckets``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def hash_split_flag(key: str, train: float = 0.7, seed: int = 420) -> Column:
    """True for training rows: a seeded hash of the key, independent of layout and order."""
    return hash_bucket(key, seed) < F.lit(int(round(train * 10000)))


def train_test_split(
    df: DataFrame,
    key: str = "game_key",
    train: float = 0.7,
    seed: int = 420,
    method: str = "hash",
) -> DataFrame:
    """``df`` with a boolean ``is_train`` column.

    ``hash`` (default) decides from the key alone, so membership never moves
    with partitioning. ``random`` draws a seeded uniform per row, as
    ``randomSplit`` does; its membership depends on the data's layout.
    """
    if method == "hash":
        flag = hash_split_flag(key, train, seed)
    elif method == "random":
        flag = F.rand(seed) < F.lit(train)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return df.withColumn("is_train", flag)


def split_frames(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of ``train_test_split``."""
    flagged = train_test_split(df, **kwargs)
    return (
        flagged.where(F.col("is_train")).drop("is_train"),
        flagged.where(~F.col("is_train")).drop("is_train"),
    )
