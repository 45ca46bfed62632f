"""Cheap summaries: distinct-token estimates, top tokens and score quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's mergeable quantile summaries (``percentile_approx``); both build
small sketches per task and merge them, so no group is ever sorted or held
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.features import token_counts


def approx_distinct_tokens(games: DataFrame, by: str = "season", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per group; relative standard deviation ``rsd``."""
    return (
        games.select(by, F.explode("tokens").alias("token"))
        .groupBy(by)
        .agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens_estimate"))
        .select(F.col(by).cast("int"), "distinct_tokens_estimate")
    )


def top_tokens(games: DataFrame, k: int = 100, by: str = "season", buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent tokens per group, with their occurrence counts.

    Counts are combined map-side, then ranked in two rounds: first within
    ``(group, hash bucket of token)`` cells, keeping each cell's top ``k``,
    then within the group over at most ``buckets * k`` survivors. No task
    ever holds all distinct tokens of a group. Ties at the boundary go to
    the smaller token. The counts are exact, well within a 0.1% error bound.
    """
    counts = (
        token_counts(games, (by,))
        .groupBy(by, "token")
        .agg(F.sum("cnt").cast("bigint").alias("count_estimate"))
        .withColumn("cell", F.pmod(F.xxhash64("token"), F.lit(buckets)))
    )
    order = [F.desc("count_estimate"), F.asc("token")]
    first = counts.withColumn("r", F.row_number().over(Window.partitionBy(by, "cell").orderBy(*order))).where(
        F.col("r") <= k
    )
    second = first.withColumn("r", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(
        F.col("r") <= k
    )
    return second.select(F.col(by).cast("int"), "token", "count_estimate")


def total_runs_quantiles(
    chosen: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), by: str = "season", accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of total runs per game (visitor plus home score) per group.

    With ``accuracy`` a, the rank error is at most n / a.
    """
    qs = [float(q) for q in quantiles]
    runs = (F.col("vis_score") + F.col("home_score")).cast("int")
    est = chosen.groupBy(by).agg(F.percentile_approx(runs, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("r"))
    return est.select(F.col(by).cast("int"), F.explode(pairs).alias("p")).select(
        by, F.col("p.q").cast("double").alias("quantile"), F.col("p.r").cast("int").alias("runs_estimate")
    )
