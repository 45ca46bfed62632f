"""Season files as delivered: plain text, one game per line.

``scan_season_files`` reads each season's file or folder with
``spark.read.text`` and tags every line with its season. ``lines_from_text``
turns such files into the game-lines shape every job reads, so text
deliveries and the game-lines table go through the same code.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_season_files(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """One row per line of each season's files: ``season, file_name, file_path, value, loaded_at``.

    ``paths`` maps a season to a file, folder or glob. Lines are read as they
    are; nothing is split, skipped or trimmed here. ``loaded_at`` is the
    file's modification time.
    """
    frames = [
        spark.read.text(path).select(
            F.lit(season).cast("int").alias("season"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("value"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        )
        for season, path in sorted(paths.items())
    ]
    if not frames:
        raise ValueError("no season files given")
    return reduce(DataFrame.unionByName, frames)


def lines_from_text(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Season files as game lines: ``season, file_name, line_no, value, loaded_at``.

    ``file_name`` is the file's full path, so files of the same name in two
    deliveries stay apart. ``loaded_at`` is the modification time, so a corrected file
    delivered later supersedes the games it repeats. ``line_no`` is an id
    that grows with the line's position within its file (not a dense line
    count): it orders lines and identifies them, which is all jobs use it for.
    """
    scanned = scan_season_files(spark, paths)
    return scanned.select(
        "season",
        F.col("file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
        "loaded_at",
    )
