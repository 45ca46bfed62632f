"""Sources and sinks: delivered tables, season text files, output folders."""

from dugout.sources.sinks import cut_lineage, fresh_dir, path_exists, work_root, write_table
from dugout.sources.tables import (
    SCHEMAS,
    forecasts,
    game_lines,
    parks,
    people,
    read_table,
    teams,
)
from dugout.sources.text import lines_from_text, scan_season_files

__all__ = [
    "SCHEMAS",
    "cut_lineage",
    "forecasts",
    "fresh_dir",
    "game_lines",
    "lines_from_text",
    "parks",
    "path_exists",
    "people",
    "read_table",
    "scan_season_files",
    "teams",
    "work_root",
    "write_table",
]
