"""Builders of made-up game-log lines for tests (not real game data)."""

from __future__ import annotations

import datetime as dt

from dugout import layout


def make_fields(game: int = 0, vis: str = "3", home: str = "5") -> list[str]:
    """A valid 161-field line as a list; every token field gets a distinct made-up value."""
    f = [""] * 161
    f[layout.DATE_POS - 1] = f'"2021{(game % 12) + 1:02d}{(game % 27) + 1:02d}"'
    f[layout.GAME_NUMBER_POS - 1] = '"0"'
    f[layout.VIS_SCORE_POS - 1] = vis
    f[layout.HOME_SCORE_POS - 1] = home
    for s in layout.TOKEN_SLOTS:
        f[s.pos - 1] = f'"{s.name[:3]}{game}{s.pos}"'
    f[layout.HOME_TEAM_POS - 1] = f'"H{game:03d}"'
    f[layout.VIS_TEAM_POS - 1] = f'"V{game:03d}"'
    return f


def make_line(game: int = 0, vis: str = "3", home: str = "5", **at: str) -> str:
    """A line with field overrides given as ``f<pos>=value``."""
    f = make_fields(game, vis, home)
    for k, v in at.items():
        f[int(k[1:]) - 1] = v
    return ",".join(f)


def lines_frame(spark, values, season: int = 2021, file_name: str = "GL2021_TST.TXT"):
    """A game-lines frame of the given line texts, loaded a day apart."""
    base = dt.datetime(2021, 12, 1)
    rows = [(season, file_name, i + 1, v, base + dt.timedelta(days=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "season int, file_name string, line_no int, value string, loaded_at timestamp")
