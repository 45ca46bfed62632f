"""Positions of the fields the outcome model reads from a game-log line.

A game-log line is one headerless comma-separated record per game. Positions
are 1-based, as the published game-log layout numbers them. The model reads
33 categorical fields (the token slots) and the two scores.

A token is a field's text followed by a side suffix: ``V`` for the visiting
side, ``H`` for the home side, nothing for fields that describe the game as a
whole. The suffix makes one team or person a different feature as visitor and
as home.
"""

from __future__ import annotations

from dataclasses import dataclass

# Fewest fields a line must have to hold every field the model reads.
MIN_FIELDS = 157

# Field positions of the game's identity: date (yyyymmdd), game number
# (0 single game, 1 or 2 in a doubleheader), visiting team, home team.
DATE_POS = 1
GAME_NUMBER_POS = 2
VIS_TEAM_POS = 4
HOME_TEAM_POS = 7

# Field positions of the two scores.
VIS_SCORE_POS = 10
HOME_SCORE_POS = 11
VIS_LINE_SCORE_POS = 20
HOME_LINE_SCORE_POS = 21

# Other single fields used by reports.
VIS_LEAGUE_POS = 5
HOME_LEAGUE_POS = 8
DAY_NIGHT_POS = 13
PARK_POS = 17


@dataclass(frozen=True)
class Slot:
    """One token slot: its output name, field position and side suffix."""

    name: str
    pos: int
    suffix: str


def _batters(side: str, first: int, suffix: str) -> list[Slot]:
    # Nine starters, each an (id, name, position) triple; the id comes first.
    return [Slot(f"{side}_batter_{i}", first + 3 * (i - 1), suffix) for i in range(1, 10)]


# The 33 token slots, in the order the token bag lists them.
TOKEN_SLOTS: tuple[Slot, ...] = tuple(
    [
        Slot("day_of_week", 3, ""),
        Slot("vis_team", 4, "V"),
        Slot("vis_league", 5, "V"),
        Slot("home_team", 7, "H"),
        Slot("home_league", 8, "H"),
        Slot("day_night", 13, ""),
        Slot("park", 17, ""),
        Slot("umpire_1", 78, ""),
        Slot("umpire_2", 80, ""),
        Slot("umpire_3", 82, ""),
        Slot("umpire_4", 84, ""),
        Slot("vis_manager", 90, "V"),
        Slot("home_manager", 92, "H"),
        Slot("vis_pitcher", 102, "V"),
        Slot("home_pitcher", 104, "H"),
    ]
    + _batters("vis", 106, "V")
    + _batters("home", 133, "H")
)

# Numbers (from 1) of the token slots that tell one kind of fact about a game.
FEATURE_GROUPS: dict[str, tuple[int, ...]] = {
    "schedule": (1, 6),
    "teams": (2, 3, 4, 5),
    "park": (7,),
    "umpires": (8, 9, 10, 11),
    "managers": (12, 13),
    "pitchers": (14, 15),
    "batters": tuple(range(16, 34)),
}

SCORE_SLOTS: tuple[Slot, ...] = (
    Slot("vis_score", VIS_SCORE_POS, ""),
    Slot("home_score", HOME_SCORE_POS, ""),
)

# Every field the model needs: the token slots and the two scores.
NEEDED_POSITIONS: tuple[int, ...] = tuple(s.pos for s in TOKEN_SLOTS) + (
    VIS_SCORE_POS,
    HOME_SCORE_POS,
)

# People slots by the role they fill in a game.
UMPIRE_POSITIONS = (78, 80, 82, 84)
MANAGER_POSITIONS = (90, 92)
PITCHER_POSITIONS = (102, 104)
VIS_LINEUP_POSITIONS = tuple(106 + 3 * i for i in range(9))
HOME_LINEUP_POSITIONS = tuple(133 + 3 * i for i in range(9))
BATTER_POSITIONS = VIS_LINEUP_POSITIONS + HOME_LINEUP_POSITIONS

PERSON_ROLES: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("umpire", UMPIRE_POSITIONS),
    ("manager", MANAGER_POSITIONS),
    ("pitcher", PITCHER_POSITIONS),
    ("batter", BATTER_POSITIONS),
)

assert len(TOKEN_SLOTS) == 33
