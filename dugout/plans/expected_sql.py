"""DuckDB SQL stating the expected result of jobs whose output SQL can express.

Each ``sql/<job>.sql`` file holds the body of one query over the delivered
tables registered as views under their names; ``sql/labelled_games.sql``
holds the common table expressions every game-level query starts from.
Tests run each file in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "dugout.plans.sql"
PRELUDE = "labelled_games"


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text()


def query(name: str) -> str:
    """The full SQL of job ``name``: the shared prelude followed by its body."""
    return _read(PRELUDE) + "\n" + _read(name)


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_PACKAGE).iterdir()
        if p.name.endswith(".sql") and p.name != f"{PRELUDE}.sql"
    )


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names()}
