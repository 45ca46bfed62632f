"""Column expressions over delivered game-log lines.

Everything here is a built-in Spark SQL expression, so it runs in the JVM
with no Python in the data path. Trimming and key cleaning use ``btrim`` and
``translate`` rather than regular expressions, since they run on every
needed field of every line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout import layout

# White-space characters trimmed from field texts: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
_DIGITS = r"^[0-9]+$"
# A field with nothing in it but white space and one pair of enclosing double quotes.
_EMPTY = r'^[ \t\n\x0B\f\r]*("[ \t\n\x0B\f\r]*")?[ \t\n\x0B\f\r]*\z'


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(value: Column | str) -> Column:
    """The line without one trailing carriage return."""
    v = col_of(value)
    return F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def split_line(value: Column | str) -> Column:
    """Split a line at every comma, keeping empty fields and quote characters."""
    return F.split(strip_cr(value), ",", -1)


def field(fields: Column | str, pos: int) -> Column:
    """Field ``pos`` (1-based) of a split line, null when the line is shorter."""
    return F.get(col_of(fields), pos - 1)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def bare(c: Column) -> Column:
    """Trim white space and one pair of enclosing double quotes, then white space again."""
    t = trim_space(c)
    enclosed = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return trim_space(F.when(enclosed, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t))


def squeeze(c: Column) -> Column:
    """Remove every double quote and white-space character (used for keys and codes)."""
    return F.translate(c, '"' + WHITE_SPACE, "")


def is_digits(c: Column) -> Column:
    """True when the text is a non-empty run of ASCII digits after trimming white space."""
    return F.coalesce(trim_space(c).rlike(_DIGITS), F.lit(False))


def as_score(c: Column) -> Column:
    """A score field as an int; null unless it is a digit string after trimming."""
    return F.when(is_digits(c), trim_space(c).try_cast("int"))


def game_key(fields: Column | str) -> Column:
    """Natural key of a game: home team, date and game number, quotes and spaces removed."""
    f = col_of(fields)
    return F.concat(
        squeeze(field(f, layout.HOME_TEAM_POS)),
        squeeze(field(f, layout.DATE_POS)),
        squeeze(field(f, layout.GAME_NUMBER_POS)),
    )


def names_game(fields: Column | str) -> Column:
    """True when a split line can name a game: seven fields and an 8-digit date."""
    f = col_of(fields)
    return (F.size(f) >= layout.HOME_TEAM_POS) & F.coalesce(
        squeeze(field(f, layout.DATE_POS)).rlike(r"^[0-9]{8}$"), F.lit(False)
    )


def token(fields: Column | str, slot: layout.Slot) -> Column:
    """A slot's field text, verbatim, followed by its side suffix."""
    return F.concat(field(fields, slot.pos), F.lit(slot.suffix))


def token_bag(fields: Column | str) -> Column:
    """The 33 side-tagged tokens of a line, in slot order."""
    return F.array(*[token(fields, s) for s in layout.TOKEN_SLOTS])


# Codes of the first cleaning rule a line fails, in the order the rules apply.
VALID, SHORT, EMPTY_FIELD, BAD_SCORE = 0, 1, 2, 3
REJECT_REASONS = {SHORT: "short", EMPTY_FIELD: "empty_field", BAD_SCORE: "bad_score"}


def line_check(fields: Column | str) -> Column:
    """Code of the first cleaning rule a split line fails, or 0 when it passes.

    The rules, in order: the line has at least 157 fields; no token or score
    field is empty after trimming white space and enclosing quotes; both
    scores are digit strings.

    The field array is the argument of one ``filter`` (keeping the 35 needed
    fields by a positional mask) and one ``aggregate`` folds those into the
    code. The array is never named inside a lambda, so when Spark pushes a
    filter on the code below the projection that split the line, the line is
    split once per row, not once per field. Since the last needed field is
    field 157, a line is too short exactly when fewer than 35 fields remain.
    The fold keeps one whole number: four times the fields seen, plus 2 after
    an empty field and 1 after a bad score.
    """
    positions = sorted(set(layout.NEEDED_POSITIONS))
    mask = F.array(*[F.lit(p in positions) for p in range(1, layout.MIN_FIELDS + 1)])
    score_slots = [i for i, p in enumerate(positions) if p in (layout.VIS_SCORE_POS, layout.HOME_SCORE_POS)]
    picked = F.filter(col_of(fields), lambda x, i: F.coalesce(F.get(mask, i), F.lit(False)))

    def step(acc: Column, x: Column) -> Column:
        bad_score = F.shiftright(acc, 2).isin(score_slots) & ~is_digits(x)
        return (acc + 4).bitwiseOR(F.when(x.rlike(_EMPTY), 2).when(bad_score, 1).otherwise(0))

    def finish(acc: Column) -> Column:
        return (
            F.when(acc < 4 * len(positions), F.lit(SHORT))
            .when(acc.bitwiseAND(2) > 0, F.lit(EMPTY_FIELD))
            .when(acc.bitwiseAND(1) > 0, F.lit(BAD_SCORE))
            .otherwise(F.lit(VALID))
        )

    return F.aggregate(picked, F.lit(0), step, finish)


def plainly_valid(value: Column | str) -> Column:
    """True for most lines that pass every cleaning rule, found without splitting the line.

    One pass over the text looks for a character other than white space and
    quotes in every needed field, and for bare digits in the scores. Lines
    without a match may still be valid (quoted scores, say): ``line_check`` tells.
    """
    blank = r'" \t\n\x0B\f\r'
    scores = (layout.VIS_SCORE_POS, layout.HOME_SCORE_POS)

    def pattern(pos: int) -> str:
        if pos in scores:
            return "[0-9]++"
        return f"[{blank}]*+[^,{blank}][^,]*+" if pos in layout.NEEDED_POSITIONS else "[^,]*+"

    return col_of(value).rlike("^" + ",".join(pattern(p) for p in range(1, layout.MIN_FIELDS + 1)))


def reason_name(code: Column | str) -> Column:
    """Readable name of a line-check code; null for a valid line."""
    c = col_of(code)
    expr = F.when(c == SHORT, F.lit(REJECT_REASONS[SHORT]))
    for k in (EMPTY_FIELD, BAD_SCORE):
        expr = expr.when(c == k, F.lit(REJECT_REASONS[k]))
    return expr
