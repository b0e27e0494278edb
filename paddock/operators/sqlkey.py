"""The event key as a DuckDB SQL expression, for the reference queries that
state a report's result in plain SQL.

DuckDB upper-cases ``ß`` to a capital sharp s rather than ``SS``, so the
letter is expanded first; trailing white space is the Unicode White_Space set
plus U+001C..U+001F.
"""

_SPACE = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"
)


def key_sql(season: str = "Season", name: str = "EventName") -> str:
    raw = f"replace(CAST({season} AS VARCHAR) || {name}, 'ß', 'ss')"
    return f"regexp_replace(replace(upper({raw}), ' ', ''), '{_SPACE}', '')"
