"""Event keys.

The warehouse ties every fact row to its calendar event with a natural key
built from the season and the event name: the decimal season followed by the
name, upper-cased with full Unicode case mapping (so ``ß`` becomes ``SS`` and
accents stay), with every U+0020 space removed and trailing white space
stripped.  Names that differ only in case or spaces therefore share a key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing white space that the key drops: Unicode White_Space (tab, no-break
# space, ...) plus the information separators U+001C..U+001F.
_TRAILING_SPACE = r"(?U)[\s\x{1C}-\x{1F}]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_key(season="Season", name="EventName") -> Column:
    """Natural event key, e.g. 2021 + 'Spanish Grand Prix' -> '2021SPANISHGRANDPRIX'.

    Null when the name is null; callers reject such rows.
    """
    raw = F.concat(_col(season).cast("string"), _col(name))
    return F.regexp_replace(F.replace(F.upper(raw), F.lit(" "), F.lit("")), _TRAILING_SPACE, "")


def event_hash_key(season="Season", name="EventName") -> Column:
    """SHA-256 hex digest of the decimal season followed by the raw name.

    No normalisation at all, so names that differ in case, spacing or Unicode
    normal form give different keys.
    """
    return F.sha2(F.concat(_col(season).cast("string"), _col(name)), 256)


def is_race_session(session_type="SessionType") -> Column:
    """Rows of the race ('R') session."""
    return _col(session_type) == F.lit("R")
