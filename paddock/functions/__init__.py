"""Column expressions shared by the operators; all run JVM-side inside codegen."""

from paddock.functions.keys import event_hash_key, event_key, is_race_session
from paddock.functions.measures import finite, flag_is, is_moving, is_rain, moving_filter, to_number

__all__ = [
    "event_key",
    "event_hash_key",
    "is_race_session",
    "finite",
    "is_moving",
    "moving_filter",
    "is_rain",
    "flag_is",
    "to_number",
]
