"""Calendar updates, reference checks and reloads of changed races on small invented rows."""

import pytest
from paddock.plans import changes


def test_a_swap_between_columns_or_with_null_is_a_change(spark):
    def print_of(*rows):
        return changes.fingerprints(spark.createDataFrame(rows, "EventDWKey string, a string, b string, x double")).first()["print"]

    plain = print_of(("k", "p", None, float("nan")), ("k", "q", "p", -0.0))
    assert plain == print_of(("k", "q", "p", 0.0), ("k", "p", None, float("nan")))
    assert plain != print_of(("k", None, "p", float("nan")), ("k", "q", "p", 0.0))
    assert plain != print_of(("k", "p", None, None), ("k", "q", "p", 0.0))
