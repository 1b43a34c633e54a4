"""Test that overlapping jobs in one session restore its original configuration."""

from contextlib import ExitStack
from itertools import permutations

import pytest

from ledgerlens.runtime import setting

CONFIG_KEY = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("original", [None, "5"])
def test_overlapping_config_overrides_can_exit_in_any_order(spark, original):
    session = spark.newSession()
    if original:
        session.conf.set(CONFIG_KEY, original)
    for exit_order in permutations("789"):
        active_overrides = {value: ExitStack() for value in "789"}
        for value, stack in active_overrides.items():
            stack.enter_context(setting(session, CONFIG_KEY, value))
        for value in exit_order:
            active_overrides.pop(value).close()
            assert session.conf.get(CONFIG_KEY, None) == max(
                active_overrides, default=original
            )
