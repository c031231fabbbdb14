"""Test that temporary config overrides are reverted regardless of job completion order."""

import pytest

from wardlens.session import temporary_setting

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_nested_overrides_restore_previous_values_after_error(spark):
    original_value = spark.conf.get(CONFIG_KEY)
    with temporary_setting(spark, CONFIG_KEY, 5):
        with pytest.raises(KeyError), temporary_setting(spark, CONFIG_KEY, 7):
            raise KeyError(spark.conf.get(CONFIG_KEY))
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY) == original_value


def test_override_persists_until_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(CONFIG_KEY)
    first, second = (temporary_setting(spark, CONFIG_KEY, 5) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        active_value = spark.conf.get(CONFIG_KEY)
    assert (active_value, spark.conf.get(CONFIG_KEY)) == ("5", original_value)
