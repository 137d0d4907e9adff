from contextlib import ExitStack

import pytest

from deedmark.session import with_setting

SETTING = "deedmark.test.setting"


def test_nested_settings_are_restored_after_error(spark):
    with with_setting(spark, SETTING, "outer"):
        with pytest.raises(RuntimeError), with_setting(spark, SETTING, "inner"):
            assert spark.conf.get(SETTING) == "inner"
            raise RuntimeError
        assert spark.conf.get(SETTING) == "outer"
    assert spark.conf.get(SETTING, None) is None


def test_overlapping_contexts_restore_setting_only_after_last_exit(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(with_setting(spark, SETTING, "on"))
        second.enter_context(with_setting(spark, SETTING, "on"))
        first.close()
        assert spark.conf.get(SETTING) == "on"
    assert spark.conf.get(SETTING, None) is None
