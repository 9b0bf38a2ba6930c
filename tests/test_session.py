"""Session settings: the runtime ones apply to a running session, the build-time ones are in effect."""

from drawline.session import BUILDER_CONF, RECOMMENDED_CONF, configure


def test_configure_applies_to_a_running_session(spark):
    configure(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value


def test_build_time_settings_are_not_in_the_runtime_set(spark):
    assert not set(BUILDER_CONF) & set(RECOMMENDED_CONF)
    for key, value in BUILDER_CONF.items():
        assert spark.conf.get(key) == value


def test_partitions_are_merged_to_a_small_size(spark):
    """A task that sorts ledger rows needs far more memory than they take in a shuffle."""
    configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
