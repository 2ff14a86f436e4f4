"""Recommended settings scale the shuffle with the input and keep adaptive execution on."""

from hublink.settings import TARGET_PARTITION_BYTES, recommended_settings


def test_partitions_grow_with_input():
    small = recommended_settings(10 * 2**30, 64)
    large = recommended_settings(100 * 2**40, 64_000)
    assert int(small["spark.sql.shuffle.partitions"]) >= 200
    assert int(large["spark.sql.shuffle.partitions"]) >= 100 * 2**40 // TARGET_PARTITION_BYTES
    assert int(large["spark.sql.shuffle.partitions"]) >= 3 * 64_000
    for conf in (small, large):
        assert conf["spark.sql.adaptive.enabled"] == "true"
        assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
