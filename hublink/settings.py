"""Spark settings for running the jobs on large inputs.

The jobs never change session settings themselves; these are the values a
deployment passes to ``spark-submit --conf`` or ``SparkSession.builder``.
They size shuffles from the input volume and lean on adaptive execution to
coalesce small partitions and split skewed ones.
"""

from __future__ import annotations

import math

# Bytes one shuffle partition should hold after adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# A shuffle partition this many times the median, and above the byte floor, is split.
SKEW_FACTOR = 5
SKEW_FLOOR_BYTES = 512 * 1024 * 1024


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` on a cluster with ``cores`` task slots.

    The initial shuffle partition count is high enough that each partition
    fits in memory even before coalescing (the bridge's fan-out multiplies
    its input tens of times), and at least a few waves of the cluster's
    cores; adaptive execution merges partitions down to about
    ``TARGET_PARTITION_BYTES`` and splits skewed join partitions.
    """
    by_volume = math.ceil(input_bytes / TARGET_PARTITION_BYTES)
    partitions = max(by_volume, 3 * cores, 200)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": str(SKEW_FACTOR),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(SKEW_FLOOR_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES // 2),
        # Broadcast only sides Spark measures as small; the jobs add size-checked hints themselves.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        # Streaming state (dedup keys, counts) lives off-heap and is checkpointed incrementally.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
