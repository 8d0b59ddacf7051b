"""Session settings for running the jobs on a cluster.

The jobs never change session settings themselves; callers build their session
with these.  Shuffle partitions are sized from the input so that each holds
about ``target_partition_bytes``, adaptive execution merges small ones and
splits skewed join partitions at run time.
"""

import math

# Bytes of shuffle data one task should handle.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def cluster_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet input."""
    partitions = max(200, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(2 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
