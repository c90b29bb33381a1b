"""Session settings for running the jobs on a cluster.

The jobs never change configuration themselves; build the session with these settings instead.
They size scan splits and shuffle partitions from the input volume and the executors' memory, and
turn on the adaptive execution features the jobs rely on (partition coalescing, skew-join
splitting, runtime broadcast decisions).
"""

from __future__ import annotations

MB = 1024 * 1024


def cluster_settings(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    executor_memory_bytes: int,
    checkpoint_dir: str,
) -> dict[str, str]:
    """Spark settings for jobs reading ``input_bytes`` of input on the given executors.

    * Scan splits: a quarter of the execution memory a task can count on (Parquet pages expand
      when decoded), between 64 MB and 512 MB.
    * Shuffle partitions: one per 256 MB of input, at least three waves of tasks, at most 50,000;
      adaptive execution coalesces them to about 256 MB each at run time, so small shuffles (counts,
      histograms) end up in few partitions.
    * Skewed joins: partitions over 5x the median and over 512 MB are split.
    * Broadcasts: only sides measured at run time under 64 MB; beyond that a shuffled join.
    * Streaming state (running word and cid counts, seen line ids) lives in RocksDB on local disk
      with changelog checkpoints, so state larger than executor memory is fine.
    """
    slots = max(1, executors * cores_per_executor)
    per_task = executor_memory_bytes * 0.6 / max(1, cores_per_executor)
    split = int(min(512 * MB, max(64 * MB, per_task / 4)))
    shuffle = int(min(50_000, max(3 * slots, input_bytes // (256 * MB))))
    return {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
