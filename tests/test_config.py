"""Cluster settings scale with the input and stay within their bounds."""

from corpuslog.config import MB, cluster_settings


def test_settings_for_a_large_cluster():
    conf = cluster_settings(100 * 1024**4, 1000, 8, 32 * 1024**3, "hdfs:///shared/checkpoints")
    assert conf["spark.sql.shuffle.partitions"] == "50000"
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 512 * MB
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_settings_for_a_small_input():
    conf = cluster_settings(10 * MB, 2, 4, 4 * 1024**3, "/tmp/ck")
    assert conf["spark.sql.shuffle.partitions"] == "24"
    assert int(conf["spark.sql.files.maxPartitionBytes"]) >= 64 * MB
