from tradelens.settings import cluster_settings


def test_partitions_grow_with_input():
    small = int(cluster_settings(10 * 2**30)["spark.sql.shuffle.partitions"])
    big = int(cluster_settings(100 * 2**40)["spark.sql.shuffle.partitions"])
    assert small == 200 and big == 819200
