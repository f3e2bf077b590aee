from stayflow.session import cluster_conf


def test_cluster_conf_sizes_partitions_to_input():
    tb = 1024 ** 4
    assert cluster_conf(0)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_conf(10 * tb)["spark.sql.shuffle.partitions"] == str(-(-10 * tb // (200 * 1024 ** 2)))
    assert cluster_conf(100 * tb)["spark.sql.shuffle.partitions"] == "100000"
    conf = cluster_conf(tb)
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
    assert int(conf["spark.sql.autoBroadcastJoinThreshold"]) == 64 * 1024 ** 2
