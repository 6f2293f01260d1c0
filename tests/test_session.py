from tickpulse.session import fresh_folder, scale_settings, shared_folder


def test_scale_settings_size_shuffles_from_input():
    conf = scale_settings(100 * 2**40, executor_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert scale_settings(10 << 20, executor_cores=16)["spark.sql.shuffle.partitions"] == "32"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_work_folders_live_under_the_checkpoint_dir(spark):
    base = shared_folder(spark)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a.startswith(base) and b.startswith(base) and a != b
