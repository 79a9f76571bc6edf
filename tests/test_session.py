"""Session helpers: cluster settings and scratch space under the checkpoint folder."""

from contrail.session import CLUSTER_SETTINGS, apply_cluster_settings, checkpoint_root, scratch_path


def test_cluster_settings_apply_and_restore(spark):
    before = {k: spark.conf.get(k, None) for k in [*CLUSTER_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        apply_cluster_settings(spark, shuffle_partitions=64)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_scratch_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
