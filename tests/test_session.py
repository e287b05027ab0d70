"""Session helpers: the shared state folder and temporary state-partition settings."""

from tallyspark.session import checkpoint_root, new_state_dir, state_partitions, use_utc


def test_state_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_state_dir(spark, "job"), new_state_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_state_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_utc(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
