"""Session helpers."""

from civicstat import session


def test_configure_and_work_dirs(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    root = session.checkpoint_root(spark)
    a, b = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b
