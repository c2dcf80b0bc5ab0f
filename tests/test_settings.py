"""Cluster settings helper and published-table reader."""

from timeclerk.plans import settings
from timeclerk.sources.storage import new_run_dir, write_new
from timeclerk.sources.tables import read_published, read_table, table_path


def test_apply_runtime_settings_sets_and_overrides(spark):
    keys = list(settings.RUNTIME_SETTINGS)
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        settings.apply_runtime_settings(spark, {"spark.sql.shuffle.partitions": "8"})
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_read_published_without_partition_column(spark, data_dir):
    run = new_run_dir(spark, "settings_test")
    write_new(read_table(spark, data_dir, "holidays"), table_path(run, "holidays"))
    df = read_published(spark, run, "holidays", "att_month")
    assert df.columns == ["holiday_date", "name"]
    assert df.count() == read_table(spark, data_dir, "holidays").count()
