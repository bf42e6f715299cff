"""Tests that listing a landing folder uses few tasks regardless of the number of subfolders."""

from gridcrest.sources.file_scan import scan_files


def test_listing_many_folders_uses_one_task_per_core(spark, tmp_path):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    n_files = 100 + 10 * sc.defaultParallelism
    original_parallelism = spark.conf.get(conf_key)
    for i in range(n_files):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "demand.csv").write_text("x")

    def get_next_task_id() -> int:
        return sc._jsc.sc().taskScheduler().newTaskId()

    start_task_id = get_next_task_id()
    assert scan_files(spark, str(tmp_path)).count() == n_files
    assert get_next_task_id() - start_task_id < n_files / 2
    assert spark.conf.get(conf_key) == original_parallelism
