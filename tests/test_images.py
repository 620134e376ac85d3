"""Screening a folder of uploaded images."""

from folio.sources import images


def test_many_small_files_share_tasks(spark, tmp_path):
    """The files are made up for the test: a PNG header and nothing else."""
    most = images.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    for i in range(most + 20):
        (tmp_path / f"{i}.png").write_bytes(bytes.fromhex("89504E470D0A1A0A"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # each file would be a task of its own
    try:
        files = images.image_file_screen(spark, str(tmp_path))
        assert files.rdd.getNumPartitions() <= most
        assert files.where("accepted").count() == most + 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
