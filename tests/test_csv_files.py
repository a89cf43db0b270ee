"""Large CSV exports are cut into files, so that no task reads much."""

import glob
import tempfile

from quillspark.sources.files import read_csv, write_csv


def test_large_csv_exports_are_cut_into_files(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(spark.range(250_000).coalesce(1), path)
    assert len(glob.glob(path + "/part-*.csv")) == 3
    assert read_csv(spark, path).count() == 250_000
