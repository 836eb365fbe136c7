"""The command line writes reports and single jobs."""

import tempfile

from citylens.__main__ import main
from citylens.plans import housing
from tests.conftest import scale_dir


def test_report_as_parquet(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["report", "housing", "--source", scale_dir("sf0.001"), "--out", out,
          "--class", "C", "--format", "parquet"])
    back = spark.read.parquet(f"{out}/housing/rent_impairing")
    want = housing.housing_rent_impairing(spark, scale_dir("sf0.001"), {"class": "C"})
    assert sorted(back.collect()) == sorted(want.collect())
