"""Jobs that are run again by another application on the same folders."""

from __future__ import annotations

import subprocess
import sys

RUN = """
import sys
from pyspark.sql import SparkSession
from keystone.session import state_path
from keystone.sources.catalog import publish_tables
folder = sys.argv[1]
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", folder + "/warehouse")
         .config("spark.checkpoint.dir", folder + "/checkpoints").getOrCreate())
publish_tables(spark, {"numbers": spark.range(3)}, {"big": "SELECT id FROM shop.numbers WHERE id > 0"}, "shop")
print("RESULT", spark.table("shop.numbers").count(), spark.table("shop.big").count(), state_path(spark, "job", "source"))
"""


def test_another_application_finds_its_state_and_publishes_again(scratch):
    results = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", RUN, scratch], capture_output=True, text=True, timeout=120)
        results.append([line for line in done.stdout.splitlines() if line.startswith("RESULT 3 2 ")])
    assert results[0] and results[0] == results[1]
