"""Small bounded tables handed from the driver to a plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def small_table(spark: SparkSession, rows: Sequence[dict], fields: str) -> DataFrame:
    """``rows`` as a DataFrame with the columns of ``fields`` (a DDL list), parsed inside the JVM."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>")))
