"""Read and write the three manually maintained label sheets as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyweir.sources import files
from tallyweir.sources.tables import SCHEMAS, create_small_df

SHEET_NAMES = ("anomaly_labels", "category_corrections", "manual_labels")

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 1_000_000

log = logging.getLogger(__name__)


def write_sheet(rows: DataFrame, folder: str, sheet: str) -> None:
    """Write a label sheet to the CSV directory ``<folder>/<sheet>.csv``."""
    writer = rows.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(f"{folder}/{sheet}.csv")


def read_sheet(spark: SparkSession, folder: str, sheet: str) -> DataFrame:
    """Read the file or directory ``<folder>/<sheet>.csv``. Empty fields become null; a missing sheet yields no rows."""
    path = f"{folder}/{sheet}.csv"
    if not files.exists(spark, path):
        log.warning("no label sheet at %s; going on without its labels", path)
        return create_small_df(spark, [], SCHEMAS[sheet])
    reader = spark.read.schema(SCHEMAS[sheet]).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(path)
