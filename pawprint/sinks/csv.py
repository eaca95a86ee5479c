"""Report export as CSV in the two dialects the charts use.

* ``iso``: ``yyyy-MM-dd`` dates, LF line ends, written by Spark's CSV writer.
* ``us``: ``M/d/yy`` dates, CRLF line ends and no line end after the last row. Spark's
  CSV writer allows only one-character separators and always ends the last line, so
  this dialect is assembled as one text value and written as a single file.

A report has one row per day of its window, so it is moved into one task (``repartition(1)``,
after all upstream work ran in parallel) and written as one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.schemas import REPORT_MEASURES

DIALECTS = {"iso": "yyyy-MM-dd", "us": "M/d/yy"}


def write_report_csv(report: DataFrame, path: str, dialect: str = "iso", measures: Sequence[str] = REPORT_MEASURES) -> None:
    """Replace the report file at ``path``: a header, ``date`` first, rows in date order."""
    date_text = F.date_format(F.to_date("date"), DIALECTS[dialect])
    if dialect == "iso":
        (
            report.select(date_text.alias("date"), *measures)
            .repartition(1)
            .sortWithinPartitions("date")
            .write.mode("overwrite")
            .option("header", True)
            .csv(path)
        )
        return
    header = ",".join(["date", *measures])
    line = F.concat_ws(",", date_text, *[F.col(m).cast("string") for m in measures])
    text = report.select(F.to_date("date").alias("_d"), line.alias("_line")).agg(
        F.concat_ws("\r\n", F.lit(header), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_d", "_line"))), lambda x: x["_line"]), "\r\n")).alias("value")
    )
    _write_single_text(text, path)


def _write_single_text(text: DataFrame, path: str) -> None:
    """Write a one-row, one-column text frame as a file whose content is exactly that value."""
    spark = text.sparkSession
    value = text.first()["value"]
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "report.csv"), True)
    try:
        out.write(bytearray(value.encode("utf-8")))
    finally:
        out.close()


def report_csv_schema(measures: Sequence[str] = REPORT_MEASURES) -> T.StructType:
    return T.StructType([T.StructField("date", T.DateType())] + [T.StructField(m, T.LongType()) for m in measures])


def read_report_csv(spark: SparkSession, path: str, dialect: str = "iso", measures: Sequence[str] = REPORT_MEASURES) -> DataFrame:
    """Read a report file back with a declared schema; ``date`` is parsed in the dialect's format."""
    return (
        spark.read.schema(report_csv_schema(measures))
        .option("header", True)
        .option("dateFormat", DIALECTS[dialect])
        .option("mode", "FAILFAST")
        .csv(path)
    )
