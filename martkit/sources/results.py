"""Saving and reading job results as CSV.

Results are written as a folder of CSV part files with a header and no index
column, in parallel (never funnelled through one task). Readers declare the
schema and tolerate a missing result by returning an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Quotes are doubled; blanks around a value and line breaks within it belong to it.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_result_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_result_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a saved result with a declared schema; a missing result reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)
