"""Delimited text files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Rows of delimited files under ``path``; columns named by the header, all strings.

    No schema inference: every value stays the text it was written as. An
    unquoted empty field is NULL and a quoted empty field is ''. Quoted
    values may span lines, so each file is read by one task. Where none does,
    large files can be split among tasks without ``multi_line``.
    """
    # The parser yields unquoted empty fields as the null marker and quoted
    # ones as ''; a marker no text contains keeps the two apart.
    return (spark.read
            .option("header", "true")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("sep", sep)
            .option("inferSchema", "false")
            .option("multiLine", str(multi_line).lower())
            .option("escape", '"')
            .csv(path))


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as delimited text with a header; NULL as an empty field, '' quoted."""
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("sep", sep)
     .option("escape", '"')
     .csv(path))
