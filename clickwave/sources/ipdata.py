"""The IP range file and the region sheet export, read as line-numbered rows.

Both files are small dimensions whose line order matters (the later line
wins a tie), and Spark's CSV reader does not keep line positions. Each file
is therefore read whole, split into numbered lines, and its fields are cut
with the same no-quoting comma rule as the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwave.functions import comma_fields, field, strict_int


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_no, line_no, line`` for every line of the files under ``path``.

    ``file_no`` ranks the files by path (a window over the file list only,
    which is small); lines are numbered from 1 within each file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), "value"
    )
    body = F.regexp_replace("value", r"(?:\r\n|\r|\n)\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r\n|\r|\n", -1))
    numbered = files.select("file_path", F.posexplode(lines).alias("pos", "line"))
    ranks = (
        files.select("file_path")
        .distinct()
        .withColumn("file_no", F.row_number().over(Window.orderBy("file_path")))
    )
    return numbered.join(ranks, "file_path").select(
        "file_no", (F.col("pos") + 1).alias("line_no"), "line"
    )


def _required_int(text: Column, what: str) -> Column:
    """A strict integer, NULL for empty text, and a job failure for anything else."""
    value = strict_int(text)
    bad = text.isNotNull() & (text != "") & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unreadable {what}: "), text))).otherwise(value)


def read_ip_ranges_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``start,end,code`` lines (no quoting; extra fields ignored).

    ``seq`` orders the lines: by file path, then by line. Blank lines are
    skipped. A line with fewer than three fields or a code that is not an
    integer fails the job, as does a missing file.
    """
    lines = _numbered_lines(spark, path).filter(F.col("line") != "")
    f = comma_fields("line")
    rows = lines.select(
        (F.shiftleft(F.col("file_no").cast("bigint"), 32) + F.col("line_no")).alias("seq"),
        "line",
        f.alias("_f"),
    )
    short = F.size("_f") < 2
    return rows.select(
        "seq",
        F.when(short, F.raise_error(F.concat(F.lit("unreadable range line: "), F.col("line")))).otherwise(
            field("_f", 0)
        ).alias("ip_start"),
        field("_f", 1).alias("ip_end"),
        _required_int(field("_f", 2), "region code").alias("region_code"),
    )


def read_region_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """A sheet export with one header line: name in column 0, code in column 2.

    ``row_no`` is the sheet row (the header is row 1), so among duplicate
    codes the last row wins downstream. A code that is not a number fails
    the job.
    """
    lines = _numbered_lines(spark, path).filter(F.col("line_no") > 1)
    f = F.split("line", ",", -1)
    code_text = field(f, 2)
    code = code_text.try_cast("double")
    bad = code_text.isNotNull() & (F.trim(code_text) != "") & code.isNull()
    return lines.select(
        (F.shiftleft(F.col("file_no").cast("bigint") - 1, 32) + F.col("line_no")).alias("row_no"),
        field(f, 0).alias("name"),
        field(f, 1).alias("note"),
        F.when(bad, F.raise_error(F.concat(F.lit("unreadable region code: "), code_text))).otherwise(code).alias(
            "code"
        ),
    )
