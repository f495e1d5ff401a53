"""Readers and writers for raw records, stored stages and CSV reports.

Raw comments and stories arrive as JSON lines (stories bzip2-compressed), the stance sheet
as a CSV with a header.  Every reader takes a declared schema: inference costs a full extra
pass over the input and guesses types differently from file to file.  Intermediate stages are
Parquet, so later jobs resume from them with column pruning and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from .. import schemas

# CSV options that keep every character of a text cell through a write and a read:
# quotes are escaped by doubling, cells may span lines, and outer spaces are not trimmed.
CSV_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marker for NULL on read.  The writer leaves a NULL cell bare and quotes an empty string
# (``""``); with a NUL character as the reader's null marker, a bare cell reads as NULL and a
# quoted empty cell as ``''`` instead of both becoming NULL.
NULL_ON_READ = "\u0000"


def _as_crawled(schema: StructType) -> StructType:
    """``schema`` with whole numbers as text: crawls write them as ``7``, ``"7"`` or ``7.0``."""
    return StructType([StructField(f.name, StringType() if _is_whole(f) else f.dataType) for f in schema])


def _is_whole(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegerType, LongType))


def _whole_number(raw: Column, field: StructField) -> Column:
    """The number that a text stands for; NULL if it is none, has a fraction or is out of range."""
    number = raw.try_cast("decimal(38,6)")
    return F.when(number % 1 == 0, number).try_cast(field.dataType)


def _read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines under a declared schema; a broken line or a wrong type fails the job."""
    rows = spark.read.schema(_as_crawled(schema)).option("mode", "FAILFAST").json(path)

    def strict(field: StructField) -> Column:
        number = F.col(field.name).cast("decimal(38,6)")
        wrong = F.raise_error(F.concat(F.lit(f"no whole number in {field.name}: "), F.col(field.name)))
        return F.when(number % 1 != 0, wrong.cast(field.dataType)).otherwise(number.cast(field.dataType))

    return rows.select([(strict(f) if _is_whole(f) else F.col(f.name)).alias(f.name) for f in schema])


def read_with_bad_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comment records, and ``bad_line`` with each line that is none, unchanged.

    A line is bad if it is no JSON object, breaks off, or has text where a whole number belongs.  All
    other columns are NULL then.  A dump that was cut short or damaged thus loads without loss.
    """
    schema = schema or schemas.COMMENTS
    read_as = StructType([*_as_crawled(schema), StructField("__broken", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken"}
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.from_json("value", read_as, options).alias("r"))
    typed = lines.select("value", "r", *[
        (_whole_number(F.col("r")[f.name], f) if _is_whole(f) else F.col("r")[f.name]).alias(f.name) for f in schema])
    bad = F.col("r").isNull() | F.col("r.__broken").isNotNull()
    for f in filter(_is_whole, schema):
        bad = bad | (F.col("r")[f.name].isNotNull() & F.col(f.name).isNull())
    marked = typed.withColumn("bad_line", F.when(bad, F.col("value")))
    return marked.select(*[F.when(F.col("bad_line").isNull(), F.col(f.name)).alias(f.name) for f in schema], "bad_line")


def read_comments(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comment records, one JSON object per line, under a declared schema."""
    return _read_records(spark, path, schema or schemas.COMMENTS)


def read_submissions(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Story records as JSON lines; a compressed file (``.bz2``, ``.gz``) is decoded by extension.

    bzip2 input stays splittable, so a large story dump is still read by many tasks.
    """
    return _read_records(spark, path, schema or schemas.SUBMISSIONS)


def read_labels(
    spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False
) -> DataFrame:
    """The stance label sheet: a CSV with a header, codes as integers, ids exactly as written."""
    reader = (spark.read.option("header", "true").option("nullValue", NULL_ON_READ)
              .options(**CSV_TEXT_OPTIONS))
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema or schemas.LABELS).csv(path)


def write_stage(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Store a stage as Parquet, packed with zstd: tables of grams take about 40% less room than with snappy.

    ``mode='overwrite'`` replaces an earlier stage, ``mode='error'`` refuses to touch an existing
    one.  ``partition_by`` lays the stage out by columns so later reads prune whole folders.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Resume from a stored stage; array and vector columns come back as written."""
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a report as CSV with a header; text cells survive commas, quotes and line breaks."""
    df.write.mode(mode).option("header", "true").options(**CSV_TEXT_OPTIONS).csv(path)


def read_report(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True
) -> DataFrame:
    """Read a CSV report back, typed by ``schema`` or as all-string columns."""
    reader = (
        spark.read.option("header", "true" if header else "false")
        .option("multiLine", "true")
        .option("nullValue", NULL_ON_READ)
        .options(**CSV_TEXT_OPTIONS)
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def consolidate_report(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: StructType | None = None,
    header: bool = True,
) -> None:
    """Merge a report's part files into one CSV data file with a single header.

    Only for aggregated reports: all rows pass through one writer task.
    """
    report = read_report(spark, src, schema=schema, header=header)
    (
        report.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true" if header else "false")
        .options(**CSV_TEXT_OPTIONS)
        .csv(dst)
    )


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
