"""Landed endpoint payloads: JSON files, each one array of flat records, read
into typed tables with the endpoint's equality filters.

Every endpoint has a declared schema (nothing is inferred), the filters it
accepts, and the filters it requires. Unknown fields are ignored and absent
fields are null. Records that do not fit the schema are set aside with the
name of their file instead of failing the read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas
from gridcast.sources.store import path_exists

CORRUPT = "_corrupt_record"
# ISO-8601 with microseconds and a UTC offset, as the payloads carry it.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Files below a subfolder of this name hold one payload per line.
LINES = "lines"
# Parquet files below a subfolder of this name hold many landed files: file_path and value (the text).
BUNDLES = "bundles"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Endpoint:
    table: str
    filters: tuple[str, ...]
    required: tuple[str, ...] = ()


ENDPOINTS = {
    "sessions": Endpoint("sessions", ("year", "session_type", "country_name")),
    "laps": Endpoint("laps", ("session_key", "driver_number")),
    "positions": Endpoint("positions", ("session_key", "driver_number"), ("session_key",)),
    "weather": Endpoint("weather", ("session_key",), ("session_key",)),
    "pit_stops": Endpoint("pit_stops", ("session_key", "driver_number"), ("session_key",)),
    "intervals": Endpoint("intervals", ("session_key", "driver_number"), ("session_key",)),
    "drivers": Endpoint("drivers", ("session_key", "driver_number")),
}


def read_payloads(spark: SparkSession, folder: str, endpoint: str,
                  **filters) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the payload files under ``folder``: rows typed by
    the endpoint's schema and kept where every given filter equals its
    value; rejects hold (file_name, record) of records that failed the
    schema. A required filter
    left out, or an unknown one, is an error."""
    ep = ENDPOINTS[endpoint]
    missing = [f for f in ep.required if filters.get(f) is None]
    if missing:
        raise ValueError(f"{endpoint}: required filter(s) missing: {', '.join(missing)}")
    unknown = [f for f in filters if f not in ep.filters]
    if unknown:
        raise ValueError(f"{endpoint}: unknown filter(s): {', '.join(unknown)}")
    parsed = parse_records(spark, folder, ep.table)
    bad = F.col("row").isNull()
    rows = parsed.where(~bad).select("row.*")
    for name, value in filters.items():
        if value is not None:
            rows = rows.where(F.col(name) == F.lit(value))
    # A file that is no JSON array is one bad record.
    record = F.when(F.col("readable"), F.col("record")).otherwise(F.col("content"))
    rejects = parsed.where(bad & (F.col("record").isNotNull() | ~F.col("readable")))
    return rows, rejects.select("file_name", record.alias("record"))


def once(value: Column) -> Column:
    """``value`` as a generated column. Spark then parses it once, not again for every
    field that a later step takes from it."""
    return F.explode(F.array(value))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, folders are listed by a few tasks per core. Otherwise Spark starts a task for
    every subfolder, which takes longer than reading small files."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def parse_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every record of the table's payload files under ``folder``, parsed on its own, so
    a bad one never takes the good ones of its file with it: file_path, file_name,
    readable (the file is a JSON array), content (its text where it is not), record
    (the record's text) and row (its columns, null where a value does not fit). A
    file without records has one line with neither record nor row. Where the files were
    written by ``land_records``, this holds for every line of a file instead. A folder
    with bundles (``land_files``) holds nothing else, and its files are those in them."""
    schema = schemas.TABLES[table]
    lines = path_exists(spark, f"{folder}/{LINES}")
    typed = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType(), True)])
    if path_exists(spark, f"{folder}/{BUNDLES}"):
        texts = spark.read.schema("file_path string, value string").parquet(f"{folder}/{BUNDLES}").withColumn(
            "file_name", F.substring_index("file_path", "/", -1))
    else:
        with few_listing_tasks(spark):
            texts = spark.read.option("wholetext", not lines).option("recursiveFileLookup", True).text(folder).select(
                F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"), "value")
    files = texts.select(
        "file_path", "file_name", "value",
        once(F.when(F.startswith(F.ltrim("value"), F.lit("[")), F.from_json("value", "array<string>"))).alias("found"))
    readable = F.col("found").isNotNull()
    records = files.select(
        "file_path", "file_name", readable.alias("readable"), F.when(~readable, F.col("value")).alias("content"),
        F.explode_outer("found").alias("record"))
    parsed = F.from_json("record", typed, {"columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT})
    good = F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT}").isNull()
    return records.select("*", once(parsed).alias("parsed")).select(
        "file_path", "file_name", "readable", "content", "record",
        F.when(good, F.struct(*[F.col(f"parsed.{name}") for name in schema.fieldNames()])).alias("row"))


def land_records(df: DataFrame, folder: str, by: str = "session_key") -> None:
    """Write ``df`` as payloads below ``folder``: one JSON array of flat records per
    (``by`` value, input split), nulls left out, timestamps ISO-8601 with offset.
    Every array is a line, and a file holds many, so the number of files does not
    grow with the values of ``by``. Grouping by input split bounds every array by
    the split size, so no value of ``by`` has to fit in one task."""
    rec = F.struct(*[F.col(c) for c in df.columns])
    arrays = (df.groupBy(F.col(by).alias("landing_key"),
                         F.spark_partition_id().alias("landing_split"))
              .agg(F.to_json(F.collect_list(rec),
                             {"timestampFormat": TIMESTAMP_FORMAT,
                              "ignoreNullFields": "true"}).alias("value")))
    arrays.select("value").write.mode("overwrite").text(f"{folder}/{LINES}")


def land_files(files: DataFrame, folder: str) -> None:
    """Write files (file_path, value) below ``folder`` in bundles. Each keeps its path and text,
    but the store holds few large files, as creating and listing one per session takes long."""
    files.select("file_path", "value").write.mode("overwrite").parquet(f"{folder}/{BUNDLES}")
