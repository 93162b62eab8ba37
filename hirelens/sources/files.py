"""File sources and sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from hirelens import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table under its declared schema.

    With no ``schema`` the declared one from ``hirelens.schemas`` is used when the table is
    known. Reading under a declared schema makes Spark fail on a column whose stored type
    does not fit, instead of silently widening it, and keeps the plan's ``ReadSchema``
    limited to the declared columns so later projections prune further.
    """
    declared = schema if schema is not None else schemas.SOURCE_SCHEMAS.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(folder, name))


def check_stored_types(spark: SparkSession, folder: str, name: str) -> None:
    """Raise ``TypeError`` if table ``name`` lacks a declared column or stores it with another type.

    Timestamps may be stored with or without a time zone.
    """
    stored = {name: kind.removesuffix("_ntz") for name, kind in spark.read.parquet(table_path(folder, name)).dtypes}
    wrong = [f.name for f in schemas.SOURCE_SCHEMAS[name] if stored.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise TypeError(f"{name}: columns missing or of another type than declared: {', '.join(wrong)}")


# Quoted fields with doubled quotes and line breaks, and white space as it is. Where a file's lines
# end in CR LF, line breaks within its fields are read as LF.
_QUOTED = {"multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load plain or gzipped CSV with a header into a declared schema.

    Columns are matched by position and the header line is skipped. Fields may be quoted
    with ``"`` (a doubled quote is a literal quote) and may hold line breaks, for which one task
    reads a whole file. An empty field reads as null, quoted or not; all other text comes back
    as it is. A value that does not fit its column stops the read with an error.
    """
    return spark.read.schema(schema).options(**_QUOTED, header=True, mode="FAILFAST").csv(path)


def load_csv_inferred(
    spark: SparkSession,
    path: str,
    column_types: dict[str, str] | None = None,
) -> DataFrame:
    """Load CSV with inferred column types, then replace the types of selected columns.

    Inference runs once over the files; the inferred schema is patched with
    ``column_types`` (a column name to a Spark SQL type such as ``"string"``, so ids keep
    their leading zeros) and the data is read with the result. Columns not named keep the
    inferred type. Quoted fields may hold line breaks.
    """
    base = spark.read.options(**_QUOTED, header=True)
    inferred = base.option("inferSchema", True).csv(path).schema
    overrides = column_types or {}
    unknown = set(overrides) - set(inferred.fieldNames())
    if unknown:
        raise ValueError(f"override for columns not in the file: {sorted(unknown)}")
    fields = [
        StructField(f.name, _parse_type(overrides[f.name]) if f.name in overrides else f.dataType, True)
        for f in inferred.fields
    ]
    return base.schema(StructType(fields)).option("mode", "FAILFAST").csv(path)


def _parse_type(type_name: str) -> DataType:
    return DataType.fromDDL(type_name)


def load_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Load dirty CSV exports as text, numbering each row within its file.

    Every column is a string, and empty or missing fields are empty strings. Columns go by the
    names in each file's own first line, so files may order them differently and have any number
    of them; fields beyond those names are left out. Quoted fields may hold line breaks, for which
    one task reads a whole file. ``source_file`` is the file's path, ``delivered_at`` its
    modification time and ``line_no`` the 1-based number of the data row.
    """
    # Read as a single column, every record with more of them counts as corrupt and is kept whole.
    whole = spark.read.schema("_c0 string, _record string").options(**_QUOTED, columnNameOfCorruptRecord="_record").csv(path)
    place = [F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("_seq")]
    heads = whole.select(*place, F.coalesce("_record", "_c0").alias("_record")).groupBy("source_file").agg(
        F.min(F.struct("_seq", "_record")).alias("_first")
    )
    # One row for each file, like Spark's own list of the files.
    heads = spark.createDataFrame(heads.select("source_file", "_first.*").collect(), "source_file string, _start long, _head string")
    most = heads.agg(F.max(F.size(F.split("_head", ",")))).first()[0] or 1
    fields = StructType([StructField(f"_c{i}", StringType()) for i in range(most)])
    # Every name gets a parser of its own, and each would take a buffer of a million characters.
    options = {"quote": '"', "escape": '"', "inputBufferSize": "1024"}
    parsed = F.from_csv("_head", fields.simpleString()[7:-1].replace(":", " "), options)
    heads = heads.withColumn("_parsed", parsed).select("source_file", "_start", F.array(*[F.col("_parsed")[c] for c in fields.names]).alias("_names"))
    named = heads.select(F.posexplode("_names").alias("at", "name")).where("name is not null")
    names = [r.name for r in named.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    place_of = {name: F.array_position("_names", F.lit(name)).cast("int") for name in names}
    rows = spark.read.schema(fields).options(**_QUOTED).csv(path)
    rows = rows.select(*place, F.col("_metadata.file_modification_time").alias("delivered_at"), F.array(*fields.names).alias("_values"))
    return (
        rows.join(F.broadcast(heads), "source_file")
        .where(F.col("_seq") > F.col("_start"))
        .select(
            "source_file",
            *[F.coalesce(F.when(at > 0, F.get("_values", at - 1)), F.lit("")).alias(name) for name, at in place_of.items()],
            "delivered_at",
            (F.col("_seq") - F.col("_start")).alias("line_no"),
        )
    )


def write_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write rows as JSON Lines, replacing earlier output and keeping null fields.

    JSON Lines lets every task write its own part file; the rows are not gathered into one
    array on one machine. Timestamps keep their microseconds. ``compression`` is a codec such as
    ``gzip``, which Spark's reader recognises by the files' names.
    """
    json_writer(df, compression).json(path)


def json_writer(df: DataFrame, compression: str = "none"):
    """A ``DataFrameWriter`` for JSON Lines that replaces earlier output and keeps nulls."""
    return (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("compression", compression)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    )


# ISO-8601 with microseconds and the zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
