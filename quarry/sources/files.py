"""File sources and sinks: CSV, JSON records, top-level JSON arrays, XML and
comma-separated numeric text.

Writers run in parallel, one file per partition, and refuse to write into a folder
that holds any file the DataFrame reads (Spark would delete its own input before
reading it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a missing value when reading CSV, so that a quoted empty field ("")
# reads back as an empty string and only an empty unquoted field reads as null.
CSV_NULL_TOKEN = "\u0000"


def _norm(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    return path.rstrip("/")


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read. Unlike ``inputFiles`` this
    does not list what lies in them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(j).toString() for j in range(roots.size())]
    return found


def check_not_input(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, holds or lies in a file or folder that ``df`` reads."""
    out = _norm(path)
    for src in input_roots(df):
        s = _norm(src)
        if s == out or s.startswith(out + "/") or out.startswith(s + "/"):
            raise ValueError(f"refusing to write {path}: it overlaps the input {src}")


# ---------------------------------------------------------------- CSV

def csv_options(header: bool = True) -> dict[str, str]:
    """One CSV dialect for both directions: doubled quotes, quoted line breaks,
    spaces kept, nulls as empty unquoted fields, empty strings as ``""``."""
    return {
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header line; one file only when ``single_file``."""
    check_not_input(df, path)
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**csv_options()).option("quoteAll", "false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV written in ``csv_options``' dialect.

    With a declared ``schema`` nothing is inferred; without one, column types are
    inferred from the data, which costs an extra pass over it. Empty unquoted fields
    are null, ``""`` is the empty string; ``null_tokens`` lists further texts (such as
    ``NA``) to read as null in string columns.
    """
    reader = spark.read.options(**csv_options(header))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.option("nullValue", CSV_NULL_TOKEN).option("emptyValue", "").csv(path)
    schema = df.schema
    if null_tokens:
        df = df.select(*[
            F.when(F.col(f.name).isin(*null_tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields])
    return df


# ---------------------------------------------------------------- JSON

def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, UTF-8, one object per row with explicit nulls; decimals as numbers."""
    check_not_input(df, path)
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("encoding", "UTF-8").json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      pos_col: str = "pos", file_col: str | None = None) -> DataFrame:
    """Read files that each hold one top-level JSON array of records.

    Each file is one task (a record never spans files) and its text is parsed once;
    ``pos_col`` is the record's 0-based index in its array, so "first occurrence"
    rules can rely on file order. ``file_col`` optionally names the source file.
    A file that is not valid JSON fails the read instead of silently giving no rows.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", T.ArrayType(schema), {"mode": "FAILFAST"})
                        .alias("__records"),
                        F.col("_metadata.file_path").alias("__file"))
    rows = parsed.select("__file", F.posexplode("__records").alias("__pos", "__rec"))
    cols = [F.col(f"__rec.{f.name}").alias(f.name) for f in schema.fields]
    cols.append(F.col("__pos").cast("bigint").alias(pos_col))
    if file_col:
        cols.append(F.col("__file").alias(file_col))
    return rows.select(*cols)


# ---------------------------------------------------------------- XML

def write_xml(df: DataFrame, path: str, root_tag: str = "data", row_tag: str = "row",
              null_value: str = "None", mode: str = "errorifexists") -> None:
    """XML with a ``root_tag`` root, one ``row_tag`` element per record and one child
    per column; nulls as ``null_value``; one document per partition."""
    check_not_input(df, path)
    (df.write.mode(mode).format("xml").option("rootTag", root_tag).option("rowTag", row_tag)
     .option("nullValue", null_value).save(path))


def read_xml(spark: SparkSession, path: str, schema: T.StructType, row_tag: str = "row",
             null_value: str = "None") -> DataFrame:
    return (spark.read.format("xml").schema(schema).option("rowTag", row_tag)
            .option("nullValue", null_value).option("ignoreSurroundingSpaces", "false").load(path))


# ---------------------------------------------------------------- any of the above

WRITERS = {"csv": write_csv, "json": write_json, "xml": write_xml}


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write one report, replacing earlier output, as ``csv``, ``json`` or ``xml``."""
    if fmt not in WRITERS:
        raise ValueError(f"unknown format {fmt!r}; use one of {sorted(WRITERS)}")
    WRITERS[fmt](df, path, mode="overwrite")


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a report written by ``write_report`` with its schema."""
    readers = {"csv": read_csv, "json": read_json, "xml": read_xml}
    return readers[fmt](spark, path, schema)


# ---------------------------------------------------------------- numeric text

def read_numeric_series(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-separated numbers with stray spaces as ``pos, value``.

    ``pos`` counts from 0 in reading order: files by path, lines in file order, and
    numbers along each line; blank fields are skipped. A single line is one record
    and so one task; many lines or files are numbered without gathering them.
    """
    from quarry.operators.sequences import dense_positions

    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__line"), "value")
    items = lines.select("__file", "__block", "__line",
                         F.posexplode(F.split("value", ",")).alias("__i", "__t"))
    values = (items.where(F.trim("__t") != "")
              .select("__file", "__block", "__line", "__i",
                      F.trim("__t").cast("double").alias("value")))
    return dense_positions(values, ["__file", "__block", "__line", "__i"], start=0).select(
        "pos", "value")
