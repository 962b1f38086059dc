"""Readers for landing files: delimited records, raw text lines and file listings.

Delimited records are parsed in two steps. The file source reads each record as one raw
line (quoting off, the header line of every file skipped, empty lines skipped); then
``from_csv`` splits the line with the real delimiter and quote against the full schema.
Because the split always sees the whole schema, which records count as malformed never
depends on the columns a later query selects. (The plain CSV reader prunes the parse to the
selected columns, which lets malformed lines pass as valid.) The raw line is also exactly
the text a quarantine must keep.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import quote_identifier

CORRUPT_COLUMN = "_corrupt_record"
SOURCE_COLUMN = "source_file"
RUN_COLUMN = "run_id"
FILE_KEY = "file_key"
OFFSET_COLUMN = "offset"

# Field separator used to read a whole line as one field. A line that holds it is malformed
# to that reader, which then reports it as a whole in its corrupt-record column.
_WHOLE_LINE_SEP = "\u0000"

# Characters up to the space are white space to that reader.
_BLANK_LINE = r"\A[\x00-\x20]+\z"

PathArg = str | Sequence[str]

_MAX_LEN = 2147483647

# Reader options (in lower case) that choose files and lines; the others say how a record is parsed.
_FILE_OPTIONS = {
    "pathglobfilter", "recursivefilelookup", "modifiedbefore", "modifiedafter",
    "ignorecorruptfiles", "ignoremissingfiles", "linesep", "comment",
}

_MANIFEST_SCHEMA = "path string, file_path string, length bigint, modified timestamp"


def _as_list(paths: PathArg) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def root_path(root: str) -> str:
    """The path part of a root URI, without spare slashes (``file:/a//b/`` -> ``/a/b``)."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    return re.sub("/+", "/", path).rstrip("/")


def relative_to(path: Column, root: str) -> Column:
    """The part of a decoded, fully qualified file path below ``root``."""
    prefix = root_path(root) + "/"
    pos = F.locate(prefix, path)
    start = pos + F.lit(len(prefix))
    return F.when(pos > 0, path.substr(start, F.lit(_MAX_LEN))).otherwise(path)


def decoded_file_path(uri: str = "_metadata.file_path") -> Column:
    """The scanned file's qualified path with URL escapes (``%20`` ...) decoded.

    ``_metadata.file_path`` is a URI; listing sources report decoded paths. A literal ``+``
    is protected so that decoding does not turn it into a space.
    """
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def _with_source(df: DataFrame, root: str | None) -> DataFrame:
    path = decoded_file_path()
    return df.withColumn(SOURCE_COLUMN, relative_to(path, root) if root else path)


def _split_options(options: dict[str, str] | None) -> tuple[dict[str, str], dict[str, str]]:
    """Options for the reader of files and lines, and options for the parser of records."""
    files, records = {"recursiveFileLookup": "true"}, {}
    for name, value in (options or {}).items():
        if name.lower() == "recursivefilelookup":
            name = "recursiveFileLookup"
        (files if name.lower() in _FILE_OPTIONS else records)[name] = str(value)
    return files, records


def file_name_of(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def period_of(file_name: Column) -> Column:
    """A delivery's period: the file name before its first ``.``, after its last ``_``.

    Null when that text has no ``_``. Directory names never take part.
    """
    stem = F.substring_index(file_name, ".", 1)
    return F.when(F.instr(stem, "_") > 0, F.substring_index(stem, "_", -1))


def ddl_of(schema: T.StructType) -> str:
    """A DDL column list (``a string, b int``) for a schema."""
    return ", ".join(
        "`" + f.name.replace("`", "``") + "` " + f.dataType.simpleString() for f in schema.fields
    )


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _schema_of(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _zero_byte_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The files of a listing that hold nothing; file sources give no row for them."""
    listed = spark.createDataFrame([(uri,) for uri in files.inputFiles()], "uri string")
    # Without a host the two forms differ: file:///a here, file:/a in the listing.
    path = F.regexp_replace(decoded_file_path("uri"), "^([^:/]+):///", "$1:/")
    found = files.select(F.col("path").alias("file_path"))
    empty = listed.select(path.alias("file_path")).join(found, "file_path", "left_anti")
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    rows = []
    for row in empty.toLocalIterator():
        path = hadoop.Path(row.file_path)
        status = path.getFileSystem(conf).getFileStatus(path)
        rows.append((row.file_path, 0, datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)))
    return spark.createDataFrame(rows, "file_path string, length bigint, modified timestamp")


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    conf = spark._jsc.hadoopConfiguration()
    found = [(p, spark._jvm.org.apache.hadoop.fs.Path(p)) for p in paths]
    return [p for p, path in found if path.getFileSystem(conf).exists(path)]


def list_files(spark: SparkSession, path: PathArg, root: str) -> DataFrame:
    """The file at each ``path``, or every file under it: path relative to ``root``, size and time.

    Only the listing is read, never the contents. A missing path gives no rows. Hidden files
    (names starting with ``_`` or ``.``) are skipped, as by every Spark file source.
    """
    paths = _existing(spark, _as_list(path))
    if not paths:
        return _empty(spark, _schema_of(_MANIFEST_SCHEMA))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    rows = files.select(F.col("path").alias("file_path"), "length", F.col("modificationTime").alias("modified"))
    return rows.union(_zero_byte_files(spark, files)).select(
        relative_to(F.col("file_path"), root).alias("path"), "file_path", "length", "modified"
    )


def file_manifest(spark: SparkSession, root: str, match: str | None = None) -> DataFrame:
    """Every file under ``root``, recursively, as :func:`list_files` gives it.

    ``matched`` tells whether the relative path contains ``match`` (case-sensitive).
    """
    matched = F.col("path").contains(match) if match is not None else F.lit(True)
    return list_files(spark, root, root).withColumn("matched", matched)


def read_text_lines(
    spark: SparkSession, paths: PathArg, root: str | None = None, with_source: bool = False
) -> DataFrame:
    """One row per line of the files, without the newline; header and empty lines kept.

    Only a newline ends a line, so carriage returns stay in the text. With ``with_source`` each line
    carries its file and the ``offset`` at which the task that read it began.
    """
    paths = _as_list(paths)
    if not paths:
        cols = [T.StructField("value", T.StringType())]
        if with_source:
            cols += [T.StructField(OFFSET_COLUMN, T.LongType()), T.StructField(SOURCE_COLUMN, T.StringType())]
        return _empty(spark, T.StructType(cols))
    df = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    return _with_source(df.withColumn(OFFSET_COLUMN, F.col("_metadata.file_block_start")), root) if with_source else df


def read_records(
    spark: SparkSession,
    paths: PathArg,
    schema: T.StructType | str,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
    quote: str = '"',
    escape: str = "\\",
    corrupt_column: str = CORRUPT_COLUMN,
    root: str | None = None,
    with_source: bool = False,
    parse_options: dict[str, str] | None = None,
) -> DataFrame:
    """Delimited records with the schema's columns plus a corrupt-record column.

    A record is a non-empty line after each file's header, also one of only white space. It is
    valid when it splits into exactly as many fields as the schema has; then the marker is null. Otherwise its columns
    take the first fields it has (the rest null) and the marker holds the raw line. Empty
    fields are null and spaces are kept. Where the schema has whole numbers, a field must consist of ASCII
    digits with an optional sign and fit the column's type. With ``with_source`` a ``source_file`` column holds
    the file's path (relative to ``root`` when given).
    """
    schema = _schema_of(schema)
    data_fields = [f for f in schema.fields if f.name != corrupt_column]
    full = T.StructType(data_fields + [T.StructField(corrupt_column, T.StringType())])
    out_fields = list(full.fields)
    if with_source:
        out_fields.append(T.StructField(SOURCE_COLUMN, T.StringType()))
    paths = _as_list(paths)
    if not paths:
        return _empty(spark, T.StructType(out_fields))
    file_options, record_options = _split_options(parse_options)
    lines = (
        spark.read.format("csv")
        .options(**file_options)
        .schema("value string, whole string")
        .option("columnNameOfCorruptRecord", "whole")
        .option("sep", _WHOLE_LINE_SEP)
        .option("quote", "")
        .option("header", str(header).lower())
        .option("encoding", encoding)
        .load(paths)
    )
    # That reader leaves out lines of only white space, so a text scan adds them.
    blank = spark.read.options(**file_options).text(paths).where(F.col("value").rlike(_BLANK_LINE))
    source = [SOURCE_COLUMN] if with_source else []
    if with_source:
        lines, blank = _with_source(lines, root), _with_source(blank, root)
    lines = lines.select(F.coalesce("whole", "value").alias("value"), *source).union(blank.select("value", *source))
    return parse_lines(lines, full, {**record_options, "sep": sep, "quote": quote, "escape": escape}, corrupt_column, source)


def parse_lines(
    lines: DataFrame, schema: T.StructType, options: dict[str, str], corrupt_column: str = CORRUPT_COLUMN, keep: Sequence[str] = ()
) -> DataFrame:
    """Split lines held in ``value`` into records as :func:`read_records` does; ``keep`` names columns to carry along."""
    options = {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_column}
    # The parser itself would take digits of any script, so whole numbers are read as text first.
    whole = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.IntegralType)}
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in whole else f for f in schema.fields])
    parsed = F.from_csv("value", ddl_of(as_text), options)
    # The parsed struct leaves through a one-row generator: a later filter on the marker
    # then stays above the parse instead of being pushed below it with a second copy of
    # the parse, so every line is parsed once.
    if not whole:
        return lines.select(F.inline(F.array(parsed)), *keep)
    records = lines.select(F.col("value").alias("_line"), *keep, F.inline(F.array(parsed)))
    texts = {name: F.col(quote_identifier(name)) for name in whole}
    numbers = {name: F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(whole[name])) for name, text in texts.items()}
    misfit = reduce(Column.__or__, [texts[name].isNotNull() & numbers[name].isNull() for name in whole])
    marker = F.coalesce(F.col(corrupt_column), F.when(misfit, F.col("_line")))
    return records.withColumns({**numbers, corrupt_column: marker}).select(*map(quote_identifier, schema.fieldNames()), *keep)


def read_with_options(
    spark: SparkSession,
    paths: PathArg,
    schema: T.StructType | str,
    options: dict[str, str] | None = None,
    fmt: str = "csv",
    corrupt_column: str = CORRUPT_COLUMN,
    root: str | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read any file format with a schema and caller options, keeping malformed records.

    The mode is always PERMISSIVE, whatever the caller asked for, and the corrupt-record
    column is added when the schema lacks it. Delimited text goes through
    :func:`read_records`, so the valid/invalid split never depends on later projections.
    With ``multiLine`` a record may span lines, so Spark's own reader finds the records.
    With ``with_source`` a ``source_file`` column holds the file's path (relative to ``root``
    when given).
    """
    opts = {k: v for k, v in (options or {}).items() if k.lower() != "mode"}
    schema = _schema_of(schema)
    lower = {k.lower(): str(v) for k, v in opts.items()}
    by_line = lower.get("multiline", "false").lower() != "true"
    if fmt == "csv" and by_line:
        handled = {"sep", "delimiter", "header", "encoding", "charset", "quote", "escape", "columnnameofcorruptrecord"}
        return read_records(
            spark,
            paths,
            schema,
            sep=lower.get("sep", lower.get("delimiter", ",")),
            header=lower.get("header", "false").lower() == "true",
            encoding=lower.get("encoding", lower.get("charset", "UTF-8")),
            quote=lower.get("quote", '"'),
            escape=lower.get("escape", "\\"),
            corrupt_column=corrupt_column,
            root=root,
            with_source=with_source,
            parse_options={k: str(v) for k, v in opts.items() if k.lower() not in handled},
        )
    if fmt == "json" and by_line:
        return read_json_records(spark, paths, schema, opts, corrupt_column, root, with_source)
    if corrupt_column not in schema.fieldNames():
        schema = schema.add(corrupt_column, T.StringType())
    records = (
        spark.read.format(fmt)
        .options(**opts)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .schema(schema)
        .load(_as_list(paths))
    )
    return _with_source(records, root) if with_source else records


def read_json_records(
    spark: SparkSession,
    paths: PathArg,
    schema: T.StructType | str,
    options: dict[str, str] | None = None,
    corrupt_column: str = CORRUPT_COLUMN,
    root: str | None = None,
    with_source: bool = False,
) -> DataFrame:
    """UTF-8 JSON-lines records with a corrupt-record column, parsed per line by ``from_json``.

    As with delimited text, the whole schema is always parsed, so a later projection
    cannot change which lines are corrupt. Empty lines are no records; a line that is not an
    object, or holds a value that does not fit its column, is corrupt.
    """
    schema = _schema_of(schema)
    fields = [f for f in schema.fields if f.name != corrupt_column]
    full = T.StructType(fields + [T.StructField(corrupt_column, T.StringType())])
    source = [SOURCE_COLUMN] if with_source else []
    paths = _as_list(paths)
    if not paths:
        return _empty(spark, T.StructType(full.fields + [T.StructField(c, T.StringType()) for c in source]))
    file_options, record_options = _split_options({k: v for k, v in (options or {}).items() if k.lower() != "mode"})
    opts = {**record_options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt_column}
    lines = spark.read.options(**file_options).text(paths)
    if with_source:
        lines = _with_source(lines, root)
    lines = lines.where("value <> ''")
    parsed = lines.select(F.col("value").alias("_line"), *source, F.inline(F.array(F.from_json("value", full, opts))))
    marker = F.when(F.ltrim("_line").startswith("{"), F.col(corrupt_column)).otherwise(F.col("_line"))
    return parsed.withColumn(corrupt_column, marker).select(*full.fieldNames(), *source)


def read_delimited(
    spark: SparkSession,
    paths: PathArg,
    schema: T.StructType | str,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Typed delimited records, valid or not, with no corrupt-record column.

    A record with a different field count keeps its first fields; missing ones are null.
    """
    return spark.read.csv(
        _as_list(paths),
        schema=schema,
        sep=sep,
        header=header,
        encoding=encoding,
        recursiveFileLookup=True,
    )


def read_untyped(
    spark: SparkSession, paths: PathArg, sep: str = ";", header: bool = True, encoding: str = "UTF-8"
) -> DataFrame:
    """Delimited records without a schema: columns named by the header, all strings."""
    return spark.read.csv(
        _as_list(paths), sep=sep, header=header, inferSchema=False, encoding=encoding,
        recursiveFileLookup=True,
    )


def read_drop_malformed(
    spark: SparkSession,
    paths: PathArg,
    schema: T.StructType | str,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Only the records with exactly the schema's field count; the rest are discarded.

    Built on :func:`read_records` so that counting, collecting and projecting all see the
    same rows (the reader's own DROPMALFORMED mode does not guarantee that).
    """
    recs = read_records(spark, paths, schema, sep=sep, header=header, encoding=encoding)
    return recs.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def table_read_schema(
    spark: SparkSession,
    table: str,
    partition_column: str,
    load_time_column: str,
    corrupt_column: str = CORRUPT_COLUMN,
) -> T.StructType:
    """The target's business columns, in table order, plus a corrupt-record column."""
    fields = [
        f for f in spark.table(table).schema.fields if f.name not in (partition_column, load_time_column)
    ]
    return T.StructType(fields + [T.StructField(corrupt_column, T.StringType())])


def read_for_table(
    spark: SparkSession,
    paths: PathArg,
    table: str,
    partition_column: str,
    load_time_column: str,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
    corrupt_column: str = CORRUPT_COLUMN,
) -> DataFrame:
    """Landing files read with the schema the catalog gives the target table."""
    schema = table_read_schema(spark, table, partition_column, load_time_column, corrupt_column)
    return read_records(
        spark, paths, schema, sep=sep, header=header, encoding=encoding, corrupt_column=corrupt_column
    )


def feed_records(
    spark: SparkSession,
    root: str,
    match: str,
    schema: T.StructType | str,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
    quote: str = '"',
) -> DataFrame:
    """Records of every file under ``root`` whose relative path contains ``match``.

    The listing (paths only) decides which files are scanned, so other feeds beside them
    are never opened. Each record carries its file's relative path in ``source_file``.
    """
    files = file_manifest(spark, root, match).where(F.col("matched"))
    paths = [r["file_path"] for r in files.select("file_path").collect()]
    return read_records(
        spark, paths, schema, sep=sep, header=header, encoding=encoding, quote=quote, root=root, with_source=True
    )


def feed_paths(spark: SparkSession, root: str, match: str) -> list[str]:
    """Qualified paths of the files under ``root`` whose relative path contains ``match``."""
    files = file_manifest(spark, root, match).where(F.col("matched"))
    return [r["file_path"] for r in files.select("file_path").collect()]


def read_archive(
    spark: SparkSession, root: str, audit: DataFrame, schema: str = "value string", fmt: str = "text"
) -> DataFrame:
    """Rows that loads archived or set aside under ``root``, with their run and source file.

    The audit names the folder of each file, so what a repeated or broken-off run left behind
    is not read. Run ids are read as text and keep their exact form.
    """
    full = f"{schema}, {RUN_COLUMN} string, {FILE_KEY} string"
    try:
        rows = spark.read.schema(full).format(fmt).load(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        rows = _empty(spark, _schema_of(full))
    files = audit.where(F.col("path").isNotNull()).select(RUN_COLUMN, FILE_KEY, F.col("path").alias(SOURCE_COLUMN))
    return rows.join(files, [RUN_COLUMN, FILE_KEY]).drop(FILE_KEY, OFFSET_COLUMN)
