"""Read and write the catalog as directories of CSV files.

Downloads are often malformed, and a bad line must not affect any other. Spark's CSV source stops at
a line with too many fields, misparses an unclosed quote at the end of a line, and skips the first
non-blank line instead of the first line. The files are therefore scanned once as text, and each
line is split into fields independently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat,
    floor,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    translate,
    trim,
    url_decode,
    url_encode,
    when,
)

from tremorlake.functions.evaluation import evaluate_once, row_index_in_task
from tremorlake.functions.fields import derive_magnitude, derive_year, is_year
from tremorlake.operators.cleaning import cast_declared_types
from tremorlake.schemas import HEADER_TIME_COLUMN, RAW_SCHEMA, RAW_COLUMNS
from tremorlake.sources.folders import (
    drop_external_table,
    has_completed_runs,
    latest_run,
    writer_with_success_marker,
    next_run_path,
)
from tremorlake.sources.scratch import unique_name

HEADER_LINE = ",".join([HEADER_TIME_COLUMN, *RAW_COLUMNS[1:]])
ROWS_PER_FILE = 250_000

_LANDED_PATH_PATTERN = r"/download=([^/]+)/part=\d+/[^/]+$"

# Only LF terminates a line. A CR directly before it is stripped during parsing.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Disable file packing so that each file or file split gets its own task.
_NO_FILE_PACKING_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# Escape character -> (regex capturing a field without its closing quote, SQL to unescape it).
# The default dialect unescapes without a regex: 22 of them make a method too large for the JIT.
_CSV_DIALECTS = {
    '"': (r',("(?:[^"]++|"")*+|[^,]*+)[^,]*+', """replace({}, '""', '"')"""),
    "\\": (
        r'(?s),("(?:[^"\\]++|\\.?)*+|[^,]*+)[^,]*+',
        r"""regexp_replace({}, r'\\(["\\])', '$1')""",
    ),
}


def _lines(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame], *extra_cols: Column
) -> DataFrame:
    """Scan text lines with one task per file or file split.

    A file's first line is then the first row of a task that starts at byte 0. The scan is built
    in a separate session and retains its configuration, so the caller's is left unchanged.
    """
    scan_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - scan_session.conf.getAll.items())
    for key, value in (inherited_conf | _NO_FILE_PACKING_SETTINGS).items():
        scan_session.conf.set(key, value)
    view = unique_name("lines")
    starts_file = col("_metadata.file_block_start") == 0
    scan(scan_session).select(
        "value", starts_file.alias("starts_file"), *extra_cols
    ).createGlobalTempView(view)
    lines_df = spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    spark.catalog.dropGlobalTempView(view)
    return lines_df


def _strip_carriage_return(line: Column) -> Column:
    """Strip a trailing CR. Uses byte offsets, as character counts are wrong for invalid UTF-8."""
    byte_length = octet_length(line) - line.endswith("\r").cast("int")
    return substr(line.cast("binary"), lit(1), byte_length).cast("string")


def _extract_fields(field_pattern: str, columns: Sequence[str]) -> Column:
    """Extract the fields for `columns` from `line`, skipping the rest without copying them."""
    line = concat(lit(","), "line")
    if list(columns) == RAW_COLUMNS:
        return regexp_extract_all(line, lit(field_pattern), 1)
    patterns = [
        f"^(?>{field_pattern}){{{RAW_COLUMNS.index(name) + 1}}}" for name in columns
    ]
    return array(*[regexp_extract(line, pattern, 1) for pattern in patterns])


def parse_download_lines(
    lines_df: DataFrame, escape: str = '"', columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Parse unmodified scan output, such as a `stream_downloads` micro-batch, into raw rows.

    Each column is unquoted separately, so column pruning skips that work for unused columns.
    """
    field_pattern, unescape_sql = _CSV_DIALECTS[escape]
    unquote_exprs = [f"""nullif(
            IF(
                startswith(get(fields, {index}), '"'),
                {unescape_sql.format(f"substr(get(fields, {index}), 2)")},
                get(fields, {index})
            ), '') AS {name}""" for index, name in enumerate(columns)]
    extra_cols = lines_df.drop("value", "starts_file").columns
    line = _strip_carriage_return(col("value"))
    is_header = col("starts_file") & (row_index_in_task() == 0)
    return (
        lines_df.select(line.alias("line"), is_header.alias("is_first"), *extra_cols)
        .filter(~col("is_first") & (trim("line") != ""))
        .select(
            evaluate_once(_extract_fields(field_pattern, columns).alias("fields")),
            *extra_cols,
        )
        .selectExpr(*unquote_exprs, *extra_cols)
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    typed: bool = False,
    escape: str = '"',
    columns: Sequence[str] = RAW_COLUMNS,
) -> DataFrame:
    """Read a downloads directory, or its latest extract, skipping each file's first line.

    Each line becomes one row, mapped by position; extra fields are ignored and missing ones are
    null. All columns are strings unless `typed` is set. By default, quotes inside a field are
    escaped by doubling; pass a backslash as `escape` for backslash-escaped feeds. If `columns` is
    a subset, each line is parsed only up to the last requested column.
    """
    input_dir = latest_run(spark, path)
    lines_df = _lines(
        spark, lambda session: session.read.options(**_TEXT_OPTIONS).text(input_dir)
    )
    raw_df = parse_download_lines(lines_df, escape, columns)
    return cast_declared_types(raw_df) if typed else raw_df


def stream_downloads(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream download lines with their `file_name`. Files must appear in `path` atomically.

    A directory of extract runs is rejected, since reading every run would duplicate rows.
    """
    if has_completed_runs(spark, path):
        raise ValueError(
            f"{path} holds extracts that replace each other; name a single run in it"
        )
    # By default Spark would ignore files that are a week older than the newest one.
    options = _TEXT_OPTIONS | {"maxFileAge": "36500d"}
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    file_name = _get_download_name().alias("file_name")
    return _lines(
        spark,
        lambda session: session.readStream.options(**options).text(path),
        file_name,
    )


def register_raw_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a downloads directory as `name`, with the same rows that `read_raw_csv` returns.

    The files back the external table `<name>_lines` and are kept if it is dropped. `name` is a
    temporary view of the 22 parsed columns; other sessions create it with `open_raw_table`.
    """
    lines_table = f"{name}_lines"
    if spark.catalog.tableExists(name) and not spark.catalog.tableExists(lines_table):
        raise ValueError(f"{name} exists and is not an external table of downloads")
    drop_external_table(spark, lines_table)
    spark.catalog.createTable(
        lines_table, latest_run(spark, path), "text", **_TEXT_OPTIONS
    )
    return open_raw_table(spark, name)


def open_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """Create and return a temporary view over the current files of a registered raw table.

    If `name` is database-qualified, the view uses the unqualified name.
    """
    table = spark.catalog.getTable(f"{name}_lines")
    qualified_name = ".".join([table.catalog, *table.namespace, table.name])
    view = name.rpartition(".")[2]
    parse_download_lines(
        _lines(spark, lambda session: session.table(qualified_name))
    ).createOrReplaceTempView(view)
    return spark.table(view)


def _encode_folder_name(file_name: Column) -> Column:
    """URL-encode a file name, replacing "%" with "~" so that it is safe in paths and URIs."""
    return translate(replace(url_encode(file_name), lit("*"), lit("%2A")), "%", "~")


def _get_download_name() -> Column:
    """Return the name of a row's source download, for both plain and landed files."""
    partition_value = regexp_extract("_metadata.file_path", _LANDED_PATH_PATTERN, 1)
    file_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return url_decode(
        when(partition_value != "", translate(partition_value, "~", "%")).otherwise(
            file_name
        )
    )


def land_lines(
    lines_df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write captured lines (`file_name`, `line_no`, `line`) as new CSV files under `path`.

    Large downloads are split into parts that are written by separate tasks. Readers skip the first
    line of each file, so a header is prepended to every part except a download's first.
    """
    parts_df = lines_df.select(
        _encode_folder_name(col("file_name")).alias("download"),
        floor((col("line_no") - 1) / rows_per_file).alias("part"),
        "line_no",
        "line",
    )
    headers_df = (
        parts_df.select("download", "part")
        .distinct()
        .withColumn("first_part", F.min("part").over(Window.partitionBy("download")))
        .filter(col("part") > col("first_part"))
        .select("download", "part", lit(HEADER_LINE).alias("line"))
    )
    (
        parts_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("download", "part")
        .sortWithinPartitions("download", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy("download", "part")
        .text(path, lineSep="\r\n")
    )


def extract_catalog(
    raw_df: DataFrame,
    path: str,
    first_year: int = 2015,
    last_year: int = 2024,
    min_mag: float = 3.0,
) -> DataFrame:
    """Write a CSV extract partitioned by year under `path` and return the rows read back.

    Filters by whole years and minimum magnitude, preserving text verbatim and without a shuffle.
    Each call writes a new run that, once complete, supersedes earlier runs for `read_raw_csv`.
    That reader is line-based, so it would split a field that contains a line break.
    """
    spark = raw_df.sparkSession
    run_dir = next_run_path(spark, path)
    year = derive_year(col("event_time"))
    filtered_df = raw_df.filter(
        year.between(f"{first_year:04d}", f"{last_year:04d}")
        & is_year(year)
        & (derive_magnitude(col("mag")) >= min_mag)
    )
    dialect = {"header": True, "escape": '"', "lineSep": "\n"}
    output_df = filtered_df.select(*RAW_COLUMNS, year.alias("year"))
    (
        writer_with_success_marker(
            output_df.withColumnRenamed("event_time", HEADER_TIME_COLUMN)
        )
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("year")
        .csv(
            run_dir,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **dialect,
        )
    )
    extract_df = spark.read.csv(
        run_dir, f"{RAW_SCHEMA}, year string", multiLine=True, **dialect
    )
    return extract_df.select("year", *RAW_COLUMNS)
