"""Read CSV files, resolving columns by name from each file's header.

Spark's CSV source applies one schema by position to all files, which silently swaps columns when
a feed changes its layout, and it cannot read files stored in a landing table. This module parses
records with built-in expressions instead, keeping the work in the JVM.

Files are UTF-8 with an optional byte order mark (BOM) and have one record per line, ending in LF
or CRLF. Empty lines are skipped. Empty fields and missing trailing fields are null, and extra
fields are ignored. A file whose first line is empty has no header and produces no records.
Plain files of any size are read with Spark's text source, which splits and decompresses them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tillroll.functions.dates import parse_iso_date
from tillroll.functions.numbers import parse_integer, parse_number
from tillroll.functions.text import quoted_col, null_if_empty, snake_case, trim_spaces
from tillroll.operators.skew import aggregate_by_key
from tillroll.sources.landing import (
    Landing,
    as_landing,
    files_without_rows,
    uri_to_path,
    repartition_files,
)
from tillroll.sources.parsed import (
    PROBLEM_COLUMN,
    forbid_reserved,
    select_records,
    parse_as_type,
)
from tillroll.storage.workspace import materialize

_FIRST_LINE = r"\A\x{FEFF}?+([^\n]*[^\r\n])"
_RECORD_LINE = r"\n([^\n]*[^\r\n])"

# Chunks end just before a line break, so every chunk after the first starts with one.
_CHUNK_LENGTH = 256 * 1024
_CHUNK = rf"(?s)(.{{1,{_CHUNK_LENGTH}}}+[^\n]*+)"

_FIELD_THEN_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Candidate types for schema inference, narrowest first, mapped to their parsers.
_CANDIDATE_TYPES = {
    "int": partial(parse_integer, kind="int"),
    "bigint": partial(parse_integer, kind="bigint"),
    "double": parse_number,
    "date": parse_iso_date,
}

# Maps a file's header fields to the layout (column names or positions) attached to its records.
Layout = Callable[[Column], Column]


def scan_csv(
    spark: SparkSession, source: Landing | str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV records as the file's `path` plus the columns of `schema`, matched by header name.

    Values that cannot be parsed become null and their rows are kept. If no schema is given, it is
    inferred with an extra pass over all records.
    """
    landing = as_landing(source)
    if schema is None:
        schema = _infer_schema(_split_lines(spark, landing, _column_names))
    return select_records(parse_csv_files(spark, landing, schema))


def parse_csv_files(
    spark: SparkSession, landing: Landing, schema: StructType
) -> DataFrame:
    """Parse the files in `landing` into records and error rows (see tillroll.sources.parsed)."""
    forbid_reserved(schema, "path")
    lines = _split_lines(spark, landing, partial(_column_positions, schema))
    fields = col("fields")
    positions = col("layout")
    raw_df = lines.filter(fields.isNotNull() | positions.isNull()).select(
        "path",
        *(
            get(fields, get(positions, i)).alias(name)
            for i, name in enumerate(schema.names)
        ),
        when(positions.isNull(), "no header line").alias(PROBLEM_COLUMN),
    )
    return raw_df.withColumns(
        {f.name: parse_as_type(quoted_col(f.name), f.dataType) for f in schema}
    )


def infer_column_types(spark: SparkSession, source: Landing | str) -> DataFrame:
    """Infer the narrowest type that fits all values for each feed and header name.

    Returns feed, column_name, inferred_type, filled_values and null_values. Leading and trailing
    spaces are ignored, a single nonconforming value widens the type, and empty columns are strings.
    """
    cells = _explode_cells(
        _split_lines(spark, as_landing(source), lambda header: header)
    )
    return cells.groupBy("feed", "column_name").agg(
        _narrowest_type(trim_spaces(col("value"))).alias("inferred_type"),
        count("value").alias("filled_values"),
        (count("fields") - count("value")).alias("null_values"),
    )


def header_line(content: Column) -> Column:
    """Return a file's first line without BOM or line ending, or an empty string if it has none."""
    first_line = substring_index(content.cast("string"), "\n", 1)
    return regexp_extract(first_line, _FIRST_LINE, 1)


def record_lines(content: Column) -> Column:
    """Return a file's non-empty lines after the first, without line endings."""
    return regexp_extract_all(content.cast("string"), lit(_RECORD_LINE))


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Quoted fields may contain commas and doubled quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_THEN_COMMA))
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def _split_lines(spark: SparkSession, landing: Landing, layout_fn: Layout) -> DataFrame:
    """Return one row per record with path, feed, the file's `layout` and `fields` as strings.

    Rows with null `fields` are placeholders that preserve the header even if a file has no records.
    A file without a header produces a single placeholder with a null `layout`.
    """
    if landing.is_table:
        lines = _read_landing_table_lines(landing.files(spark), layout_fn)
    else:
        text_df = spark.read.text(
            landing.location, lineSep="\n", recursiveFileLookup=True
        )
        lines = _read_plain_file_lines(text_df, landing.feed_label, layout_fn)
    return lines.withColumn(
        "fields", _prevent_inlining(split_fields(col("line")))
    ).drop("line")


def _read_landing_table_lines(files: DataFrame, layout_fn: Layout) -> DataFrame:
    """Lines of the files in a landing table. Long files are cut into pieces for several tasks."""
    text = col("content").cast("string")
    chunks = when(octet_length(text) <= _CHUNK_LENGTH, array(text)).otherwise(
        regexp_extract_all(text, lit(_CHUNK))
    )
    chunked = files.select(
        "path", "feed", header_line(text).alias("header"), chunks.alias("pieces")
    )
    chunked = chunked.select(
        "path", "feed", "header", posexplode("pieces").alias("number", "piece")
    )
    with_layout = repartition_files(chunked, "number").withColumn(
        "layout", _parse_header_layout(col("header"), layout_fn)
    )
    has_header = col("layout").isNotNull()
    line = explode_outer(when(has_header, record_lines(col("piece")))).alias("line")
    return with_layout.filter(has_header | (col("number") == 0)).select(
        "path", "feed", "layout", line
    )


def _read_plain_file_lines(
    text_df: DataFrame, feed: Column, layout_fn: Layout
) -> DataFrame:
    """Return the lines of plain files, each joined to its file's header layout.

    Line numbers are not stable across scans, so the header cannot be dropped by position. Instead,
    lines identical to the header are counted, and all but one are kept as records.
    """
    path = uri_to_path(col("_metadata.file_path"))
    split_offset = col("_metadata.file_block_start")
    lines = text_df.select(path, (split_offset == 0).alias("opens_file"), "value")
    numbered = lines.filter("opens_file").withColumn(
        "number", monotonically_increasing_id()
    )
    first_lines = materialize(
        aggregate_by_key(numbered, ["path"], min_by("value", "number").alias("first"))
    )
    headers = first_lines.withColumn(
        "layout", _parse_header_layout(header_line(col("first")), layout_fn)
    )

    with_layout = lines.join(headers.filter(col("layout").isNotNull()), "path")
    matches_header = col("opens_file") & (col("value") == col("first"))
    duplicates = (
        with_layout.filter(matches_header).groupBy("path", "layout", "value").count()
    )
    duplicates = duplicates.filter("count > 1").select(
        "*", explode(sequence(lit(2), "count"))
    )
    line = make_valid_utf8(null_if_empty(rtrim("value", lit("\r")))).alias("line")
    data_lines = with_layout.filter(~matches_header)
    records, header_copies = (
        df.select("path", "layout", line) for df in (data_lines, duplicates)
    )

    files = headers.unionByName(
        files_without_rows(text_df, first_lines), allowMissingColumns=True
    )
    combined = records.union(header_copies).unionByName(files, allowMissingColumns=True)
    return combined.select("path", feed, "layout", "line")


def _parse_header_layout(header: Column, layout_fn: Layout) -> Column:
    return _prevent_inlining(when(header != "", layout_fn(split_fields(header))))


def _prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that the optimizer does not inline it into each downstream filter."""
    return explode(array(value))


def _column_names(header: Column) -> Column:
    return transform(header, lambda name: replace(lower(name), lit(" "), lit("_")))


def _column_positions(schema: StructType, header: Column) -> Column:
    """Return each column's zero-based index in `header`, or -1 if missing (null in F.get)."""
    schema_names = lit(list(map(snake_case, schema.names)))
    header_names = _column_names(header)
    return transform(
        schema_names, lambda name: array_position(header_names, name).cast("int") - 1
    )


def _infer_schema(records: DataFrame) -> StructType:
    columns = (
        _explode_cells(records)
        .filter(col("column_name") != "")
        .groupBy("column_name")
        .agg(
            _narrowest_type(col("value")).alias("kind"),
            F.min("position").alias("position"),
        )
        .select("position", "column_name", "kind")
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(dtype))
            for _, name, dtype in sorted(columns.collect())
        ]
    )


def _explode_cells(records: DataFrame) -> DataFrame:
    cells = records.select("*", posexplode("layout").alias("position", "column_name"))
    return cells.withColumn("value", null_if_empty(get("fields", "position")))


def _narrowest_type(value: Column) -> Column:
    non_null_count = count(value)
    inferred = when(non_null_count == 0, "string")
    for type_name, parser in _CANDIDATE_TYPES.items():
        inferred = inferred.when(count(parser(value)) == non_null_count, type_name)
    return inferred.otherwise("string")
