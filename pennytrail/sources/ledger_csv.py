"""Read and write ledgers as CSV files with headers.

Each uploaded file has its own header, but Spark's CSV reader applies one header to all files.
Uploads are therefore stored one per row and split into records with string expressions. Records
from a large upload are repartitioned across all tasks before their fields are parsed. Large files
on disk, and this library's own output, are read with Spark's built-in data sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pennytrail.functions.relational import spread, where_derived
from pennytrail.operators.ledgers import Ledgers, Transform, task_row_limit
from pennytrail.operators.ranking import with_running_total
from pennytrail.sources import files
from pennytrail.sources.scratch import materialize

# Maps ledger CSV header names to column names.
HEADER_NAMES = {
    "id": "expense_id",
    "nombre": "expense_name",
    "monto": "amount",
    "fecha": "txn_date",
    "hora": "txn_time",
    "frecuencia": "frequency",
    "horaDecimal": "hour_decimal",
}

# Field values treated as null in uploaded files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

FILE_KEY = ("file_id",)
RECORD_KEY = (*FILE_KEY, "record_no", "account_id")

# Maximum size of a ledger file processed by a single task.
TASK_BYTES = 16 << 20

# RFC 4180. The quantifiers are possessive, so matching is linear in the length of the text.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}


def split_header(uploads: DataFrame) -> DataFrame:
    """Repartition uploads by file, strip any BOM and add each file's parsed `header`."""
    first_record = regexp_extract("csv_text", rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1)
    return (
        spread(uploads, ["file_id"])
        .withColumn("csv_text", regexp_replace("csv_text", "\\A\ufeff", ""))
        .withColumn("header", transform(_split_fields(first_record), _unquote))
    )


def split_records_by_file(
    uploads: DataFrame, parse_header: Transform = split_header
) -> Ledgers:
    """Split uploads into one row per data `record`, with its `fields` and any `problem`.

    A file small enough for one task stays in one partition, so per-file counts need no further
    shuffle. A file over the line or byte limit is treated as an oversized ledger. `parse_header`
    may add columns beyond those from `split_header`.
    """
    size = octet_length("csv_text")
    limit = task_row_limit(uploads.sparkSession)
    line_count = size - octet_length(replace("csv_text", lit("\n")))
    is_large = coalesce(
        (size > TASK_BYTES) | (size > limit) & (line_count > limit), lit(False)
    )
    records = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN)), "")

    def explode_records(df: DataFrame) -> DataFrame:
        indexed_records = posexplode(records).alias("record_no", "record")
        return parse_header(df).select("*", indexed_records).drop("csv_text")

    if uploads.where(is_large).isEmpty():
        return Ledgers(FILE_KEY, _validate_records(explode_records(uploads)))
    oversized_df = spread(
        explode_records(uploads.where(is_large)), [*FILE_KEY, "record_no"]
    )
    return Ledgers(
        FILE_KEY,
        _validate_records(explode_records(uploads.where(~is_large))),
        _validate_records(oversized_df),
    )


def split_records(uploads: DataFrame) -> DataFrame:
    """Return the result of `split_records_by_file` as a single DataFrame."""
    return split_records_by_file(uploads).rows


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records without parse errors."""
    return where_derived(records, isnull("problem"))


def select_malformed(records: DataFrame) -> DataFrame:
    """Return the key, parse error and raw text of each malformed record."""
    return where_derived(records, isnotnull("problem")).select(
        *RECORD_KEY, "problem", "record"
    )


def other_fields() -> Column:
    """Return unmapped fields as a JSON object keyed by header name, or null if there are none."""

    def to_entry(name: Column, position: Column) -> Column:
        is_first = array_position("header", name) == position + 1
        key = when(is_first & ~name.contains("#"), name)
        key = coalesce(key, concat_ws("#", name, position))
        return struct(
            key.alias("key"), _null_if_missing(_unquote(get("fields", position)))
        )

    unmapped = F.filter(
        transform("header", to_entry), lambda kv: ~kv["key"].isin(*HEADER_NAMES)
    )
    return nullif(to_json(map_from_entries(unmapped)), lit("{}"))


def with_fields(records: DataFrame, headers: Mapping[str, Column | str]) -> DataFrame:
    """Extract fields by first exact header match, in separate steps to avoid recomputation."""
    return (
        records.withColumns(
            {column: _raw_field(header) for column, header in headers.items()}
        )
        .withColumns({column: _unquote(col(column)) for column in headers})
        .withColumns({column: _null_if_missing(col(column)) for column in headers})
    )


def ledger_rows(
    records: DataFrame,
    header_names: Mapping[str, str] = HEADER_NAMES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return well-formed records with fields mapped to string columns by header name."""
    headers = {column: name for name, column in header_names.items()}
    return with_fields(filter_well_formed(records), headers).select(
        *RECORD_KEY, *headers, *extra
    )


def scanned(records: DataFrame) -> DataFrame:
    """Return all records: valid ones as in `ledger_rows`, the rest as in `select_malformed`."""
    headers = {column: name for name, column in HEADER_NAMES.items()}
    is_valid = isnull("problem")
    masked_df = records.withColumns(
        {
            "fields": when(is_valid, col("fields")),
            "record": when(~is_valid, col("record")),
        }
    )
    return with_fields(masked_df, headers).select(
        *RECORD_KEY, *headers, "problem", "record"
    )


def read_records(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read a file of any size into the `split_records` format. A missing file yields no rows.

    A file larger than `task_bytes` is read line by line in parallel, with the same result. If it
    has multiline quoted fields, a single task streams it through Spark's CSV reader instead, and
    the records are then repartitioned. That reader treats an unclosed quote as a field that runs
    to the end of the file, and extra fields are detected only if the first of them is non-empty.
    """
    id_cols = (lit(0).cast("bigint").alias(name) for name in ("file_id", "account_id"))
    if not files.exists(spark, path) or files.size(spark, path) <= task_bytes:
        file_df = files.read_text_files(spark, path, "*")
        return split_records(file_df.select(*id_cols, col("text").alias("csv_text")))
    lines_df = spark.read.option("lineSep", "\n").text(str(path))
    is_multiline = not lines_df.where(_ends_inside_quotes(col("value"))).isEmpty()
    records = (
        _read_with_csv_parser(spark, str(path))
        if is_multiline
        else _number_lines(lines_df)
    )
    header = transform(_split_fields(col("record")), _unquote)
    header = records.where(col("record_no") == 0).select(header).scalar()
    return _validate_records(
        records.select(*id_cols, header.alias("header"), "record_no", "record")
    )


def read_ledger_csv(
    spark: SparkSession,
    path: str,
    header_names: Mapping[str, str] = HEADER_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Read a file's well-formed records as `record_no` and string columns mapped by header name.

    If `strict` is set, a malformed record fails the job. Use `select_malformed(read_records(...))`
    to list malformed records.
    """
    records = read_records(spark, path)
    if strict:
        error = raise_error(format_string("Record %d has %s", "record_no", "problem"))
        records = records.withColumn("problem", when(isnotnull("problem"), error))
    return ledger_rows(records, header_names).drop("file_id", "account_id")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return an RFC 4180 CSV writer with headers, preserving whitespace, quotes and line breaks."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read `csv_writer` output. Columns are matched by position, and empty fields are null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(folder)


def _number_lines(lines_df: DataFrame) -> DataFrame:
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    record = regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("record")
    non_empty_df = lines_df.select(sort_key, record).where("record <> ''")
    numbered_df = with_running_total(non_empty_df, [], ["place"], lit(1))
    return numbered_df.select((col("running") - 1).alias("record_no"), "record")


def _read_with_csv_parser(spark: SparkSession, path: str) -> DataFrame:
    def read_csv(schema: str | None = None) -> DataFrame:
        return spark.read.csv(path, schema, multiLine=True, escape='"')

    df = read_csv(", ".join(f"_{i} STRING" for i in range(len(read_csv().columns) + 1)))
    numbered_df = df.select(monotonically_increasing_id().alias("record_no"), "*")
    quoted_cols = (
        expr(f"""'"' || replace({name}, '"', '""') || '"'""") for name in df.columns
    )
    record = make_valid_utf8(rtrim(array_join(array(*quoted_cols), ",", ""), lit(",")))
    repartitioned_df = spread(numbered_df, ["record_no"])
    return materialize(
        repartitioned_df.select("record_no", record.alias("record")), "records"
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Drop header rows and add `fields` and `problem`. All readers share this validation."""
    has_extra_fields = array_size("fields") > array_size("header")
    parse_error = when(_has_unclosed_quote(col("fields")), "unclosed_quote")
    return (
        records.where(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
        .withColumn("fields", _split_fields(col("record")))
        .withColumn("problem", parse_error.when(has_extra_fields, "too_many_fields"))
    )


def _has_unclosed_quote(fields: Column) -> Column:
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_TEXT_PATTERN}\z')


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & _has_unclosed_quote(_split_fields(line))


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))


def _raw_field(header_name: Column | str) -> Column:
    return get("fields", array_position("header", lit(header_name)).cast("int") - 1)


def _null_if_missing(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def _unquote(raw: Column) -> Column:
    unquoted = regexp_replace(raw, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return when(raw.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        raw
    )
