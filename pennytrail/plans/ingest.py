"""Jobs that ingest uploaded ledger files. Each file is treated as a separate ledger.

`data_dir` contains either a `ledger_files` table or the raw CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from pennytrail.functions.vectors import is_complete
from pennytrail.operators import cleaning
from pennytrail.operators.features import FEATURE_ALIASES, parse_feature
from pennytrail.plans.workspace import Workspace
from pennytrail.schema import BASIC_FEATURES, LEDGER_COLUMNS
from pennytrail.sources import ledger_csv
from pennytrail.sources.ledger_csv import FILE_KEY
from pennytrail.sources.scratch import materialize, scratch_scope
from pennytrail.sources.tables import read_uploads

__all__ = [
    "import_ledger_files",
    "malformed_records",
    "prepare_csv_job",
    "resolve_features",
    "scan_csv",
]

PREPARED_COLUMNS = (
    "expense_name",
    "amount",
    "txn_date",
    "txn_time",
    "hour_decimal",
    "frequency",
)


def scan_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read ledger files into one table of raw strings, matching columns by header name.

    Malformed records are quarantined in `unscanned_records`.
    """
    records = ledger_csv.split_records(read_uploads(spark, data_dir))
    scanned = materialize(ledger_csv.scanned(records), "records")
    store = Workspace(spark, data_dir, output_dir).store("unscanned_records")
    store.replace(ledger_csv.select_malformed(scanned))
    return scanned.where(isnull("problem")).drop("problem", "record")


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records an import would quarantine, with their error reason and raw text."""
    return ledger_csv.select_malformed(
        ledger_csv.split_records(read_uploads(spark, data_dir))
    )


def import_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ledger files of any column layout into the typed table `imported_ledgers`.

    Frequencies are recomputed per file, and unparseable records go to `malformed_records`.
    The load is incremental: a rerun parses only new or modified files.
    """
    return select_imported_rows(import_uploads(Workspace(spark, data_dir, output_dir)))


def import_uploads(workspace: Workspace) -> DataFrame:
    """Upsert new or modified uploads into `imported_ledgers` and refresh `malformed_records`.

    Returns `imported_ledgers`, which has one row per record, with its `problem` if any, and one
    metadata row per file. Metadata rows have a null `record_no` and hold the `uploaded_at`
    timestamp and the `digest` used for change detection.
    """
    store = workspace.store("imported_ledgers", FILE_KEY)
    uploads = read_uploads(workspace.spark, workspace.data_dir)
    uploads = uploads.withColumn("digest", xxhash64(*uploads.columns))
    if store.exists():
        existing_files = store.read().where(isnull("record_no"))
        uploads = uploads.join(existing_files, [*FILE_KEY, "digest"], "anti")
    if not (store.exists() and uploads.isEmpty()):
        with scratch_scope(workspace.spark):
            records = parse_upload_records(uploads)
            store.upsert(
                records.unionByName(uploads.drop("csv_text"), allowMissingColumns=True)
            )
    imported = store.read()
    malformed_df = ledger_csv.select_malformed(imported.where(isnotnull("problem")))
    workspace.stage(imported=store.version()).publish(
        "malformed_records", lambda: malformed_df
    )
    return imported


def select_imported_rows(imported: DataFrame) -> DataFrame:
    """Select the well-formed records from the output of `import_uploads`."""
    valid_df = imported.where(isnotnull("record_no") & isnull("problem"))
    return valid_df.select(*ledger_csv.RECORD_KEY, *LEDGER_COLUMNS)


def prepare_csv_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw ledger files to prepared CSV with numeric amount, decimal hour and frequency.

    The files in `prepared_ledgers` have a fixed schema regardless of the input layout. All extra
    input columns are preserved as a JSON object in `other_fields`, where a header name that is
    duplicated or contains `#` is suffixed with its zero-based position, as in `note#7`.
    """
    records = ledger_csv.split_records_by_file(read_uploads(spark, data_dir))
    other_fields = ledger_csv.other_fields().alias("other_fields")
    raw = records.transform(ledger_csv.ledger_rows, extra=[other_fields]).stored(
        oversized_only=True
    )
    prepared = cleaning.add_basic_features(raw).rows.select(
        *ledger_csv.RECORD_KEY, "expense_id", *PREPARED_COLUMNS, "other_fields"
    )
    store = Workspace(spark, data_dir, output_dir).store("prepared_ledgers")
    output_path = store.replace_with(ledger_csv.csv_writer(prepared))
    return (
        ledger_csv.read_written_csv(spark, output_path, prepared.schema)
        .select("file_id", "record_no", *PREPARED_COLUMNS)
        .fillna("", ["expense_name"])
    )


def resolve_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the three basic features by header alias in each file, and flag complete rows.

    Files that lack a feature column are listed in `refused_files` with their missing features.
    """
    uploads = read_uploads(spark, data_dir)
    files = with_feature_headers(uploads)
    Workspace(spark, data_dir, output_dir).store("refused_files").replace(
        files.where("is_refused").select("file_id", "account_id", "missing_features")
    )
    return parse_upload_features(uploads)


def with_feature_headers(uploads: DataFrame) -> DataFrame:
    """Resolve each basic feature's header and set `is_refused` on files with `missing_features`."""
    headers = {
        feature: get(array_intersect(lit(list(aliases)), "header"), 0)
        for feature, aliases in FEATURE_ALIASES.items()
    }
    missing = array_compact(
        array(*(when(h.isNull(), name) for name, h in headers.items()))
    )
    files = ledger_csv.split_header(uploads).withColumns(
        {
            "missing_features": missing,
            **{f"_{name}": header for name, header in headers.items()},
        }
    )
    return files.withColumn("is_refused", array_size("missing_features") > 0)


def parse_upload_features(uploads: DataFrame) -> DataFrame:
    """Parse each well-formed uploaded record into the basic features and a `status`."""
    is_refused = col("is_refused")
    feature_cols = {
        name: when(~is_refused, parse_feature(name, col(name)))
        for name in BASIC_FEATURES
    }
    status = (
        when(is_refused, "missing_column")
        .when(is_complete(BASIC_FEATURES), "complete")
        .otherwise("incomplete")
    )
    return (
        ledger_csv.filter_well_formed(
            ledger_csv.split_records_by_file(uploads, with_feature_headers).rows
        )
        .transform(
            ledger_csv.with_fields, {name: col(f"_{name}") for name in BASIC_FEATURES}
        )
        .withColumns(feature_cols)
        .select("file_id", "record_no", *BASIC_FEATURES, status.alias("status"))
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse all records once, conform the well-formed ones and recompute frequencies per file.

    Malformed records keep their `problem` and raw `record` text. They have no expense name, so
    they do not affect frequency counts.
    """
    scanned = ledger_csv.split_records_by_file(uploads).transform(ledger_csv.scanned)
    conformed = cleaning.conform_and_recount(scanned.stored(oversized_only=True))
    return conformed.rows.select(
        *ledger_csv.RECORD_KEY, *LEDGER_COLUMNS, "problem", "record"
    )
