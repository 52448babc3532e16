"""Update open ledgers: validate and append expenses, and apply account commands.

Stored rows are keyed by account, `origin` and `origin_id`, because expense ids may be missing
or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from pennytrail.functions.clock import normalize_date, normalize_time
from pennytrail.functions.relational import skew_aware_join, where_derived
from pennytrail.functions.text import clean_name, number
from pennytrail.operators import cleaning
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import ACCOUNT_KEY, LEDGER_COLUMNS, ensure_columns

ROW_KEY = ("account_id", "origin", "origin_id")
STORED_COLUMNS = (*ROW_KEY, *LEDGER_COLUMNS)
SUBMITTED_FIELDS = ("expense_name", "amount", "txn_date", "txn_time")

LEDGER = "ledger"
STARTER = "starter"
SUBMISSION = "submission"
RESET = "reset"
LOAD_STARTER = "load_starter"
SET_BUDGET = "set_budget"
TRAIN = "train"


def validate_submissions(
    submissions: DataFrame, now: Column | str = "submitted_at"
) -> DataFrame:
    """Add `reject_reason` and normalize the fields of accepted expenses.

    A missing date or time defaults to `now`. Rejected rows keep their raw input in `submitted`
    and have the parsed fields set to null. Supports batch and streaming DataFrames.
    """
    parsed = ensure_columns(submissions, SUBMITTED_FIELDS).withColumns(
        {
            "submitted": struct(*SUBMITTED_FIELDS),
            "expense_name": clean_name("expense_name"),
            "amount": number("amount"),
            "txn_date": normalize_date("txn_date", now),
            "txn_time": normalize_time("txn_time", now),
        }
    )
    reject_reason = (
        when(col("expense_name") == "", "blank_name")
        .when(isnull("amount") | (col("amount") <= 0), "bad_amount")
        .when(isnull("txn_date"), "bad_date")
        .when(isnull("txn_time"), "bad_time")
    )
    is_accepted = isnull("reject_reason")
    return parsed.withColumn("reject_reason", reject_reason).withColumns(
        {name: when(is_accepted, col(name)) for name in SUBMITTED_FIELDS}
    )


def validate_and_deduplicate(submissions: DataFrame) -> DataFrame:
    """Deduplicate by `submission_id`, then apply `validate_submissions`."""
    return validate_submissions(submissions.dropDuplicates(["submission_id"]))


def select_accepted(validated: DataFrame, *extra: Column) -> DataFrame:
    """Return accepted submissions as ledger rows, without an expense id or frequency yet."""
    return where_derived(validated, isnull("reject_reason")).select(
        "account_id",
        lit(SUBMISSION).alias("origin"),
        col("submission_id").alias("origin_id"),
        "submitted_at",
        *SUBMITTED_FIELDS,
        *extra,
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return rejected submissions with their raw input and `reject_reason`."""
    return where_derived(validated, isnotnull("reject_reason")).select(
        "submission_id", "account_id", "submitted_at", "reject_reason", "submitted.*"
    )


def to_stored_rows(raw: DataFrame, origin: str = LEDGER) -> DataFrame:
    """Conform raw ledger rows, add `origin` and rename `line_id` to `origin_id`."""
    return (
        cleaning.conform(raw)
        .withColumn("origin", lit(origin))
        .withColumnRenamed("line_id", "origin_id")
    )


def append(
    stored: DataFrame,
    new_rows: DataFrame,
    order_by: Sequence[str] = ("origin_id",),
    keys: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Append `new_rows` to conformed ledgers and recompute all frequencies.

    New rows are sorted by `order_by` and get consecutive ids, starting after their ledger's
    maximum id, or at 1 if it has none.
    """
    is_new = col("_is_new")
    rows = stored.withColumn("_is_new", lit(False)).unionByName(
        new_rows.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    next_id = coalesce("_last_id", lit(0)) + col("_place")
    numbered = (
        Ledgers.of(rows, keys)
        .stored(oversized_only=True)
        .annotate([], _last_id=F.max("expense_id"))
        .numbered("_place", order_by, only=is_new)
        .with_columns(expense_id=when(is_new, next_id).otherwise(col("expense_id")))
    )
    return cleaning.recompute_frequencies(numbered).rows.select(*stored.columns)


def get_latest_commands(commands: DataFrame, *command_types: str) -> DataFrame:
    """Return each account's latest command that exactly matches one of `command_types`.

    Commands are ordered by `issued_at`, then `command_id`.
    """
    latest = F.max(struct("issued_at", "command_id", "command", "budget"))
    return (
        commands.where(col("command").isin(*command_types))
        .groupBy(*ACCOUNT_KEY)
        .agg(latest.alias("_last"))
        .select(*ACCOUNT_KEY, "_last.*")
    )


def filter_newer_commands(commands: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep commands newer than their account's applied command, if any.

    Both inputs must have at most one row per account.
    """
    sort_key = struct("issued_at", "command_id")
    return (
        commands.join(
            applied.select(*ACCOUNT_KEY, sort_key.alias("_applied")),
            list(ACCOUNT_KEY),
            "left",
        )
        .where(isnull("_applied.command_id") | (sort_key > col("_applied")))
        .drop("_applied")
    )


def get_latest_resets(commands: DataFrame) -> DataFrame:
    """Return each account's latest command that resets its ledger, with an `id_shift` of 0."""
    return get_latest_commands(commands, RESET, LOAD_STARTER).selectExpr(
        "*", "0L AS id_shift"
    )


def with_id_shifts(resets: DataFrame, shifts: DataFrame) -> DataFrame:
    """Update each reset's `id_shift` from the `shifts` row whose other columns match, if any."""
    overrides = shifts.withColumnRenamed("id_shift", "_shift")
    joined = resets.join(overrides, overrides.drop("_shift").columns, "left")
    return joined.withColumn("id_shift", coalesce("_shift", "id_shift")).select(
        *resets.columns
    )


def apply_resets(stored: DataFrame, resets: DataFrame, starter: DataFrame) -> DataFrame:
    """Drop the rows of reset accounts, and copy the raw `starter` rows for `LOAD_STARTER` commands.

    A copied row's `origin_id` is its line in the starter ledger plus the reset's `id_shift`.
    """
    # Salt the join: replicate the starter rows per account bucket to spread work across all tasks.
    n_buckets = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_starter = to_stored_rows(starter, STARTER).withColumn(
        "_lane", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    loaded = (
        resets.where(col("command") == LOAD_STARTER)
        .select(
            *ACCOUNT_KEY,
            "id_shift",
            pmod(F.hash(*ACCOUNT_KEY), lit(n_buckets)).alias("_lane"),
        )
        .join(salted_starter, "_lane")
        .withColumn("origin_id", col("origin_id") + col("id_shift"))
    )
    unaffected = skew_aware_join(
        stored, resets.select(*ACCOUNT_KEY), ACCOUNT_KEY, "anti"
    )
    return unaffected.select(*STORED_COLUMNS).unionByName(
        loaded.select(*STORED_COLUMNS)
    )


def filter_sent_since_reset(new_rows: DataFrame, resets: DataFrame) -> DataFrame:
    """Filter out new rows submitted before their account's reset was issued."""
    return (
        skew_aware_join(
            new_rows, resets.select(*ACCOUNT_KEY, "issued_at"), ACCOUNT_KEY, "left"
        )
        .where(isnull("issued_at") | (col("submitted_at") >= col("issued_at")))
        .drop("issued_at")
    )
