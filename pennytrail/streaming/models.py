"""Streams that score incoming requests and keep models up to date."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    nvl2,
    posexplode,
    to_date,
)

from pennytrail.functions.money import spend_aggregates
from pennytrail.functions.relational import (
    aggregate_by_account,
    skew_aware_join,
    where_derived,
)
from pennytrail.operators import cleaning, features, online, recording, scoring
from pennytrail.operators.ledgers import Ledgers
from pennytrail.operators.ranking import with_running_total
from pennytrail.operators.recording import ROW_KEY
from pennytrail.plans import inputs
from pennytrail.plans.books import LedgerCatalog
from pennytrail.plans.models import build_model_rows
from pennytrail.schema import ACCOUNT_KEY, SPEND_COLUMNS
from pennytrail.sources.model_json import parse_models
from pennytrail.sources.scratch import materialize
from pennytrail.streaming.runner import (
    budgets_by_account,
    by_account,
    make_history_reader,
    models_by_account,
    run_stream,
)

__all__ = [
    "stream_daily_category_spend",
    "stream_online_centroids",
    "stream_retrain_and_score",
    "stream_score_transactions",
]


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each request once with its account's saved model and append it to `live_scores`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    store = catalog.workspace.store("live_scores")

    def append_scores(scored: DataFrame, tag: str) -> None:
        store.append(scored.select(*scoring.RESULT_COLUMNS), tag)

    _score_stream(catalog, "score", append_scores, interval)
    return store.read()


def stream_daily_category_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate scored requests into `daily_spend`, with category totals per account and day."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    key = (*ACCOUNT_KEY, "request_day")
    store = catalog.workspace.store("daily_spend", key)

    def upsert_daily_totals(scored: DataFrame, tag: str) -> None:
        daily_totals = (
            where_derived(scored, col("assigned"))
            .groupBy(
                *ACCOUNT_KEY, col("requested_at").cast("date").alias("request_day")
            )
            .agg(count("*").alias("n_scored"), *spend_aggregates())
        )
        if store.exists():
            daily_totals = materialize(daily_totals, "days")
            existing = store.read(daily_totals).join(daily_totals, list(key), "semi")
            sum_exprs = (
                F.sum(name).alias(name) for name in ("n_scored", *SPEND_COLUMNS)
            )
            daily_totals = (
                daily_totals.unionByName(existing).groupBy(*key).agg(*sum_exprs)
            )
        store.upsert(daily_totals, tag)

    _score_stream(catalog, "daily", upsert_daily_totals, interval)
    return store.read()


def stream_retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests into `retrained_scores`, retraining models on `train` commands.

    Each request uses the model from its account's latest command as of the time the request was
    received, regardless of batch boundaries. `trained_by` is that command's id, or null for the
    saved model. `live_models` stores every model version, with its effective time in `since`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    versions = workspace.store("live_models", (*ACCOUNT_KEY, "trained_by"))
    results = workspace.store("retrained_scores")
    read_history, budgets, saved = workspace.together(
        lambda: make_history_reader(catalog, interval),
        lambda: budgets_by_account(catalog),
        lambda: models_by_account(catalog),
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        train_cmds = batch.where(isnotnull("command_id")).select(
            *ACCOUNT_KEY,
            col("command_id").alias("trained_by"),
            col("received_at").alias("since"),
        )
        if not (versions.holds(tag) or versions.exists() and train_cmds.isEmpty()):
            accounts = train_cmds.select(*ACCOUNT_KEY).distinct()
            models = build_model_rows(
                read_history(train_cmds), budgets.read(train_cmds), accounts
            )
            versions.upsert(
                skew_aware_join(train_cmds, models, ACCOUNT_KEY, "inner"), tag
            )
        requests = batch.where(isnotnull("request_id"))
        results.append(
            _score_as_of(requests, saved.read(requests), versions.read(requests)), tag
        )

    commands = (
        workspace.stream("account_commands")
        .where(col("command") == recording.TRAIN)
        .select(*ACCOUNT_KEY, "command_id", "received_at")
    )
    messages = workspace.stream("score_requests").unionByName(
        commands, allowMissingColumns=True
    )
    deduplicated = messages.dropDuplicates(["request_id", "command_id"])
    run_stream(workspace, "retrain", deduplicated, process_batch, interval)
    return results.read()


def stream_online_centroids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each usable saved model's centroids from its account's new expenses.

    Expenses received on the same day form one `operators.online` step, regardless of batch
    boundaries. `online_models` stores each model's state before and after its latest day, so a
    batch normally recomputes only that day. If a batch contains an earlier day, the account's steps
    are replayed from `online_expenses`. Returns one row per centroid, with its number of newly
    assigned expenses (`n_new`) and its `weight`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    budgets = budgets_by_account(catalog)
    store = workspace.store("online_models", ACCOUNT_KEY)
    expense_log = workspace.store("online_expenses", ROW_KEY)
    base_counts = by_account(
        workspace.stage("current_expenses"),
        "entered_frequencies",
        lambda: cleaning.monthly_counts(workspace.table("current_expenses")),
    )
    if not store.exists():
        saved = online.start(
            inputs.saved_models(catalog), workspace.table("saved_cluster_sizes")
        )
        initial_state_exprs = (
            "date(NULL) AS day",
            "clusters AS before",
            "clusters AS after",
        )
        store.replace(saved.selectExpr("*", *initial_state_exprs))

    def process_batch(batch: DataFrame, tag: str) -> None:
        day = to_date("received_at").alias("day")
        new = recording.select_accepted(recording.validate_and_deduplicate(batch), day)
        existing = expense_log.read(batch) if expense_log.exists() else new.limit(0)
        new = materialize(new.join(existing, list(ROW_KEY), "anti"), "expenses")
        models = store.read(new).join(
            aggregate_by_account(new, first_new=F.min("day")), list(ACCOUNT_KEY)
        )
        models = models.withColumn("since", expr("IF(day <= first_new, day, NULL)"))
        models = materialize(models.drop("first_new"), "models")
        expenses = online.with_running_frequency(
            existing.unionByName(new), base_counts.read(batch)
        )
        pending = skew_aware_join(
            expenses, models.select(*ACCOUNT_KEY, "since"), ACCOUNT_KEY, "inner"
        )
        pending = materialize(pending.where("since IS NULL OR day >= since"), "steps")
        updated = online.apply_daily_updates(
            models.withColumn("clusters", nvl2("since", "before", "clusters")),
            features.build_from_counted(Ledgers.of(pending), budgets.read(new)),
        )
        # Commit the models first, or a retry would skip expenses that were logged but not applied.
        store.upsert(
            models.select(*ACCOUNT_KEY, "slots", "clusters").join(
                updated, list(ACCOUNT_KEY)
            ),
            tag,
        )
        expense_log.upsert(new, tag)

    run_stream(
        workspace,
        "online",
        workspace.stream("expense_submissions"),
        process_batch,
        interval,
    )
    clusters = store.read().select(
        *ACCOUNT_KEY, posexplode("after").alias("cluster", "moved")
    )
    return clusters.select(
        *ACCOUNT_KEY, "cluster", "moved.n_new", "moved.weight", "moved.centroid"
    )


def _score_stream(
    catalog: LedgerCatalog,
    name: str,
    sink: Callable[[DataFrame, str], None],
    interval: str | None,
) -> None:
    """Score deduplicated requests, calling `sink(scored, tag)` per batch. Parses models once."""
    models = by_account(
        catalog.stage("saved_models"),
        "parsed_models",
        lambda: scoring.select_scoring_fields(inputs.saved_models(catalog)),
    )

    def process_batch(requests: DataFrame, tag: str) -> None:
        sink(
            scoring.score_requests(Ledgers.scattered(requests), models.read(requests)),
            tag,
        )

    # Deduplicate on request id alone to spread a high-volume account across all state partitions.
    deduplicated = catalog.workspace.stream("score_requests").dropDuplicates(
        ["request_id"]
    )
    run_stream(catalog.workspace, name, deduplicated, process_batch, interval)


def _score_as_of(
    requests: DataFrame, saved: DataFrame, versions: DataFrame
) -> DataFrame:
    """Score each request with the model version in effect at `received_at`, or the saved model.

    A running count of versions over each account's timeline gives both sides an equi-join key,
    `_turn`, which avoids a per-account cross join of requests and versions.
    """
    timeline = requests.withColumn("since", col("received_at")).unionByName(
        versions.select(*ACCOUNT_KEY, "since", "trained_by"), allowMissingColumns=True
    )
    is_version = isnotnull("trained_by")
    order_by = ["since", "request_id", "trained_by"]
    timeline = with_running_total(
        timeline, ACCOUNT_KEY, order_by, is_version.cast("bigint")
    )
    timeline = materialize(timeline.withColumnRenamed("running", "_turn"), "timeline")
    join_keys = [*ACCOUNT_KEY, "_turn"]
    requests = timeline.where(~is_version).drop("trained_by")
    version_keys = timeline.where(is_version).select(*join_keys, "trained_by")
    models = saved.withColumn("_turn", lit(0)).unionByName(
        version_keys.join(versions, [*ACCOUNT_KEY, "trained_by"]),
        allowMissingColumns=True,
    )
    models = parse_models(
        models.join(requests.select(*join_keys).distinct(), join_keys)
    )
    models = scoring.select_prefixed_model_columns(models, (*join_keys, "trained_by"))
    scored = scoring.score(skew_aware_join(requests, models, join_keys, "left"))
    return scored.select(*scoring.RESULT_COLUMNS, "trained_by")
