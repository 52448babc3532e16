"""Jobs that train, save and load models, and score new expenses with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, posexplode, when

from pennytrail.functions import vectors
from pennytrail.functions.relational import of_accounts, skew_aware_join, where_derived
from pennytrail.operators import profiles, recording, scoring, training
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans.books import LedgerCatalog
from pennytrail.plans.workspace import Stage
from pennytrail.schema import ACCOUNT_KEY, DEFAULT_BUDGET, FEATURES, SPEND_COLUMNS
from pennytrail.sources.model_json import parse_models
from pennytrail.sources.scratch import distil, materialize, scratch_scope
from pennytrail.sources.tables import read_table

__all__ = [
    "centroid_distances",
    "centroid_table",
    "explain_assignment",
    "load_model",
    "retrain_requested_models",
    "score_transactions",
    "score_with_pooled_model",
    "scoring_features",
    "train_and_score",
    "train_model",
    "train_pooled_model",
    "train_single_ledger_model",
]

TRAINING_INPUTS = ("history_expenses", "accounts")

_TRAINING_RESULT = (
    "trained",
    "n_rows",
    "budget",
    "best_k",
    "scores",
    "centroids",
    "cluster_categories",
    *SPEND_COLUMNS,
    "micro_pct",
)


def load_or_train_models(catalog: LedgerCatalog) -> DataFrame:
    """Load `models`, first training and saving a model per account if it is missing or stale."""

    def train() -> DataFrame:
        return build_model_rows(catalog.history(), catalog.budgets(), catalog.budgets())

    return parse_models(catalog.stage(*TRAINING_INPUTS).publish("models", train))


def build_model_rows(
    history: DataFrame, budgets: DataFrame, expected_accounts: DataFrame
) -> DataFrame:
    """Build a `models` row for each account in `history` or in the distinct `expected_accounts`."""
    trained = training.train(Ledgers.of(history), budgets, expected_accounts)
    return trained.withColumn("trained_here", lit(True))


def publish_scores(stage: Stage, models: DataFrame) -> DataFrame:
    """Score all requests and write them to `scores`, partitioned by `refused`."""

    def score() -> DataFrame:
        requests = scoring.deduplicate_requests(stage.workspace.table("score_requests"))
        scored = scoring.score_requests(requests, models)
        return scoring.with_explanations(scored).select(
            *scoring.RESULT_COLUMNS,
            "feature_vector",
            "ranked_distances",
            "explanation",
            (col("status") != scoring.SCORED).alias("refused"),
        )

    return stage.publish("scores", score, partition_by=["refused"])


def load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each account's saved model into typed columns.

    Missing or corrupt models are reported as untrained.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    saved = catalog.models().join(
        catalog.budgets().select(*ACCOUNT_KEY), list(ACCOUNT_KEY), "full"
    )
    return parse_models(saved).select(
        *ACCOUNT_KEY,
        "readable",
        "usable",
        "trained",
        "trained_at",
        "n_rows",
        "budget",
        "features",
        "best_k",
        "scores",
        "centroids",
        "cluster_categories",
        "micro_pct",
    )


def centroid_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the usable saved models' centroids, one row per cluster and one column per feature."""
    return profiles.centroid_table(
        parse_models(LedgerCatalog.at(spark, data_dir, output_dir).models())
    )


def train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one model per account on its history, save it as JSON in `models`, and load it back."""
    models = load_or_train_models(LedgerCatalog.at(spark, data_dir, output_dir))
    return models.select(*ACCOUNT_KEY, *_TRAINING_RESULT)


def train_single_ledger_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Train one model for an organization without accounts and save it to `single_ledger_model`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    history = Ledgers.of(catalog.history(), keys=())
    stage = catalog.stage("history_expenses", budget=budget)
    saved = stage.publish(
        "single_ledger_model", lambda: training.train(history, budget)
    )
    return parse_models(saved).select(*_TRAINING_RESULT)


def retrain_requested_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain only the accounts that sent a `train` command, and upsert them into `models`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    saved = workspace.table("saved_models")
    store = workspace.store("models", ACCOUNT_KEY)
    train_commands = recording.get_latest_commands(
        workspace.table("account_commands"), recording.TRAIN
    )
    if not catalog.is_in_step(store, "saved_models"):
        store.replace(
            catalog.models(), catalog.source_tag("saved_models"), "retrained.none"
        )
    tag = catalog.stage(*TRAINING_INPUTS, "account_commands").tag("retrained")
    if not store.holds(tag):
        with scratch_scope(spark):
            history = of_accounts(catalog.history(), train_commands)
            retrained_models = build_model_rows(
                history, catalog.budgets(), train_commands
            )
            store.upsert(retrained_models, tag, replacing=train_commands)
    upsert_outcome = when(col("_saved"), "replaced").otherwise("inserted")
    outcome = when(isnull("command_id"), "kept").otherwise(upsert_outcome)
    models = (
        store.read()
        .join(
            train_commands.select(*ACCOUNT_KEY, "command_id"), list(ACCOUNT_KEY), "left"
        )
        .join(
            saved.select(*ACCOUNT_KEY, lit(True).alias("_saved")),
            list(ACCOUNT_KEY),
            "left",
        )
        .select(*ACCOUNT_KEY, outcome.alias("outcome"), "model_json")
    )
    return parse_models(models).select(
        *ACCOUNT_KEY, "outcome", "trained", "n_rows", "budget", "model_json"
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scoring requests and compute the five features for each."""
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(
        ["request_id"]
    )
    return scoring.with_request_features(requests).select(
        "request_id", *ACCOUNT_KEY, "reject_reason", "expense_name", "budget", *FEATURES
    )


def score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify new expenses with each account's saved model, without retraining.

    Writes both rejected and scored requests to `scores`. Scored requests include their feature
    vector, ranked distances and explanation.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    stage = catalog.stage("score_requests", "saved_models")
    scores = publish_scores(stage, parse_models(catalog.models()))
    return scores.select(*scoring.RESULT_COLUMNS)


def centroid_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all centroids of the saved model by their distance from each new expense."""
    ranking = posexplode(vectors.rank_clusters(col("distances"))).alias(
        "_place", "_entry"
    )
    rank_no = (col("_place") + 1).alias("rank_no")
    return (
        _scored(LedgerCatalog.at(spark, data_dir, output_dir))
        .select("request_id", ranking)
        .select("request_id", "_entry.cluster", "_entry.distance", rank_no)
    )


def explain_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a human-readable explanation of each new expense's cluster and category."""
    scored = where_derived(
        _scored(LedgerCatalog.at(spark, data_dir, output_dir)), col("assigned")
    )
    return scoring.with_explanations(scored).select(
        "request_id", *ACCOUNT_KEY, "expense_name", "cluster", "category", "explanation"
    )


def train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save `models`, then classify new expenses with the reloaded models."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    # Materialize the models so that scoring and the final join do not each parse the JSON.
    models = materialize(
        scoring.select_scoring_fields(load_or_train_models(catalog)), "models"
    )
    scores = publish_scores(catalog.stage(*TRAINING_INPUTS, "score_requests"), models)
    centroids = when(col("status") == scoring.SCORED, col("centroids")).alias(
        "centroids"
    )
    result_columns = ("cluster", "distance", "category", "model_budget")
    return skew_aware_join(
        scores, models.select(*ACCOUNT_KEY, "centroids"), ACCOUNT_KEY, "left"
    ).select("request_id", *ACCOUNT_KEY, "status", centroids, *result_columns)


def train_pooled_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit all accounts' history together for each k; save the best as JSON in `pooled_model`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    pooled = _run_pooled_training(catalog)
    catalog.workspace.store("pooled_model").replace_with(
        pooled.model().write.format("text")
    )
    return pooled.clusters()


def score_with_pooled_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify valid new expenses, using the pooled model for accounts without a usable model."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    pooled_model = distil(
        spark, "pooled-model", lambda: _run_pooled_training(catalog).model()
    )
    scored = scoring.score_with_fallback(
        _load_requests(catalog),
        parse_models(catalog.models()),
        parse_models(pooled_model),
    )
    return scored.select(
        "request_id",
        *ACCOUNT_KEY,
        "model_used",
        "cluster",
        "distance",
        "category",
        "centroid",
    )


def _run_pooled_training(catalog: LedgerCatalog) -> training.PooledTraining:
    return training.PooledTraining.run(Ledgers.of(catalog.history()), catalog.budgets())


def _load_requests(catalog: LedgerCatalog) -> Ledgers:
    return scoring.deduplicate_requests(catalog.workspace.table("score_requests"))


def _scored(catalog: LedgerCatalog) -> DataFrame:
    return scoring.score_requests(
        _load_requests(catalog), parse_models(catalog.models())
    )
