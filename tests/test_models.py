"""Tests for model training, persistence and scoring."""

import json
import re

import numpy as np
import pytest

from pennytrail.operators import features, training
from pennytrail.operators.clustering import KMeans, kmeans
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import inputs_sql, models, models_sql
from pennytrail.schema import BASIC_FEATURES, FEATURES, SPEND_COLUMNS
from pennytrail.sources.tables import SCHEMAS
from tests import brute_force
from tests.examples import (
    command,
    make_expense,
    numbered,
    make_month_of_expenses,
    make_request,
    make_saved_model,
)
from tests.support import (
    assert_same_rows,
    append_input_files,
    create_df,
    to_pandas,
    records,
    run_sql,
    query_to_pandas,
    stop_before_writing,
    stored,
    values,
)

FEATURE_NAMES = list(FEATURES)
TRAINING_ROWS_SQL = inputs_sql.classify(
    inputs_sql.features_from_conformed(inputs_sql.conform("history_expenses"))
)

MODEL_KEYS = [
    *(
        "trained",
        "trained_at",
        "n_rows",
        "budget",
        "features",
        "best_k",
        "scores",
        "centroids",
    ),
    *("cluster_categories", "summary"),
]

# (centroid, label) pairs of the best model for `make_month_of_expenses`, by ascending amount.
KNOWN_CLUSTERS = (
    ((3.666667, 17.651667, 7.333333, 26, 5.2), "micro_recurring"),
    ((4, 8.9375, 7, 27, 5.4), "micro_recurring"),
    ((4.333333, 14.862222, 2.333333, 10.333333, 2.066667), "micro_occasional"),
    ((18.888889, 16.314444, 4.555556, 85.555556, 17.111111), "primary"),
    ((32.5, 20.75, 1, 32.5, 6.5), "extraordinary"),
)


def members(raw_points, centroids):
    """Return the index of each row's nearest centroid in standardized space."""
    centres = brute_force.standardized(np.stack(centroids), like=raw_points)
    return brute_force.squared_distances(
        brute_force.standardized(raw_points), centres
    ).argmin(axis=1)


def get_category_mode_per_cluster(categories, labels):
    return [categories[labels == label].mode().min() for label in np.unique(labels)]


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (models.train_model, "models"),
        (models.train_single_ledger_model, "single_ledger_model"),
    ],
    ids=["in one task", "in blocks"],
)
def test_training_on_sample_month_produces_expected_model(spark, tmp_path, job, store):
    (loaded,) = records(
        job(
            spark,
            append_input_files(
                tmp_path / "in", history_expenses=make_month_of_expenses()
            ),
            tmp_path,
        )
    )
    model = json.loads(stored(spark, tmp_path, store).first()["model_json"])
    assert (loaded["centroids"], loaded["scores"]) == (
        model["centroids"],
        model["scores"],
    )
    assert list(model) == MODEL_KEYS
    assert (model["trained"], model["n_rows"], model["budget"], model["best_k"]) == (
        True,
        34,
        500,
        5,
    )
    assert [score["silhouette"] for score in model["scores"]] == pytest.approx(
        [0.5256625496, 0.5156216269, 0.5776288759, 0.6626688457]
    )
    assert np.allclose(model["centroids"], [centroid for centroid, _ in KNOWN_CLUSTERS])
    assert list(model["cluster_categories"].values()) == [
        label for _, label in KNOWN_CLUSTERS
    ]
    *metrics, counts, _ = model["summary"].values()
    assert metrics == pytest.approx([328, 93, 170, 65, 18.6])
    assert [count["n"] for count in counts] == [14, 9, 9, 2]


def test_insufficient_data_returns_message_instead_of_fit(spark, layout):
    rows = [make_expense(), make_expense(amount=3)]
    rows += [make_expense(account_id=2)] * 4
    rows += [make_expense(account_id=3, time=None)] * 3
    rows += [make_expense(account_id=4), make_expense(account_id=4, amount=9)] * 3
    ledgers = features.build_from_raw(
        Ledgers.of(create_df(spark, SCHEMAS["history_expenses"], numbered(rows)))
    )
    best_df = KMeans().fit(ledgers).best()
    expected_messages = [
        kmeans.TOO_FEW_ROWS,
        kmeans.ALL_ALIKE,
        kmeans.TOO_FEW_ROWS,
        None,
    ]
    assert values(best_df, "message", "account_id") == expected_messages
    assert values(best_df, "sizes", "account_id") == [None, None, None, [3, 3]]
    assert values(best_df, "k", "account_id") == [None, None, None, 2]


def test_extreme_outlier_does_not_merge_other_clusters(spark):
    amounts = [1, 1.01, 1.02, 5, 5.01, 9e14]
    df = create_df(
        spark,
        SCHEMAS["history_expenses"],
        numbered(make_expense(amount=a) for a in amounts),
    )
    ledgers = features.build_from_raw(Ledgers.of(df))
    segmentation = KMeans(BASIC_FEATURES, k=3, standardize=False).fit(ledgers)
    assert values(segmentation.assign(ledgers).rows, "cluster") == [0, 0, 0, 1, 1, 2]


@pytest.mark.parametrize(
    ("budget", "clusters"), [(1e-200, [0, 0, 1, 1]), (1e-320, [None] * 4)]
)
def test_budget_pct_overflow_does_not_fail_fit(spark, budget, clusters):
    rows = numbered(make_expense(amount=amount) for amount in (1, 2, 30, 31))
    ledgers = features.build_from_raw(
        Ledgers.of(create_df(spark, SCHEMAS["history_expenses"], rows)), budget
    )
    assert values(KMeans().fit(ledgers).assign(ledgers).rows, "cluster") == clusters


def test_pooled_model_skips_k_above_distinct_row_count(spark, tmp_path):
    rows = numbered(make_expense(amount=amount) for amount in (1, 5, 30) * 3)
    clusters_df = models.train_pooled_model(
        spark, append_input_files(tmp_path, history_expenses=rows)
    )
    assert values(clusters_df, "is_best", "k") == [False] * 2 + [True] * 3


@pytest.mark.parametrize("keys", [("account_id",), ()])
def test_fits_do_not_depend_on_row_order_or_partitioning(spark, small_dir, keys):
    df = spark.createDataFrame(run_sql(small_dir, f"FROM {TRAINING_ROWS_SQL}"))
    variants = (df.coalesce(1), df.repartition(7).sortWithinPartitions("expense_name"))
    assert_same_rows(
        *(KMeans().fit(Ledgers.of(variant_df, keys)).table for variant_df in variants)
    )


def test_trained_models_are_consistent_with_training_data(spark, small_dir):
    trained = to_pandas(models.train_model(spark, small_dir)).set_index("account_id")
    history = query_to_pandas(small_dir, TRAINING_ROWS_SQL)
    account_ids = set(query_to_pandas(small_dir, "accounts")["account_id"]) | set(
        history["account_id"]
    )
    assert set(trained.index) == account_ids
    for account_id, model in trained.iterrows():
        rows = history[history["account_id"] == account_id]
        complete_rows = rows.dropna(subset=FEATURE_NAMES)
        raw_points = complete_rows[FEATURE_NAMES].to_numpy()
        assert (model["n_rows"], np.isnan(model["budget"])) == (len(rows), rows.empty)
        assert model["trained"] == (
            len(raw_points) >= 3 and len(np.unique(raw_points, axis=0)) > 1
        )
        if not model["trained"]:
            assert model[["best_k", "micro_pct", *SPEND_COLUMNS]].isna().all()
            assert not any(
                map(len, model[["scores", "centroids", "cluster_categories"]])
            )
            continue
        labels = members(raw_points, model["centroids"])
        assert np.allclose(
            np.stack(model["centroids"]), brute_force.cluster_means(raw_points, labels)
        )
        assert list(model["cluster_categories"]) == get_category_mode_per_cluster(
            complete_rows["category"], labels
        )
        assert (
            model["best_k"]
            == max(model["scores"], key=lambda score: score["silhouette"])["k"]
        )
        micro_spend = rows["amount"][rows["category"].str.startswith("micro")].sum()
        assert [model["total_spend"], model["micro_spend"]] == pytest.approx(
            [rows["amount"].sum(), micro_spend]
        )


def test_retraining_upserts_only_requested_accounts_and_resumes(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        history_expenses=make_month_of_expenses(),
        accounts=[(1, "80")],
        saved_models=[(1, "{}"), (2, '{"cut": '), (3, '{"n_rows": 9}')],
        account_commands=[command(i, "train", account_id=i) for i in (1, 1, 3, 4)]
        + [command(2, "Train", account_id=2)],
    )
    with stop_before_writing("models"):
        models.retrain_requested_models(spark, data_dir, tmp_path)
    models_df = models.retrain_requested_models(spark, data_dir, tmp_path)
    assert sorted(map(tuple, models_df.drop("model_json").collect())) == [
        (1, "replaced", True, 34, 80),
        (2, "kept", False, 0, None),
        (3, "replaced", False, 0, None),
        (4, "inserted", False, 0, None),
    ]
    assert values(models_df, "model_json", "account_id")[1] == '{"cut": '


def test_scoring_uses_request_frequency_and_budget(spark, tmp_path):
    centroids = [[18, 12.67, 5, 90, 18], [20, 20.5, 4, 80, 16], [3, 7.5, 8, 24, 4.8]]
    labels = ["primary", "primary", "micro_recurring"]
    requests = [
        make_request(1, amount=18, time="12:40", frequency=5),
        make_request(2, amount=20, time="20:30", frequency=4),
        make_request(3, amount=3, time="07:30", frequency=8),
        make_request(4, amount=18, time=None, budget="1000"),
        make_request(5, amount="NaN"),
    ]
    saved_models = [make_saved_model(1, FEATURE_NAMES, centroids, labels, budget=500)]
    data_dir = append_input_files(
        tmp_path / "in", saved_models=saved_models, score_requests=requests
    )
    scores_df = models.score_transactions(spark, data_dir, tmp_path)
    assert values(scores_df, "category", "request_id") == [
        *labels,
        "micro_recurring",
        None,
    ]
    assert values(scores_df, "distance", "request_id")[:3] == pytest.approx([0, 0, 0])
    stored_scores = {
        row["request_id"]: row for row in records(stored(spark, tmp_path, "scores"))
    }
    assert [
        entry["value"] for entry in stored_scores[4]["feature_vector"]
    ] == pytest.approx([18, 12, 1, 18, 1.8])
    assert [entry["cluster"] for entry in stored_scores[4]["ranked_distances"]] == [
        2,
        1,
        0,
    ]
    assert (stored_scores[5]["status"], stored_scores[5]["explanation"]) == (
        "bad_amount",
        None,
    )


def test_explanations_use_verbatim_names_and_fixed_point_numbers(spark, tmp_path):
    name = "100% 'real'\ncafé %s"
    data_dir = append_input_files(
        tmp_path,
        saved_models=[
            make_saved_model(1, ["amount"], [[0]], ["x"], budget=1e9),
            make_saved_model(2, ["amount"], [[0]]),
        ],
        score_requests=[
            make_request(1, name=name, amount=12345678.9),
            make_request(2, name=" ", account_id=2),
        ],
    )
    first, second = values(
        models.explain_assignment(spark, data_dir), "explanation", "request_id"
    )
    metrics_pattern = r"\D*0\D*12345678\.9000\D*x\D*500\.00\D*1000000000\.00\D*"
    assert re.fullmatch(rf"\D*'{re.escape(name)}'{metrics_pattern}", first)
    assert re.fullmatch(
        r"\D*'New expense'\D*0\D*2\.0000\D*undefined\D*500\.00\D*", second
    )
    assert ["training" in text for text in (first, second)] == [True, False]


def test_restart_after_training_scores_without_retraining(
    spark, small_dir, tmp_path, monkeypatch
):
    with stop_before_writing("scores"):
        models.train_and_score(spark, small_dir, tmp_path)
    monkeypatch.delattr(training, "train")
    scores = to_pandas(models.train_and_score(spark, small_dir, tmp_path))
    scores = scores.merge(
        query_to_pandas(small_dir, f"({models_sql.SCORING_FEATURES})"), how="outer"
    )
    scored = scores[scores["status"] == "scored"]
    rejected = scores[scores["status"] != "scored"]
    result_columns = ["centroids", "cluster", "distance", "category", "model_budget"]
    assert rejected[result_columns].isna().all(axis=None)
    assert rejected.query("status != 'no_model' and status != reject_reason").empty
    assert len(scored) > len(rejected) > 0
    for _, row in scored.iterrows():
        distances = np.linalg.norm(
            np.stack(row["centroids"]) - row[FEATURE_NAMES].to_numpy(float), axis=1
        )
        assert (row["cluster"], row["distance"]) == pytest.approx(
            (distances.argmin(), distances.min())
        )


def test_pooled_model_matches_reference_and_is_fallback_for_missing_models(
    spark, small_dir, tmp_path
):
    clusters = to_pandas(
        models.train_pooled_model(spark, small_dir, tmp_path).sort("cluster")
    )
    rows = query_to_pandas(small_dir, TRAINING_ROWS_SQL)
    complete_rows = rows.dropna(subset=FEATURE_NAMES)
    raw_points = complete_rows[FEATURE_NAMES].to_numpy()
    points = brute_force.standardized(raw_points)
    assert sorted(clusters["k"]) == [k for k in range(2, 6) for _ in range(k)]
    for k, fit in clusters.groupby("k"):
        labels = members(raw_points, fit[FEATURE_NAMES].to_numpy())
        assert fit["n_rows"].sum() == len(raw_points)
        assert np.abs(np.bincount(labels) - fit["n_rows"]).sum() < 0.01 * len(
            raw_points
        )
        assert list(fit["category"]) == get_category_mode_per_cluster(
            complete_rows["category"], labels
        )
        assert np.allclose(
            fit["silhouette"],
            brute_force.silhouettes(points, labels).mean(),
            atol=0.005,
        )
        best = brute_force.inertia(points, brute_force.reference_kmeans(points, k))
        assert brute_force.inertia(points, labels) <= 1.02 * best

    best = clusters[clusters["is_best"]]
    assert set(best["silhouette"]) == {clusters["silhouette"].max()}
    model = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("pooled_model/*/part-*"))
    )
    assert (list(model), model["n_rows"]) == (MODEL_KEYS, len(rows))
    assert model["summary"]["total"] == pytest.approx(rows["amount"].sum())

    scores_df = models.score_with_pooled_model(spark, small_dir)
    select_list = "request_id, cluster, distance, category"
    assert_same_rows(
        scores_df.where("model_used = 'own'").selectExpr(select_list.split(",")),
        run_sql(
            small_dir,
            f"SELECT {select_list} FROM {models_sql.SCORED_REQUESTS} WHERE status = 'scored'",
        ),
    )
    requests = query_to_pandas(small_dir, models_sql.SCORED_REQUESTS).set_index(
        "request_id"
    )
    pooled_scores = to_pandas(scores_df.where("model_used = 'pooled'"))
    needs_fallback = requests["reject_reason"].isna() & (requests["status"] != "scored")
    assert len(pooled_scores) == needs_fallback.sum() > 0
    for row in pooled_scores.itertuples():
        distances = np.linalg.norm(
            best[FEATURE_NAMES]
            - requests.loc[row.request_id, FEATURE_NAMES].astype(float),
            axis=1,
        )
        assert (row.cluster, row.distance) == pytest.approx(
            (distances.argmin(), distances.min())
        )
        assert row.category == best["category"].iloc[row.cluster]
