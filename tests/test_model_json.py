"""Tests for loading model JSON. The corrupt models are synthetic."""

import json

from pennytrail.plans.models import score_transactions
from pennytrail.sources.model_json import parse_models, read_model_files
from pennytrail.sources.tables import SCHEMAS
from tests.examples import make_request
from tests.support import append_input_files, create_df, records

VALID_MODEL = {
    "trained": True,
    "trained_at": "2025-01-02T03:04:05",
    "n_rows": 34,
    "budget": 500,
    "features": ["frequency", "amount"],
    "best_k": 2,
    "scores": [{"k": 2, "silhouette": 0.5}],
    "centroids": [[0.1 + 0.2, 1e-7], [3, 18.888888888888886]],
    "cluster_categories": {"1": "Ménage", "7": "primary"},
    "summary": {"micro_pct": 18.6},
}

DEFAULTS = {
    "trained": False,
    "trained_at": None,
    "n_rows": 0,
    "budget": None,
    "features": [],
    "best_k": None,
    "scores": [],
    "centroids": [],
}


def load(spark, json_texts):
    parsed_df = parse_models(
        create_df(spark, SCHEMAS["saved_models"], enumerate(json_texts))
    )
    return sorted(records(parsed_df), key=lambda row: row["account_id"])


def select_model_fields(model):
    return {key: model[key] for key in DEFAULTS}


def test_valid_model_loads_with_exact_values(spark):
    (model,) = load(
        spark, ["\n" + json.dumps({**VALID_MODEL, "remark": [1]}, indent=2) + "\n"]
    )
    assert select_model_fields(model) == select_model_fields(VALID_MODEL)
    assert model["cluster_categories"] == ["undefined", "Ménage"]
    assert (model["usable"], model["slots"], model["micro_pct"]) == (True, [2, 0], 18.6)


def test_duplicate_key_uses_last_value(spark):
    text = json.dumps(VALID_MODEL).replace('"1":', '"1": "stale", "1":')
    (model,) = load(
        spark, ['{"budget": 1, "centroids": [], "x": {"a": 1, "a": 2},' + text[1:]]
    )
    assert (model["usable"], select_model_fields(model)) == (
        True,
        select_model_fields(VALID_MODEL),
    )
    assert model["cluster_categories"] == ["undefined", "Ménage"]


def test_model_with_duplicate_key_scores_transactions(spark, tmp_path):
    saved_models = [(1, '{"x": {"a": 1, "a": 2},' + json.dumps(VALID_MODEL)[1:])]
    data_dir = append_input_files(
        tmp_path, saved_models=saved_models, score_requests=[make_request(1, amount=19)]
    )
    assert score_transactions(spark, data_dir).first()["category"] == "Ménage"


def test_input_other_than_single_json_object_is_unreadable(spark):
    text = json.dumps(VALID_MODEL)
    for model in load(
        spark, [None, "", "null", "17", f"[{text}]", text[:-1], text + "x", text * 2]
    ):
        assert (model["readable"], model["usable"], select_model_fields(model)) == (
            False,
            False,
            DEFAULTS,
        )


def test_type_mismatch_defaults_only_the_affected_field(spark):
    invalid_values = {
        "trained": ["true", 1],
        "trained_at": [20250102, {}],
        "n_rows": ["34", 3.5, True],
        "budget": ["500", True, [500]],
        "features": ["amount", [1], ["amount", None], {}],
        "best_k": ["2", 2.5],
        "scores": [{"k": 2}, [2], [{"k": "2"}], [None]],
        "centroids": [[1, 2], [["1"]], [[1, None]], [None], [[True]], "[[1]]"],
    }
    cases = [
        (key, value)
        for key, values in invalid_values.items()
        for value in [*values, None]
    ]
    models = load(
        spark, [json.dumps({**VALID_MODEL, key: value}) for key, value in cases]
    )
    for (key, value), model in zip(cases, models, strict=True):
        assert select_model_fields(model) == select_model_fields(
            {**VALID_MODEL, key: DEFAULTS[key]}
        ), (key, value)


def test_invalid_cluster_labels_default_to_undefined(spark):
    invalid_labels = [["a", "b"], {"0": 1, "1": None}, "primary"]
    models = load(
        spark,
        [
            json.dumps({**VALID_MODEL, "cluster_categories": labels})
            for labels in invalid_labels
        ],
    )
    assert [model["cluster_categories"] for model in models] == [["undefined"] * 2] * 3


def test_validation_reports_distinct_errors_and_ignores_trained_flag(spark):
    overrides_by_error = {
        "no_model": {"centroids": []},
        "no_features": {"features": []},
        "unknown_feature": {"features": ["Amount"]},
        "bad_centroids": {"centroids": [[1, 2], []]},
        None: {"trained": False},
    }
    models = load(
        spark,
        [
            json.dumps({**VALID_MODEL, **overrides})
            for overrides in overrides_by_error.values()
        ],
    )
    assert [model["flaw"] for model in models] == list(overrides_by_error)


def test_loads_model_files_with_spanish_keys(spark, tmp_path):
    model = {
        "entrenado": True,
        "columnas_features": ["monto", "horaDecimal"],
        "centroides": [[3.0, 7.5]],
        "categorias_por_cluster": {"0": "Gasto Hormiga Recurrente"},
    }
    (tmp_path / "account_id=4").mkdir()
    (tmp_path / "account_id=4" / "model.json").write_text(json.dumps(model, indent=2))
    (parsed,) = records(parse_models(read_model_files(spark, tmp_path)))
    assert (parsed["account_id"], parsed["trained"], parsed["usable"]) == (
        4,
        True,
        True,
    )
    assert parsed["cluster_categories"] == ["micro_recurring"]
