"""Serialize and parse models as JSON, with one object per ledger.

Model files may be hand-edited or truncated in transit. Each key's JSON type is therefore validated
independently, and an invalid value falls back to its default without affecting the others. Only
the keys that a query uses are extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    replace,
    struct,
    to_json,
    transform,
)

from pennytrail.functions.relational import spread
from pennytrail.schema import ACCOUNT_KEY, FEATURES, UNDEFINED
from pennytrail.sources import files

# Maps the metrics in a model's `summary` object to column names.
SUMMARY_KEYS = {
    "total": "total_spend",
    "micro": "micro_spend",
    "primary": "primary_spend",
    "extraordinary": "extraordinary_spend",
    "micro_pct": "micro_pct",
}

# English translations of the keys, feature names and labels in Spanish-language model files.
SPANISH_TERMS = {
    "entrenado": "trained",
    "fecha_entrenamiento": "trained_at",
    "cantidad_registros": "n_rows",
    "presupuesto_total": "budget",
    "columnas_features": "features",
    "mejor_k": "best_k",
    "scores_silhouette": "scores",
    "silhouette_score": "silhouette",
    "centroides": "centroids",
    "categorias_por_cluster": "cluster_categories",
    "resumen_entrenamiento": "summary",
    "total_gastado": "total",
    "gastos_hormiga": "micro",
    "gastos_primarios": "primary",
    "gastos_extraordinarios": "extraordinary",
    "porcentaje_hormiga": "micro_pct",
    "resumen_categorias": "category_counts",
    "categoria": "category",
    "cantidad": "n",
    "mensaje": "message",
    "monto": "amount",
    "horaDecimal": "hour_decimal",
    "frecuencia": "frequency",
    "impactoMensual": "monthly_impact",
    "porcentajePresupuesto": "budget_pct",
    "Gasto Extraordinario": "extraordinary",
    "Gasto Hormiga Ocasional": "micro_occasional",
    "Gasto Hormiga Recurrente": "micro_recurring",
    "Gasto Primario": "primary",
}

# Regexes for the type names returned by `schema_of_variant`. VOID means null or an empty array.
_INTEGER_TYPE_PATTERN = r"(BIGINT|DECIMAL\(\d+,0\))"
_NUMERIC_TYPE_PATTERN = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"

# Keeps the last value of a duplicate key. Spark exposes this only as a session-level setting.
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# The variant parser stops after the first value; wrap the text in an array to detect trailing data.
_JSON_OBJECT_SQL = r"""IF(
    model_json RLIKE r'\A\s*\{' AND json_array_length('[' || model_json || ',0]') = 2,
    try_parse_json(model_json), NULL)"""

_VALIDATION_ERROR_SQL = """CASE
    WHEN array_size(centroids) = 0 THEN 'no_model'
    WHEN array_size(features) = 0 THEN 'no_features'
    WHEN array_contains(slots, -1) THEN 'unknown_feature'
    WHEN exists(centroids, c -> array_size(c) <> array_size(features)) THEN 'bad_centroids' END"""


def parse_models(models_df: DataFrame) -> DataFrame:
    """Parse `model_json` into typed columns, treating anything but one JSON object as untrained.

    `cluster_categories` has one label per centroid. `slots` holds each model feature's index in
    `FEATURES`, or -1 if unknown. `usable` indicates whether the model can score an expense, and
    `flaw` holds the validation error if not. Per-account models are partitioned the same way as
    regular ledgers.

    Enables duplicate keys in the session's JSON parser so that the last value of each key is used.
    """
    models_df.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    label_sql = _cast_if_type("try_element_at(_labels, string(i))", "STRING", "string")
    features_sql = ", ".join(f"'{name}'" for name in FEATURES)
    projections = (
        # Filters cannot be pushed below a generator, so any downstream query parses the JSON once.
        {"_json": f"explode(array({_JSON_OBJECT_SQL}))"},
        _typed_key_expressions(),
        {
            "features": "IF(forall(features, f -> f IS NOT NULL), features, array())",
            "centroids": "IF(forall(flatten(centroids), x -> x IS NOT NULL), centroids, array())",
        },
        {
            "cluster_categories": f"transform(centroids, (c, i) -> nvl({label_sql}, '{UNDEFINED}'))",
            "slots": f"transform(features, f -> int(array_position(array({features_sql}), f)) - 1)",
        },
        {"flaw": _VALIDATION_ERROR_SQL},
        {"usable": "flaw IS NULL"},
    )
    if set(ACCOUNT_KEY) <= set(models_df.columns):
        models_df = spread(models_df, ACCOUNT_KEY)
    for projection in projections:
        models_df = models_df.withColumns(
            {name: expr(sql) for name, sql in projection.items()}
        )
    return models_df.drop("_json", "_labels")


def model_json() -> Column:
    """Serialize an `operators.training` output row to JSON with the ten model file keys."""
    labels = col("cluster_categories")
    summary = struct(
        *(col(column).alias(key) for key, column in SUMMARY_KEYS.items()),
        "category_counts",
        "message",
    )
    label_map = map_from_arrays(
        transform(labels, lambda _, i: i.cast("string")), labels
    )
    model = struct(
        "trained",
        "trained_at",
        "n_rows",
        "budget",
        "features",
        "best_k",
        "scores",
        "centroids",
        label_map.alias("cluster_categories"),
        summary.alias("summary"),
    )
    return to_json(model, {"ignoreNullFields": "false"}).alias("model_json")


def read_model_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `*.json` files as a `saved_models` table, translating Spanish terms to English."""
    text = col("text")
    for spanish, english in SPANISH_TERMS.items():
        text = replace(text, lit(f'"{spanish}"'), lit(f'"{english}"'))
    return files.read_text_files(spark, path, "*.json").select(
        "account_id", text.alias("model_json")
    )


def _typed_key_expressions() -> dict[str, str]:
    """Build SQL expressions that extract each key's value if it has the expected type."""
    is_score = " AND ".join(
        (
            _has_type("s", "OBJECT<.*>"),
            _has_type(_variant_get("k", "s"), f"{_INTEGER_TYPE_PATTERN}|VOID"),
            _has_type(_variant_get("silhouette", "s"), f"{_NUMERIC_TYPE_PATTERN}|VOID"),
        )
    )
    scores_sql = f"""IF(forall(try_cast({_variant_get("scores")} AS array<variant>), s -> {is_score}),
        try_cast({_variant_get("scores")} AS array<struct<k: int, silhouette: double>>), array())"""
    matrix_pattern = f"ARRAY<ARRAY<({_NUMERIC_TYPE_PATTERN}|VOID)>>"
    return {
        "readable": "_json IS NOT NULL",
        "trained": f"nvl({_cast_if_type(_variant_get('trained'), 'BOOLEAN', 'boolean')}, false)",
        "trained_at": _cast_if_type(_variant_get("trained_at"), "STRING", "string"),
        "n_rows": f"nvl({_cast_if_type(_variant_get('n_rows'), _INTEGER_TYPE_PATTERN, 'bigint')}, 0)",
        "budget": _cast_if_type(
            _variant_get("budget"), _NUMERIC_TYPE_PATTERN, "double"
        ),
        "features": _cast_if_type(
            _variant_get("features"), "ARRAY<STRING>", "array<string>"
        ),
        "best_k": _cast_if_type(_variant_get("best_k"), _INTEGER_TYPE_PATTERN, "int"),
        "scores": scores_sql,
        "centroids": _cast_if_type(
            _variant_get("centroids"), matrix_pattern, "array<array<double>>"
        ),
        "_labels": f"try_cast({_variant_get('cluster_categories')} AS map<string, variant>)",
        **{
            column: _cast_if_type(
                _variant_get(f"summary.{key}"), _NUMERIC_TYPE_PATTERN, "double"
            )
            for key, column in SUMMARY_KEYS.items()
        },
    }


def _variant_get(path: str, variant: str = "_json") -> str:
    return f"try_variant_get({variant}, '$.{path}')"


def _has_type(variant: str, pattern: str) -> str:
    return (
        rf"coalesce(schema_of_variant({variant}), 'VOID') RLIKE r'(?s)\A({pattern})\z'"
    )


def _cast_if_type(variant: str, pattern: str, spark_type: str) -> str:
    return (
        f"IF({_has_type(variant, pattern)}, try_cast({variant} AS {spark_type}), NULL)"
    )
