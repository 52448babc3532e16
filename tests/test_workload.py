"""Fitting does no work twice, shares it among the tasks, and holds little at a time."""

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit, spark_partition_id

from pennytrail import session
from pennytrail.operators import training
from pennytrail.operators.clustering import (
    KMeans,
    Segmentation,
    cells,
    kmeans,
    silhouette,
)
from pennytrail.operators.clustering.points import FeatureSpace
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import models
from pennytrail.schema import FEATURES
from pennytrail.sources.scratch import materialize
from pennytrail.sources.store import Store
from tests.support import (
    assert_same_rows,
    append_input_files,
    is_close,
    settings,
    values,
)

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "2m"}


def scattered(spark, n_rows, n_accounts=1):
    """Rows with evenly spread features, all in one partition."""
    features = (f"xxhash64(id, '{name}') / 1e18 AS {name}" for name in FEATURES)
    rows = spark.range(n_rows, numPartitions=1)
    return rows.selectExpr(
        "id AS line_id", f"id % {n_accounts} AS account_id", *features
    )


def get_max_partition_rows(rows):
    return max(values(rows.groupBy(spark_partition_id()).count(), "count", "count"))


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_a_table_that_one_task_wrote_is_read_by_many(spark):
    with settings(spark, SMALL_SPLITS):
        assert (
            get_max_partition_rows(materialize(scattered(spark, 300_000), "ledgers"))
            < 100_000
        )


def test_fine_grids_are_sized_only_for_the_groups_that_can_use_them(spark):
    # Account 1 lies on a line, and so fills few cells of any coarse grid.
    on_a_line = {name: expr(f"IF(account_id = 1, amount, {name})") for name in FEATURES}
    rows = scattered(spark, 6000, 2).withColumns(on_a_line)
    table = FeatureSpace(["account_id"], FEATURES).scatter(rows).table
    group = ["ledger"]
    coarse = cells.grid_sizes(table, group, 5, 500, cells.COARSE_LEVELS)
    with mock.patch.object(cells, "grid_sizes", wraps=cells.grid_sizes) as sized:
        chosen = cells.choose_grids(
            table, coarse.withColumn("budget", lit(500)), group, 5, 500
        )
    assert [call.args[0].count() for call in sized.call_args_list] == [3000]
    assert_same_rows(
        chosen,
        cells.select_finest_grids(cells.grid_sizes(table, group, 5, 500), group, 500),
    )


def test_ledgers_of_like_size_share_their_passes_and_keep_their_own_fits():
    random = np.random.default_rng(3)
    model = KMeans()
    ledgers = []
    for size in range(65, 73):
        own = np.exp(random.normal(size=(size, 5)))
        ledgers.append(
            (np.column_stack([own, np.zeros(size)]), 1 / own.std(axis=0), [2, 3, 4, 5])
        )
    seeding = mock.Mock(wraps=model._seeding)
    together = dict(kmeans._short_fits(seeding, model._rules, True, ledgers))
    assert seeding.call_count == 1
    for place, (points, scale, ks) in enumerate(ledgers):
        own = np.unique(points[:, :-1], axis=0)
        unfilled = ks, np.array([0]), own[None], np.ones((1, len(own))), scale[None]
        with mock.patch.object(kmeans, "stacks", return_value=[unfilled]):
            ((_, alone),) = kmeans._short_fits(seeding, model._rules, True, [])
        assert is_close(list(map(list, together[place])), list(map(list, alone)))


def assert_cluster_assignment_uses_codegen(model, rows):
    rows = rows.withColumn("amount", expr("IF(line_id % 9 = 0, NULL, amount)"))
    segmentation, clustered = model.cluster(Ledgers.of(rows))
    assert not re.search(r"lambdafunction\(SQRT", get_executed_plan(clustered.rows))
    general = (
        Segmentation(segmentation.table, segmentation.keys)
        .assign(Ledgers.of(rows))
        .rows
    )
    assert re.search(r"lambdafunction\(SQRT", get_executed_plan(general))
    assert values(clustered.rows, "cluster") == values(general, "cluster")


@pytest.mark.parametrize("k", [1, 7, range(2, 6)])
def test_rows_get_their_cluster_in_generated_code(spark, k):
    assert_cluster_assignment_uses_codegen(KMeans(k=k), scattered(spark, 200, 25))


def test_all_tasks_share_a_large_ledger_that_lies_in_one_file_of_a_store(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "history"), ["account_id"])
    history = Ledgers.of(store.replace(scattered(spark, 300_000)))
    with settings(spark, SMALL_SPLITS):
        assert (
            get_max_partition_rows(history.stored(oversized_only=True).oversized)
            < 100_000
        )


def test_cells_that_are_plainly_too_coarse_meet_only_the_first_blocks(spark):
    ledger = Ledgers.of(scattered(spark, 6000), keys=())
    label = (col("amount") > 0).cast("int")

    def scores_and_attempts(trial_rows):
        attempts = []

        def counted(rows, label, **options):
            rows = materialize(rows, label, **options)
            if label == "brackets":
                attempts.append(rows.agg(F.sum("n_rows")).first()[0])
            return rows

        patches = {
            "materialize": counted,
            "_TRIAL_ROWS": trial_rows,
            "_BLOCK_POINTS": 500,
        }
        with mock.patch.multiple(silhouette, **patches):
            return silhouette.silhouette_by_label(ledger, label, error=0.003), attempts

    (plain, whole), (tried, spared) = scores_and_attempts(6001), scores_and_attempts(
        6000
    )
    assert whole == [6000] * len(spared)
    assert (spared[0], spared[-1]) == (None, 6000)
    assert_same_rows(tried, plain)


def test_rows_get_their_cluster_in_generated_code_where_each_ledger_has_its_own_k(
    spark,
):
    rows = scattered(spark, 200, 8).withColumn(
        "own_k", expr("int(nullif(account_id, 0))")
    )
    assert_cluster_assignment_uses_codegen(KMeans(k="own_k"), rows)


def test_fresh_models_are_parsed_once_for_scoring_and_for_the_result(spark, tmp_path):
    # Expenses made up for the test.
    expense = {"account_id": 1, "expense_name": "tea", "txn_time": "10:00"}
    data_dir = append_input_files(
        tmp_path,
        history_expenses=[
            expense | {"line_id": n, "amount": str(n * n)} for n in range(1, 7)
        ],
        score_requests=[expense | {"request_id": 1, "amount": "4"}],
    )
    result = models.train_and_score(spark, data_dir)
    assert "model_json" not in get_executed_plan(result)
    assert values(result, "status", "request_id") == ["scored"]


def measure_max_batch_points(spark, fit):
    """The most points that a worker is given at once while `fit` runs, with batches of 50 kB."""
    store, sizes = kmeans.distil, []

    def report_points(_seeding, _rules, _scored, ledgers):
        n_points = sum(len(points) for points, _, _ in ledgers)
        return enumerate([[(n_points, [], [], [], 0.0, True, 0.0)]] * len(ledgers))

    def measured(*arguments, **options):
        table = store(*arguments, **options)
        sizes.append(table.agg(F.max(array_max("fits.k"))).first()[0])
        return table

    with (
        mock.patch.multiple(kmeans, _short_fits=report_points, distil=measured),
        mock.patch.object(session, "SMALL_BATCH_BYTES", 50_000),
    ):
        fit(
            Ledgers.of(
                scattered(spark, 40_000, 400).withColumn("txn_time", lit("10:00"))
            )
        )
    return max(sizes)


def test_a_worker_gets_a_bounded_batch_of_ledgers_to_fit(spark):
    # A point takes 48 bytes, and a batch ends with the ledger that fills it.
    assert 100 <= measure_max_batch_points(spark, KMeans().fit) <= 1200


def test_the_session_has_its_own_batch_limit_back_after_overlapping_fits(spark):
    first = session.use_small_batches(spark)
    second = session.use_small_batches(spark)
    with settings(spark, {session.ARROW_BATCH_SETTING: 123_456_789}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(session.ARROW_BATCH_SETTING) == str(
                session.SMALL_BATCH_BYTES
            )
        assert spark.conf.get(session.ARROW_BATCH_SETTING) == "123456789"


def test_a_worker_gets_a_bounded_batch_of_ledgers_to_train(spark):
    assert 100 <= measure_max_batch_points(spark, training.train) <= 1200
