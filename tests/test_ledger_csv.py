"""Tests for reading uploaded CSV files and writing CSV. The malformed files are synthetic."""

import csv
import io
import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from pennytrail.operators.ledgers import TASK_ROWS_SETTING
from pennytrail.plans import audits, ingest, ingest_sql
from pennytrail.sources import ledger_csv
from pennytrail.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    append_input_files,
    create_df,
    records,
    run_sql,
    settings,
    stored,
    values,
)


def uploads(*csv_texts):
    return [
        (file_id, 1, datetime(2025, 3, 1), text)
        for file_id, text in enumerate(csv_texts)
    ]


def split(spark, *csv_texts):
    return ledger_csv.split_records(
        create_df(spark, SCHEMAS["ledger_files"], uploads(*csv_texts))
    )


def random_text(rng):
    tokens = [
        "a",
        "é",
        "麦",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "NA",
        "#",
        "\t",
        "\u2028",
    ]
    return "".join(rng.choices(tokens, k=rng.randrange(5)))


def test_parses_random_files_written_by_csv_module(spark):
    rng = random.Random(3)
    csv_texts = []
    expected = []
    for file_id in range(150):
        header = rng.sample(
            [*ledger_csv.HEADER_NAMES, "nota", "Monto"], rng.randint(2, 9)
        )
        rows = [[random_text(rng) for _ in header] for _ in range(rng.randrange(6))]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n\r\n"])
        )
        writer.writerows([header, *rows])
        csv_texts.append(rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue())
        for record_no, row in enumerate(rows, 1):
            non_null_fields = {
                name: value
                for name, value in zip(header, row)
                if value not in ("", "NA")
            }
            expected.append(
                (
                    file_id,
                    record_no,
                    1,
                    *map(non_null_fields.get, ledger_csv.HEADER_NAMES),
                )
            )
    assert (
        sorted(map(tuple, ledger_csv.ledger_rows(split(spark, *csv_texts)).collect()))
        == expected
    )


def test_malformed_records_are_numbered_and_quarantined(spark):
    records_df = split(
        spark,
        'nombre,monto,nombre\nshort\na,1,b,extra\n\n5" nail,2\n"cut,3\nlost,4',
        None,
        "",
    )
    valid_df = ledger_csv.ledger_rows(records_df).select(
        "record_no", "expense_name", "amount"
    )
    assert sorted(map(tuple, valid_df.collect())) == [
        (1, "short", None),
        (3, '5" nail', "2"),
    ]
    malformed_df = ledger_csv.select_malformed(records_df).select(
        "record_no", "problem"
    )
    assert sorted(map(tuple, malformed_df.collect())) == [
        (2, "too_many_fields"),
        (4, "unclosed_quote"),
    ]


def test_long_fields_and_records_are_not_truncated(spark):
    long_field = 'a ""quoted"" word,\n' * 50_000
    records_df = split(spark, f'nombre,monto\n"{long_field}",1\n' + "x," * 100_000)
    assert values(ledger_csv.ledger_rows(records_df), "expense_name", "record_no") == [
        long_field.replace('""', '"')
    ]
    assert ledger_csv.select_malformed(records_df).count() == 1


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, random_text(rng), random_text(rng)) for i in range(3000)]
    df = create_df(
        spark, "line_id INT, a STRING, b STRING", [*rows, (-1, "long " * 5000, "\x00")]
    )
    ledger_csv.csv_writer(df).save(f"{tmp_path}/out")
    assert_same_rows(
        ledger_csv.read_written_csv(spark, f"{tmp_path}/out", df.schema).fillna(""), df
    )


def test_directory_import_ingests_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in" / "account_id=7"
    output_dir = tmp_path / "out"
    input_dir.mkdir(parents=True)
    (input_dir / "a.csv").write_text(
        "monto,nombre,fecha\n2,tea,2025-3-1\nx,tea,2025-03-09\n1,2,3,4\n"
    )
    first_run_df = ingest.import_ledger_files(spark, tmp_path / "in", output_dir)
    assert sorted(
        map(tuple, first_run_df.select("account_id", "amount", "frequency").collect())
    ) == [
        (7, 0, 2),
        (7, 2, 2),
    ]
    (input_dir / "b.csv").write_text("nombre\nbus\n")
    assert ingest.import_ledger_files(spark, tmp_path / "in", output_dir).count() == 3
    assert values(
        stored(spark, output_dir, "malformed_records"), "record", "record_no"
    ) == ["1,2,3,4"]


def test_prepared_files_keep_any_number_of_extra_columns(spark, tmp_path):
    extra_fields = {f"extra{i}": str(i) for i in range(150)}
    text = (
        f"nombre,monto,a.note,Amount,hora,horaDecimal,monto,{','.join(extra_fields)}\n"
    )
    text += f"tea,2,hot,9,junk,10.5,again,{','.join(extra_fields.values())}\n"
    data_dir = append_input_files(tmp_path / "in", ledger_files=uploads(text))
    ingest.prepare_csv_job(spark, data_dir, tmp_path / "new" / "out")
    files = (tmp_path / "new").rglob("*.csv")
    (row,) = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert (row["amount"], row["hour_decimal"], row["frequency"]) == (
        "2.0",
        "10.5",
        "1.0",
    )
    unmapped_fields = {"a.note": "hot", "Amount": "9", "monto#6": "again"}
    assert json.loads(row["other_fields"]) == unmapped_fields | extra_fields


def test_missing_directory_reads_as_empty_ledger(spark, tmp_path):
    prepared_df = ingest.prepare_csv_job(spark, tmp_path / "nowhere")
    assert (prepared_df.count(), prepared_df.columns[2:]) == (
        0,
        list(ingest.PREPARED_COLUMNS),
    )


def test_rejected_files_are_reported_with_missing_features(spark, tmp_path):
    files = uploads("Monto,hora,frecuencia\n1,2,3\n", "hora\n7:30\n")
    resolved_df = ingest.resolve_features(
        spark, append_input_files(tmp_path / "in", ledger_files=files), tmp_path
    )
    assert values(resolved_df, "status", "file_id") == ["complete", "missing_column"]
    assert records(stored(spark, tmp_path, "refused_files")) == [
        {"file_id": 1, "account_id": 1, "missing_features": ["amount", "frequency"]}
    ]


def test_read_ledger_csv_maps_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "ledger.csv"
    path.write_bytes(
        '\ufeffMonto,nombre,monto\r\n9,"a\nb",2\r\n9,NA\r\n9,x,3,4\r\n'.encode()
    )
    df = ledger_csv.read_ledger_csv(spark, path).select(
        "expense_name", "amount", "txn_date"
    )
    assert list(map(tuple, df.collect())) == [("a\nb", "2", None), (None, None, None)]
    with pytest.raises(Exception, match="Record 3 has too_many_fields"):
        ledger_csv.read_ledger_csv(spark, path, strict=True).collect()


def read_as_large_file(spark, path, text):
    path.write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        records_df = ledger_csv.read_records(spark, path, task_bytes=0)
    return ledger_csv.scanned(records_df).drop("account_id")


def test_parallel_read_returns_same_valid_and_malformed_records(spark, tmp_path):
    tokens = ["a", "é", ",", 'a"', ',"x,""y" ', "\n", "\r\n"]
    random_body = "".join(random.Random(8).choices(tokens, k=9000))
    text = f'\ufeff\n"nombre",monto,id\ntea,2,,,x\n{random_body}'
    result_df = read_as_large_file(spark, tmp_path / "ledger.csv", text)
    assert_same_rows(
        result_df, ledger_csv.scanned(split(spark, text)).drop("account_id")
    )
    assert set(values(result_df, "problem", "record_no")) == {None, "too_many_fields"}


def test_large_multiline_file_matches_upload_except_for_unclosed_quote(spark, tmp_path):
    rng, buffer = random.Random(9), io.StringIO()
    fields = (f"x{random_text(rng)}".replace("\r", "") for _ in range(2700))
    rows = [[next(fields) for _ in range(2 + n % 3)] for n in range(900)]
    csv.writer(buffer, lineterminator="\n").writerows(
        [["nombre", "monto", "id"], [], *rows]
    )
    truncated_csv = f'\ufeff{buffer.getvalue()}"open,5\nlost'
    result_df = read_as_large_file(spark, tmp_path / "ledger.csv", truncated_csv)
    upload_df = ledger_csv.scanned(split(spark, buffer.getvalue()))
    complete_df = result_df.where("record_no <= 900")
    assert_same_rows(complete_df.drop("record"), upload_df.drop("account_id", "record"))
    assert result_df.where("record_no = 901").first()["expense_name"] == "open,5\nlost"


def test_oversized_upload_is_parsed_and_counted_across_partitions(spark, tmp_path):
    header = "nombre,monto,fecha,hora\n"
    line = '"tea\nfor two",2,2025-03-01,8:00\n'
    files = uploads(
        header + line * 8000 + 'bus\n1,2,3,4,5\n"cut', header + line * 3, None
    )
    data_dir = append_input_files(tmp_path, ledger_files=files)
    with settings(spark, {TASK_ROWS_SETTING: 1000}):
        files_df = create_df(spark, SCHEMAS["ledger_files"], files)
        for df in (
            ledger_csv.split_records(files_df),
            ingest.parse_upload_records(files_df),
        ):
            partition_counts = df.groupBy(spark_partition_id()).count().collect()
            assert max(row["count"] for row in partition_counts) < 8000 / 3
        for job in (
            ingest.import_ledger_files,
            ingest.prepare_csv_job,
            ingest.resolve_features,
        ):
            expected = run_sql(data_dir, getattr(ingest_sql, job.__name__.upper()))
            assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("text", [None, "", "id,nombre\n"])
def test_missing_or_empty_file_has_no_rows(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "ledger.csv").write_text(text)
    df = ledger_csv.read_ledger_csv(spark, tmp_path / "ledger.csv")
    assert (df.collect(), df.columns) == (
        [],
        ["record_no", *ledger_csv.HEADER_NAMES.values()],
    )


def test_single_account_files_can_replace_input_tables(spark, tmp_path):
    header = "id,nombre,monto,fecha,hora,frecuencia\n"
    (tmp_path / "history_expenses.csv").write_text(
        f"{header}1,tea,2,2025-03-01,8:00,1\n"
    )
    (tmp_path / "current_expenses.csv").write_text(
        f"{header}2,bus,3,2025-03-09,9:00,1\n1,tea,2,2025-03-02,8:00,1\n"
    )
    model = {
        "columnas_features": ["monto", "frecuencia"],
        "centroides": [[9, 9], [2, 3]],
    }
    (tmp_path / "saved_models.json").write_text(json.dumps(model))
    (latest,) = audits.latest_transaction(spark, tmp_path).collect()
    actual = [
        latest[name] for name in ("account_id", "expense_name", "frequency", "distance")
    ]
    assert actual == [0, "tea", 2, 1]
