"""End-to-end tests for the corpus pipeline. The insult, name and email address are fictional."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pennytrail.llm.jobs import WORD_TOKENIZER
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    load_library_tokenizer,
    make_random_text,
)
from tests.support import create_arrow_table, records


def write_corpus_tables(spark, folder, rows, labels=(), items=()):
    docs = documents(spark, rows).selectExpr(
        "*", "bigint(char_length(text)) AS n_chars"
    )
    docs = docs.selectExpr("*", "'our own' AS decoded")
    tables = {
        "documents": docs.toArrow(),
        "labels": create_arrow_table("doc_id BIGINT, toxic INT", labels),
        "benchmark": create_arrow_table("item_id BIGINT, text STRING", items),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, f"{make_random_text(n, 80)} write to us") for n in range(100)]
    clean_rows += [
        (100, None),
        (None, make_random_text(-1000, 30_000)),
        (3, "another text under a used id"),
    ]
    toxic_rows = [
        (n, f"grobblewart {make_random_text(n, 80)} grobblewart")
        for n in range(200, 240)
    ]
    duplicate_rows = [clean_rows[0], (300, f"{clean_rows[1][1]} and more"), (301, "")]
    contaminated_row = 400, f"{make_random_text(400, 80)} {make_random_text(999, 20)}"
    pii_row = 500, "Write to Zyxwell, ann@example.org"
    labels = [(n, 0) for n in range(80)] + [(n, 1) for n in range(200, 230)]
    rows = [*clean_rows, *toxic_rows, *duplicate_rows, contaminated_row, pii_row]
    data_dir = write_corpus_tables(
        spark, tmp_path, rows, labels, [(1, make_random_text(999, 20))]
    )
    output_rows = records(corpus_pipeline.run(spark, data_dir))
    actual = [(row["doc_id"], row["text"]) for row in output_rows]
    expected = [*clean_rows, (500, "Write to [REMOVED], [EMAIL]")]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_colliding_columns_preserved(output_rows)
    tokenizer = load_library_tokenizer(WORD_TOKENIZER)
    for row in output_rows:
        assert row["decoded"] == "our own"
        assert row["n_chars"] == (row["text"] and len(row["text"]))
        assert row["token_ids"] == tokenizer.encode(row["text"] or "").ids


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_each_stage_preserves_columns_on_empty_input(spark, tmp_path, number):
    data_dir = write_corpus_tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.STAGES[number][1](spark, docs, data_dir)
    assert result.collect() == []
    assert result.dtypes[: len(docs.dtypes) if number == 4 else None] == docs.dtypes
