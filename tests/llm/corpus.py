"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pennytrail.llm.frames import BROADCAST_SETTING
from tests.support import create_df

NO_BROADCAST_SETTINGS = {
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Names that the operators use for intermediate columns, plus two that need quoting.
COLLIDING_COLUMNS = (
    "key value count document words hash start block set_id spans found _lookup _value _order _run "
    "_before _shift _first _parts _spans _tokens _document _leaked a.b 2nd"
).split()

# Edge cases for Unicode, whitespace and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \t tab\n\nbreaks\r\n\n\nend \n",
    "it's I'LL we've 'tis don't''t",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301a \n\u0301 Ångström ×÷ ª",
    "日本語のテキスト、句読点。 \u3000全角 \u00a0no\u2009break \u0085\u2028x",
    "a<|endoftext|>b  <|endoftext|>\n\n<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12,345.60 ²½ 😀👩\u200d💻 \x00\x1c\x7f _under_ a-b--c",
    "a" * 5001 + " " * 77 + "ab" * 999 + "!" * 513,
]


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts with different seeds do not overlap by chance."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré ßo vu xi pa do".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and all of `COLLIDING_COLUMNS`."""
    return with_colliding_columns(create_df(spark, "doc_id BIGINT, text STRING", rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of `COLLIDING_COLUMNS` as a literal column containing its own name."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    """Assert that the columns added by `with_colliding_columns` are unchanged."""
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def load_library_tokenizer(name: str) -> Tokenizer:
    """Load a public tokenizer from `TOKENIZER_DIR` with the `tokenizers` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
