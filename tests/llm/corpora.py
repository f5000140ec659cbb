"""Small test corpora. All texts are synthetic, most of them generated from random syllables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = (
    "doc",
    "tag",
    "key",
    "count",
    "first",
    "words",
    "group0",
    "lot",
    "a.b",
    "x y",
)

_SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sü", "ta", "vo", "zi", "字")


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce the same sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def numbered(texts: list[str | None], **overrides) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "lang": "xx", "source": "web", **overrides}
        for doc_id, text in enumerate(texts)
    ]


def odd_rows() -> list[dict]:
    """Build edge cases: nulls, blank and long texts, shared passages, duplicate texts/IDs/rows."""
    passage = make_text(1, 70)
    original = make_text(2, 200)
    rows = numbered(
        [
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            original,
            original,
            original.replace(" ", " \n\t", 30),
            replace_words(original, 100),
            f"{make_text(3, 60)}\n{passage}\n{make_text(4, 30)}",
            f"  {passage} {make_text(5, 80)} {passage}\n",
            "la " * 300,
            "tick tock\n" * 90,
            "nul\x00 no\xa0break line\u2028next\x85 #*$ <&> " + make_text(6, 60),
            f"{make_text(7, 9000)} {passage} {make_text(8, 9000)}",
            *(make_text(seed, 120) for seed in range(10, 16)),
        ]
    )
    return [
        *rows,
        rows[-1],
        rows[5],
        {**rows[-2], "text": f"{make_text(20, 60)} {passage}", "source": "books"},
        {
            "doc_id": -7,
            "text": f"{make_text(21, 60)} {make_text(12, 40)}",
            "source": None,
        },
        {"doc_id": None, "text": original, "source": "books"},
        {"doc_id": None, "text": make_text(22, 90)},
        {},
    ]


def with_clashing_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Add a `serial` row index and `CLASHING_COLUMNS`, and return a repartitioned DataFrame."""
    table = table.append_column("serial", pa.array(range(len(table)), pa.int64()))
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("mine", len(table)))
    return spark.createDataFrame(table).repartition(3)


def make_corpus_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_clashing_columns(spark, pa.Table.from_pylist(rows, SCHEMA))


def collect_ordered_results(annotated_df: DataFrame, rows: list[dict]) -> list[dict]:
    """Collect results in input order, asserting all rows and clashing columns are preserved."""
    results = sorted(annotated_df.toArrow().to_pylist(), key=lambda row: row["serial"])
    assert [row["serial"] for row in results] == list(range(len(rows)))
    assert all(row[name] == "mine" for row in results for name in CLASHING_COLUMNS)
    return results


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def text_of(row: dict) -> bytes:
    return (row.get("text") or "").encode()


def document_of(row: dict) -> tuple:
    """Return the row's document key, which sorts by ID (nulls last) and then by text."""
    return row.get("doc_id") is None, row.get("doc_id") or 0, text_of(row)


def distinct_documents(rows: list[dict]) -> list[tuple]:
    return sorted(set(map(document_of, rows)))
