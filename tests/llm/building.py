"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ou ing ly st wh sh ble".split(),
    "de": "sch ein ung ver ge be keit lich ä ö ü tz pf ach ie au zu ß".split(),
    "fr": "eau oi ou è é ê ç ai elle ment que tre aux ier pa vi eux".split(),
}
# Column names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMNS = "key listed_key text_key cut version span count counts vector group scope block rank fingerprint slot part"


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=words)
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        document(1, prose(1)),
        document(2, prose(2), None, None),
        document(3, None),
        document(4, ""),
        document(5, " \t\r\n\x0b\x0c "),
        document(6, "One"),
        document(7, "two WORDS"),
        document(8, prose(8, 40_000)),
        document(9, "x" * 30_000),
        document(10, prose(10)),
        document(10, prose(10)),
        document(11, prose(11)),
        document(11, prose(12)),
        document(12, prose(1)),
        document(13, "Ünï cödé ΣΑΣ İ 漢字かな 😀\x00 é it's <|endoftext|> <s>   " * 9),
        document(-(2**63), prose(14)),
        document(2**63 - 1, prose(14) + " " + prose(15)),
        document(None, prose(16)),
        document(None, prose(2)),
        (None, None, None, None, None),
    ]


def table(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def to_dataframe(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows)).coalesce(3)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write each corpus table as Parquet and return the directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*_CONFLICTING_COLUMNS.split(), "with.dot"]}
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
