"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from gridcrest.session import create_local_dataframe

# Column names the operators use themselves, which could collide with input columns.
CLASHING_COLUMNS = (
    "row",
    "count",
    "n_words",
    "score",
    "spans",
    "slot",
    "start",
    "term",
    "position",
    "class_id",
    "leader",
    "shard",
    "ids",
    "kept",
    "failures",
    "labels",
    "toxic",
    "host",
    "path",
    "template",
    "verdict",
    "unwanted_id",
    "held_out",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate random text with no repeated phrases, in lines of `words_per_line` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


LONG_TEXT = generate_text(1, 60_000)

EDGE_CASE_ROWS = [
    (-3, None),
    (-2, ""),
    (-1, " \n\t\r\n"),
    (900, "?!... ---"),
    (901, "Ünï ÇÖDÉ 世界 🙂 x\N{NO-BREAK SPACE}y\x00z"),
    (902, LONG_TEXT),
    (903, generate_text(2, 60)),
    (903, generate_text(2, 60)),
    (904, "the shorter text"),
    (904, generate_text(3, 70)),
    (904, None),
    (None, generate_text(4, 60)),
    (2**62, "word"),
]


def create_corpus_df(
    spark, rows, schema: str = "doc_id long, text string", partitions: int = 3
):
    """Create a repartitioned DataFrame from `rows`, with an extra column for each of `CLASHING_COLUMNS`."""
    df = create_local_dataframe(spark, list(rows), schema).repartition(partitions)
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def texts_by_id(rows) -> dict[int, str | None]:
    """Return the longest text for each non-null id, in ascending id order."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], len(row[1] or "")),
    )
    return dict(sorted_rows)


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010FFFF]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_data_dir(path, **tables: tuple[list, dict]) -> str:
    """Write each table, given as (rows, Arrow fields), to Parquet under `path` and return the directory."""
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def make_text_table(rows, id_col: str = "doc_id") -> tuple[list, dict]:
    return list(rows), {id_col: pa.int64(), "text": pa.string()}


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
