"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Twice the same row, with the same id."),
    (5, "Twice the same row, with the same id."),
    (6, "One id"),
    (6, "with two texts"),
    (None, "No id at all"),
    (None, "one"),
    (None, None),
    (-7, "Ünḯcode \U0001f600 漢字 no-break em\u0085next \x00 \x1c nul"),
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key row others rank digest node copies kept keeper keep_id recipe chunk position partition "
    "score spans ids bytes owner start group bucket assessment quality payload original a.b"
).split()


def table(spark, rows, num_partitions=3):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(random.Random(seed), num_words))


def id_sort_key(doc_id):
    return doc_id is None, doc_id or 0
