"""Helpers for building small test tables for the corpus operators. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwake.llm.tables import SCHEMAS

# Column names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "node count key size start end segment term score threshold toxic draw language row digest payload pivot weight "
    "number bucket order pieces part host pattern depth entry attempts result text_hash identity judged component_id"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    return "".join(
        "ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(word_id)
    )


def create_df(
    spark: SparkSession, schema: str, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema).repartition(
        num_partitions
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        ),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet")
    return str(folder)


def connected_component_ids(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    component_ids, changed = list(ids), True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
