"""Schemas and reader for the corpus tables in a data directory, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwake.files import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, keeping any extra columns and casting ``void`` (all-null) columns to their type in ``SCHEMAS``."""
    df = spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    void_fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if (field.name, "void") in df.dtypes
    )
    return df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in void_fields}
    )
