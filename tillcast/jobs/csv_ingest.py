"""Load a large CSV file with free-text fields, such as reviews, into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.session import temporary_settings
from tillcast.sources import csv_files
from tillcast.sources.catalog import require_columns
from tillcast.sources.csv_records import read_records
from tillcast.sources.stored import StoredTable


def load_csv(
    spark: SparkSession, path: str, columns: str, output: str, readers: int = 0
) -> DataFrame:
    """Read a CSV file with a header row in parallel and write its records to a table.

    ``columns`` is a DDL schema of the header columns to load, such as ``"review_id bigint,
    review_text string"``. ``readers`` is the minimum number of read tasks, by default one per core.
    Text fields may be multiline and are preserved, except that missing-value markers become null.
    A type mismatch or a file truncated inside a quoted field fails the job and leaves ``output``
    unchanged. Returns the written rows.
    """
    schema = StructType.fromDDL(columns)
    header = csv_files.read_header(spark, path)
    require_columns(str(path), header, schema.names)
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(
            readers or spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "1",
    }
    with temporary_settings(spark, partition_settings):
        raw_df = read_records(spark, path, header)
    typed_df = csv_files.apply_schema(csv_files.normalize_nulls(raw_df), schema)
    return StoredTable(spark, output).replace(typed_df).read()
