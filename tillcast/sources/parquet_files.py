"""Detection of files in a Parquet table that are missing a column.

Spark reads a missing column as null, so an export that renamed a price column in some month would
silently lose that month's sales. This module has Spark fill in a sentinel instead, then filters on
it. A sentinel lies outside the usual range of its type, so footer statistics let Spark skip
complete files without reading any rows. The footers are read on the executors.

Spark ignores statistics for ``timestamp_ntz`` columns and would need a full scan to filter on one.
Those columns are therefore checked in the first file only.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

# Sentinels by type, as SQL literals: very low values, and the highest code point for strings.
_SENTINELS = {
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "string": "'\U0010ffff'",
    "date": "DATE '1600-01-01'",
}


def _marker(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType):
        return f"-{'9' * (data_type.precision - data_type.scale)}.{'9' * data_type.scale}BD"
    return _SENTINELS.get(data_type.simpleString())


def read_footer_columns(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a file's footer without starting a Spark job."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(position) for position in range(schema.getFieldCount())]


def find_files_with_sentinels(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return each ``file_path`` whose rows lack a column or happen to contain a sentinel."""
    sentinels = {
        field.name: sentinel
        for field in schema
        if (sentinel := _marker(field.dataType))
    }
    fields_with_defaults = [
        StructField(name, schema[name].dataType, metadata={"EXISTS_DEFAULT": sentinel})
        for name, sentinel in sentinels.items()
    ]
    has_sentinel = " OR ".join(
        f"`{name}` = {sentinel}" for name, sentinel in sentinels.items()
    )
    matches = (
        spark.read.schema(StructType(fields_with_defaults))
        .parquet(path)
        .filter(has_sentinel)
    )
    return matches.select("_metadata.file_path").distinct()


def find_files_to_validate(df: DataFrame, path: str) -> Iterator[str]:
    """Yield the input files of ``df`` to check for missing columns with ``read_footer_columns``.

    A single-file table needs no sentinel scan, so it starts no Spark job.
    """
    files = df._jdf.inputFiles()
    if files:
        yield files[0]
    if len(files) > 1:
        flagged_files = find_files_with_sentinels(df.sparkSession, path, df.schema)
        yield from (row.file_path for row in flagged_files.toLocalIterator())
