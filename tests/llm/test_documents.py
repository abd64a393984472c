"""Test document keys for null IDs, and skewed joins where a third of the rows are identical."""

import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from tests.llm.corpus import generate_text
from tillcast.llm.decontamination import drop_contaminated, remove_contaminated_spans
from tillcast.llm.documents import document_key, select_unique_documents, join_findings
from tillcast.llm.substring_dedup import remove_duplicate_substrings


def test_distinct_texts_with_null_ids_get_unique_keys(spark):
    docs = spark.range(300_000).selectExpr(
        "bigint(null) AS doc_id", "md5(string(id)) AS text"
    )
    assert select_unique_documents(docs, docs.select(document_key())).count() == 300_000


@pytest.mark.usefixtures("many_partitions")
def test_join_findings_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "60",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    ids = spark.range(0, 30_000, 1, 60).selectExpr("if(id % 3 > 0, id, null) AS doc_id")
    keys = ids.withColumn("text", lit("a")).select(document_key())
    joined = join_findings(keys, keys.distinct().withColumn("finding", lit(1)))
    row_counts = [
        row[1] for row in joined.groupBy(spark_partition_id()).sum("finding").collect()
    ]
    assert sum(row_counts) == 30_000
    assert max(row_counts) < 4_000


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "operator",
    [
        drop_contaminated,
        remove_contaminated_spans,
        lambda docs, _: remove_duplicate_substrings(docs),
    ],
)
def test_heavily_duplicated_row_does_not_skew_output_partitions(
    spark, configure, operator
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    passage = generate_text(60, "passage")
    ids = spark.range(0, 6000, 1, 24).selectExpr("if(id % 3 > 0, id, null) AS doc_id")
    text = when(col("doc_id") < 9, passage).otherwise("short")
    docs = ids.withColumns({"text": text, "tags": create_map(lit("a"), lit(1))})
    result = operator(
        docs, spark.createDataFrame([(1, passage)], "item_id long, text string")
    )
    partition_ids = result.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert (
        len(partition_ids) > 5990
        and max(partition_ids.value_counts().field("counts").to_pylist()) < 1000
    )
