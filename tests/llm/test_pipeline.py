import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from respira.session import new_output_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        target = new_output_dir(spark, "stage")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
        counts.append(docs.count())
        if name != "token files":
            assert docs.columns == columns
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0 and counts[4] == counts[5]
    ends = docs.agg(F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first()
    assert ends[0] == ends[1]


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
