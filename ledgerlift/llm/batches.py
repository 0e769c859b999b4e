"""Size of the batches in which texts travel to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session's Arrow batches held to 1,000 rows and about 4 MB.

    Spark's own limits suit narrow rows. A batch of 10,000 texts exists several times over
    in an executor and its workers, and what is made of each text comes on top. A limit
    that the session sets itself stays.
    """
    conf = docs.sparkSession.conf
    for name, most in LIMITS.items():
        if conf.get(name, None) is None:
            conf.set(name, str(most))
    return docs
