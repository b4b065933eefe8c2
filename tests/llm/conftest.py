import pytest


@pytest.fixture(scope="session", autouse=True)
def small_batches(spark):
    """Batches of a few rows, so that groups and texts cross their borders."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
