import hypothesis
import pytest

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(autouse=True)
def few_partitions_and_small_batches(settings):
    """Keep tiny jobs fast while still spreading rows over multiple partitions and Arrow batches."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
        }
    )
