import pytest

from ticketmill.session import settings_applied


@pytest.fixture(autouse=True)
def few_tasks(spark):
    """Use three shuffle partitions without AQE coalescing, so even small inputs exercise cross-partition logic."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_applied(spark, conf):
        yield
