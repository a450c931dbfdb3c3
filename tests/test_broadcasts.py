"""Tables that Spark broadcasts by itself while a step is materialised."""

import pytest

from crawlsift.plans.util import cut_lineage, small_broadcasts

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def limit(spark):
    before = spark.conf.get(LIMIT)
    yield lambda value: spark.conf.set(LIMIT, value)
    spark.conf.set(LIMIT, before)


def test_larger_tables_are_joined_without_a_broadcast(spark, limit, capsys):
    limit("10m")
    # 1.6 MB and 8 MB
    joined = lambda: spark.range(1_000_000).join(spark.range(200_000), "id")
    joined().explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    with small_broadcasts(spark):
        joined().explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert spark.conf.get(LIMIT) == "10m"


def test_steps_are_materialised_with_small_broadcasts(spark, limit):
    limit("10m")
    held = []

    class Step:
        sparkSession = spark

        def checkpoint(self, eager):
            held.append(spark.conf.get(LIMIT))

    cut_lineage(Step())
    assert held == [str(1 << 20)] and spark.conf.get(LIMIT) == "10m"


@pytest.mark.parametrize("value", ["256k", "-1", "1048576b"])
def test_a_lower_limit_stays(spark, limit, value):
    limit(value)
    with small_broadcasts(spark):
        assert spark.conf.get(LIMIT) == value
