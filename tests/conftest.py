from __future__ import annotations

import pytest

from edgeloom import Graph, build_session
from tests.support import STRESS_SETTINGS, table, tiny_blocks


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with partition coalescing disabled, because a single partition would hide ordering bugs."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_session(spark):
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def strained(strained_session):
    """Yield a session that forces large-table code paths on small data: no broadcasts, salted joins, many blocks."""
    with tiny_blocks():
        yield strained_session


@pytest.fixture
def demo(spark) -> Graph:
    """Return the bundle format's published example graph, whose arrays every converter must reproduce."""
    users = [
        (100, "Adam", 30),
        (250, "Karissa", 40),
        (75, "Noura", 25),
        (300, "Zhang", 50),
    ]
    cities = [
        (500, "Guelph", 75000),
        (600, "Kitchener", 200000),
        (700, "Waterloo", 150000),
    ]
    follows = [(100, 250, 2020), (300, 75, 2022), (250, 300, 2021), (100, 300, 2020)]
    lives_in = [(100, 700), (250, 700), (300, 600), (75, 500)]
    return Graph(
        {
            "user": table(spark, users, "id int, name string, age bigint"),
            "city": table(spark, cities, "id int, name string, population bigint"),
        },
        {
            "follows": table(spark, follows, "source int, target int, since int"),
            "livesin": table(spark, lives_in, "source int, target int"),
        },
        {"Follows": ("User", "User"), "LivesIn": ("User", "City")},
        directed=True,
    )
