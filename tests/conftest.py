import pytest
from hypothesis import HealthCheck, Phase, settings

from reelstats import build_session
from reelstats.operators import joins, pairs
from tests import inputs, support

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "UTC",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with support.settings(spark, support.CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def small_limits(monkeypatch):
    """Lower the thresholds so that groups of a few dozen rows exercise the skew-handling paths."""
    monkeypatch.setattr(joins, "TILE_SIZE", 6)
    monkeypatch.setattr(pairs, "MIN_HUB_SIZE", 10)
    monkeypatch.setattr(pairs, "MAX_HUBS", 5)


@pytest.fixture(scope="session")
def sample():
    return support.get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("shop"), **inputs.SHOP_TABLES)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("messy"), **inputs.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"))
