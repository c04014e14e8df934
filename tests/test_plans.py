"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from reelstats import (
    Tables,
    customers,
    estimates,
    models,
    quality,
    rankings,
    reports,
    revenue,
    stock,
    streaming,
    warehouse,
)
from reelstats.operators import pruning
from reelstats.operators.graph.adjacency import adjacency
from reelstats.operators.graph.communities import detect_communities
from reelstats.reports.publish import STANDARD_REPORTS
from reelstats.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal, make_df, settings

# In each of these columns, a third of the table's rows are assigned to a single hot key.
SKEWED_COLUMNS = {
    "rental": "customer_id",
    "inventory": "film_id",
    "film_actor": "film_id",
}
UNTRUNCATED_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "1000"}


def get_query_plan(df: DataFrame) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.fixture(scope="module")
def skewed(spark, sample, tmp_path_factory):
    skewed_dir = tmp_path_factory.mktemp("skewed")
    for table in SCHEMAS:
        df = Tables.in_folder(spark, sample).read(table)
        if column := SKEWED_COLUMNS.get(table):
            skewed_key = F.expr(f"if(pmod(hash(*), 3) = 0, 7, {column})")
            df = df.withColumn(column, skewed_key).repartition(8)
        df.write.parquet(str(skewed_dir / f"{table}.parquet"))
    return skewed_dir


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the final physical plan of each DataFrame that a job writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.collect()
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_pushed_filters(table: str, plans: list[str]) -> list[str]:
    """Return the pushed-down filters for each scan of the given input table."""
    return re.findall(
        rf"/{table}\.parquet\].*PushedFilters: \[(.*?)\]", "\n".join(plans)
    )


@pytest.mark.parametrize("report", STANDARD_REPORTS)
def test_reports_use_lazy_equi_joins_and_scan_fact_tables_at_most_once(
    spark, sample, report
):
    plan = get_query_plan(report(spark, sample))
    assert not re.search("Cartesian|NestedLoop|Python|checkpoints", plan)
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("amount" in scan for scan in scans) <= 1
    assert sum("inventory_id" in scan and "film_id" not in scan for scan in scans) <= 1
    assert not any("description" in scan for scan in scans)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("report", STANDARD_REPORTS)
def test_reports_do_not_force_broadcast_joins(spark, sample, report):
    assert "Broadcast" not in get_query_plan(report(spark, sample))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.top_actors_in_category, "EqualTo(name,Children)"),
        (reports.customers_by_city_prefix, "StringStartsWith(city,A)"),
        (stock.overdue_rentals, "IsNull(return_date)"),
        (revenue.repeated_payments, "GreaterThan(amount,0.00)"),
    ],
)
def test_filters_are_pushed_down(spark, sample, job, pushed):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        assert pushed in get_query_plan(job(spark, sample))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("job", "hot_keys"),
    [
        (reports.top_actors_by_rentals, {"film_id"}),
        (reports.top_actors_in_category, {"film_id"}),
        (rankings.rental_hours_by_category_city, {"film_id", "customer_id"}),
        (revenue.revenue_subtotals, {"film_id", "customer_id"}),
        (reports.top_category_by_rental_hours, {"film_id", "customer_id"}),
        (reports.rental_details, {"film_id", "customer_id"}),
        (warehouse.build_rental_facts, {"film_id", "customer_id"}),
        (quality.validate_rentals, {"customer_id"}),
        (estimates.approx_city_hours_percentiles, {"customer_id"}),
        (streaming.stream_rental_hours_from_changes, {"film_id", "customer_id"}),
        (models.late_return_prediction, {"film_id", "customer_id"}),
        (models.film_category_prediction, {"word"}),
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, skewed, written_plans, job, hot_keys):
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, scaled_down_conf):
        result_df = job(spark, skewed)
        result_df.collect()
    plans = "\n".join([*written_plans, get_query_plan(result_df)])
    assert set(re.findall(r"Join\(skew=true\) \[(\w+)#", plans)) >= hot_keys


@pytest.mark.parametrize(
    "job", [warehouse.build_rental_facts, estimates.approx_category_audience]
)
def test_month_refresh_pushes_down_date_range(spark, sample, written_plans, job):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        job(spark, sample, months=["2024-03"])
    bounds = "GreaterThanOrEqual(rental_date,2024-03-01T00:00), LessThan(rental_date,2024-04-01"
    scans = get_pushed_filters("rental", written_plans)
    assert scans and all(bounds in scan for scan in scans)


def test_month_refresh_filters_payments_before_aggregation(
    spark, sample, written_plans
):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        march_df = warehouse.build_rental_facts(spark, sample, months=["2024-03"])
    assert re.search(r"partial_sum\(.*amount.*\n.*Join.*LeftSemi", written_plans[0])
    assert (
        "GreaterThanOrEqual(rental_id"
        in get_pushed_filters("payment", written_plans)[0]
    )
    expected_df = warehouse.build_rental_facts(spark, sample).where(
        "rental_month = '2024-03-01'"
    )
    assert_rows_equal(march_df, map(tuple, expected_df.collect()))


@pytest.mark.parametrize(
    "job",
    [streaming.stream_category_revenue, streaming.stream_rental_hours_from_changes],
)
def test_micro_batch_pushes_down_rental_id_range(spark, sample, written_plans, job):
    with settings(spark, UNTRUNCATED_PLAN_SETTINGS):
        job(spark, sample)
    *initial_scans, batch_scan = get_pushed_filters("rental", written_plans)
    assert len(initial_scans) == (job is streaming.stream_rental_hours_from_changes)
    assert re.search(
        r"GreaterThanOrEqual\(rental_id.*LessThanOrEqual\(rental_id", batch_scan
    )


def test_key_range_predicate_prunes_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_INTERVALS", 2)
    batch_df = make_df(
        spark, "id long", [(-5,), (200_000,), (10**9,), (10**9 + 2,), (None,)]
    )
    in_range_rows = [(-5,), (100_000,), (200_000,), (10**9 + 1,)]
    table_df = make_df(
        spark, "id long", [*in_range_rows, (-6,), (200_001,), (10**9 + 3,), (None,)]
    )
    assert_rows_equal(
        table_df.where(pruning.key_range_predicate(batch_df, "id")), in_range_rows
    )
    assert_rows_equal(
        table_df.where(pruning.key_range_predicate(batch_df.limit(0), "id")), []
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_message_passing_does_not_shuffle_edges(spark):
    with adjacency(
        make_df(spark, "node_a long, node_b long", [(1, 2), (1, 3)])
    ) as graph:
        messages_df = graph.send(graph.sizes.withColumn("value", F.col("node") * 10))
        assert_rows_equal(messages_df, [(1, 20), (1, 30), (2, 10), (3, 10)])
        plan_above_edge_scan, _ = get_query_plan(messages_df).split("InMemoryTableScan")
    assert "Join" in plan_above_edge_scan and "Exchange" not in plan_above_edge_scan


def test_community_detection_does_not_broadcast_node_tables(spark, written_plans):
    members_df = make_df(
        spark, "node long, team long", [(1, 1), (2, 1), (3, 2), (4, 2)]
    )
    communities_df = detect_communities(members_df)
    assert_rows_equal(
        communities_df, [(1, 1, 1.0), (2, 1, 1.0), (3, 3, 1.0), (4, 3, 1.0)]
    )
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_query_plan(communities_df)]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_customer_statements_are_evenly_partitioned_under_skew(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result_df = customers.customer_statements(spark, skewed).select(
            "*", F.spark_partition_id()
        )
        partition_fractions = (
            result_df.toPandas().iloc[:, -1].value_counts(normalize=True)
        )
    assert partition_fractions.max() < 1.5 / 16
