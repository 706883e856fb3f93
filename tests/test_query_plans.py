"""Test physical plan properties that timings on small tables would not reveal."""

import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from haulstream.feeds import orders, products, trips
from haulstream.operators import nearest, spellings
from haulstream.operators.graph import SaltedEdges
from haulstream.operators.lookup import BROADCAST_SETTING, lookup_join
from haulstream.plans.products.capture import read_daily_snapshots
from haulstream.plans.topics.archive import dead_letters
from haulstream.plans.trips import reports
from haulstream.sources.datasets import open_topic, read_subject, read_table
from haulstream.sources.files import Folder
from haulstream.sources.journal import Journal
from haulstream.sources.polling import incremental_extract
from haulstream.sources.tables import BUCKET_SETTING, AppendTable, KeyedTable
from haulstream.staging import materialize
from haulstream.streaming.dedup import SeenOffsets, deduplicate_stream
from haulstream.streaming.subscription import start_stream
from tests.support.compare import assert_same_rows


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        reports.run_supplier_stats,
        reports.run_route_delay_intensity,
        reports.run_fleet_efficiency,
    ],
)
def test_report_prunes_columns_and_shuffles_once(spark, small_data, plan, job):
    plan_text = plan(job(spark, small_data))
    assert [
        steps(plan_text, name) for name in ("Scan", "Exchange", "TakeOrderedAndProject")
    ] == [1, 1, 1]
    assert re.search(r"ReadSchema: struct<(.*)>", plan_text).group(1).count(":") <= 6


def test_lookup_filters_are_pushed_down(spark, small_data, plan):
    plan_text = plan(reports.run_trips_lookup(spark, small_data))
    assert (
        "EqualTo(status,Delayed), EqualTo(vehicle_no,HIRED0000), EqualTo(gps_valid,true)"
        in plan_text
    )
    assert steps(plan_text, "Exchange") == 0


def test_feed_rules_use_no_python_udfs(spark, small_data, plan):
    repriced_df = products.reprice_products(
        products.prepare_products(read_table(spark, small_data, "products")).accepted
    )
    for df in (
        trips.read_trips(spark, small_data),
        orders.read_orders(spark, small_data),
        repriced_df,
    ):
        assert "Python" not in plan(df)


def test_filter_does_not_decode_messages_twice(spark, small_data, plan):
    messages_df = open_topic(spark, small_data, trips.TOPIC).read()
    subject = read_subject(spark, small_data, trips.TOPIC)
    assert steps(plan(dead_letters(messages_df, subject)), "ArrowEvalPython") == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_skewed_rows_when_lookup_is_too_large_to_broadcast(
    spark, plan, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 5000, 1)) AS key"
    )
    lookup_df = materialize(
        session.range(4000).selectExpr("id % 3999 AS key", "id AS value")
    )
    assert "BroadcastHashJoin" in plan(lookup_join(skewed_df, lookup_df, ["key"], how))

    session.conf.set(BROADCAST_SETTING, "1000")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_large_lookup_join_does_not_broadcast_rows_exploded_from_small_file(
    spark, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    session.conf.set(BROADCAST_SETTING, "20000")
    range_starts_df = materialize(session.range(0, 50_000, 500, numPartitions=1))
    exploded_df = range_starts_df.selectExpr("explode(sequence(id, id + 499)) AS key")
    lookup_df = materialize(
        session.range(0, 100_000, 2).selectExpr("id AS key", "-id AS value")
    )
    joined_df = lookup_join(exploded_df, lookup_df, ["key"])
    assert "Broadcast" not in plan(joined_df)
    assert_same_rows(joined_df, [(key, -key) for key in range(0, 50_000, 2)])


def test_stream_is_partially_deduplicated_before_state_store(spark, tmp_path):
    spark.range(30_000, numPartitions=2).select(
        F.least("id", F.lit(100)).alias("id")
    ).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
    output = AppendTable(spark, f"{tmp_path}/output")
    query = start_stream(
        deduplicate_stream(stream_df), output.append, f"{tmp_path}/checkpoint", "update"
    )
    assert sorted(row.id for row in output.read().collect()) == list(range(101))
    assert (
        query.lastProgress.stateOperators[0].customMetrics.get(
            "numDroppedDuplicateRows", 0
        )
        < 10
    )


def non_adaptive_session(spark, **settings):
    """Create a session with AQE and automatic broadcasts disabled, as they would mask the code's own behavior."""
    session = spark.newSession()
    for key, value in {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        **settings,
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def collect_with_metric(df, node_name, metric):
    """Return the collected rows and the sum of a metric over plan nodes whose names start with `node_name`."""

    def sum_metric(node):
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_name)
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    return df.collect(), sum_metric(df._jdf.queryExecution().executedPlan())


def test_only_redelivered_messages_are_shuffled_after_map_side_deduplication(
    spark, tmp_path
):
    session = non_adaptive_session(spark)
    columns = "'t' AS topic", "0 AS msg_partition", "least(id, 5000) AS msg_offset"
    deduped_df = SeenOffsets(session, tmp_path).admit(
        session.range(30_000, numPartitions=2).selectExpr(*columns), "only"
    )
    rows, rows_shuffled = collect_with_metric(
        deduped_df, "Exchange", "shuffleRecordsWritten"
    )
    assert (len(rows), rows_shuffled) == (5001, 2)


def test_point_lookup_on_large_table_scans_one_bucket(spark, tmp_path):
    session = non_adaptive_session(spark)
    session.conf.set(BUCKET_SETTING, "10000")
    table = KeyedTable(session, tmp_path, ["key"])
    table.upsert(
        session.range(100_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    )
    table.upsert(session.range(7, 9).selectExpr("id AS key", "-id AS value"))
    for key, value in [(7, -7), (99, 99), (None, 0)]:
        result_df = table.read(
            matching=session.range(1).select(F.lit(key).cast("int").alias("key"))
        )
        rows, rows_scanned = collect_with_metric(
            result_df, "Scan parquet", "numOutputRows"
        )
        assert rows == [(key, value)] and rows_scanned < 4000
    assert table.read(matching=session.range(0).toDF("key")).isEmpty()
    assert table.read().count() == 100_000 and not list(tmp_path.glob("_staging*"))


def test_incremental_extract_skips_rows_older_than_watermark(spark, medium_data):
    *_, latest_snapshot_df = read_daily_snapshots(
        non_adaptive_session(spark), medium_data
    )
    _, total_rows = collect_with_metric(
        latest_snapshot_df, "Scan parquet", "numOutputRows"
    )
    changes_df = incremental_extract(
        latest_snapshot_df, "last_updated", datetime(2025, 1, 6, 23)
    )
    rows, rows_scanned = collect_with_metric(
        changes_df, "Scan parquet", "numOutputRows"
    )
    assert 0 < len(rows) <= rows_scanned < total_rows / 3


def test_large_journal_finds_latest_entry_with_few_existence_checks(spark, tmp_path):
    for i in range(5000):
        (tmp_path / f"mark-{i:010d}").mkdir()
    with mock.patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as exists_spy:
        assert len(Journal(Folder(spark, tmp_path), "mark")) == 5000
    assert exists_spy.call_count < 30


def test_salted_edges_distribute_star_graph_across_tasks(spark):
    session = non_adaptive_session(spark, **{"shuffle.partitions": "32"})
    edges_df = session.range(20_000).selectExpr(
        "if(id % 4 = 0, id, 0) AS source", "id AS target"
    )
    traversed_df = SaltedEdges(edges_df).follow(session.range(20_000).toDF("node"))
    assert_same_rows(traversed_df, edges_df)
    partition_sizes = [
        size
        for _, size in traversed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_two_spellings_with_same_code_share_one_block_without_broadcast(spark, plan):
    # The names and their misspellings are synthetic test data.
    canonical_df = spark.range(200).selectExpr(
        "md5(string(id)) AS name", "string(id) AS code"
    )
    mentions_df = canonical_df.union(canonical_df).union(
        canonical_df.selectExpr("substr(name, 4)", "code")
    )
    with mock.patch.object(
        spellings, "materialize", side_effect=materialize
    ) as materialize_spy:
        matched_df = spellings.match_spellings(mentions_df, ["code"])
    assert_same_rows(
        matched_df.where("name <> standard_name"),
        canonical_df.selectExpr("substr(name, 4)", "name", "1"),
    )
    staged_by_columns = {
        tuple(call.args[0].columns): call.args[0]
        for call in materialize_spy.call_args_list
    }
    assert staged_by_columns["block", "leader", "size"].count() == 200
    assert "Broadcast" not in plan(staged_by_columns["source", "target"])


def test_name_and_blocking_key_tables_are_not_broadcast_even_with_small_files(
    spark, plan
):
    # The names and their misspellings are synthetic test data.
    canonical_df = spark.range(50).selectExpr(
        "md5(string(id)) AS name", "string(id) AS code"
    )
    variants_df = canonical_df.selectExpr(
        "explode(array(substr(name, 3), substr(name, 4))) AS variant", "code", "name"
    )
    with mock.patch.object(
        spellings, "materialize", side_effect=materialize
    ) as materialize_spy:
        matched_df = spellings.match_spellings(
            canonical_df.union(canonical_df).union(variants_df.drop("name")), ["code"]
        )
    assert_same_rows(
        matched_df,
        canonical_df.selectExpr("name", "name", "2").union(
            variants_df.selectExpr("variant", "name", "1")
        ),
    )
    for df in [matched_df, *[call.args[0] for call in materialize_spy.call_args_list]]:
        assert "Broadcast" not in plan(df)


@pytest.mark.parametrize("site_count", [30, 100])
def test_nearest_site_joins_each_position_once_regardless_of_site_density(
    spark, site_count
):
    session = non_adaptive_session(spark)
    point_expr = f"named_struct('lat', 12 + id % {site_count} / 4e3, 'lon', 77 + id % 10 / 4e2) AS point"
    sites_df = session.range(site_count).selectExpr("string(id) AS name", point_expr)
    with mock.patch.object(
        nearest, "materialize", side_effect=materialize
    ) as materialize_spy:
        result_df = nearest.nearest_site(
            session.range(600).selectExpr("id", point_expr), sites_df, 5.0
        )
    traversal_dfs = [
        call.args[0]
        for call in materialize_spy.call_args_list
        if "id" in call.args[0].columns
    ]
    assert bool(traversal_dfs) == (site_count == 100)
    _, rows_joined = collect_with_metric(
        traversal_dfs[0] if traversal_dfs else result_df,
        "BroadcastHashJoin",
        "numOutputRows",
    )
    assert rows_joined == 600
    assert_same_rows(result_df, [(i, str(i % site_count), 0.0) for i in range(600)])


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_nearest_site_sort_parallelism_scales_with_input_not_shuffle_partitions(
    spark, plan, broadcast_bytes
):
    session = non_adaptive_session(spark, **{"shuffle.partitions": "1"})
    session.conf.set(BROADCAST_SETTING, broadcast_bytes)
    point_expr = "named_struct('lat', 12 + id % 100 / 4e0, 'lon', 77e0) AS point"
    sites_df = session.range(100).selectExpr("string(id) AS name", point_expr)
    result_df = nearest.nearest_site(
        session.range(250_000).selectExpr("id", point_expr), sites_df, 5.0
    )
    checks_df = result_df.selectExpr(
        "spark_partition_id() AS task",
        "site_name = string(id % 100) AND site_km = 0 AS exact",
    )
    matches_per_task = [
        count
        for _, count in checks_df.groupBy("task").agg(F.count_if("exact")).collect()
    ]
    assert sum(matches_per_task) == 250_000 and max(matches_per_task) < 150_000
    plan_text = plan(result_df)
    assert re.findall(r"Arguments: hashpartitioning\(.*?(\d+)\),", plan_text) == [
        "2"
    ] * steps(plan_text, "Sort")
