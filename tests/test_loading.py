"""Tests for exactly-once loading and publishing. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import io
import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.awkward import LOG_LINES, SHOP_LINES, generate_edge_case_feeds
from tests.support import (
    assert_rows_equal,
    deliver,
    create_df,
    run_sql,
    split,
    unreadable,
    write_feeds,
)
from tidewatch.cli import JOBS, QUERIES, main
from tidewatch.functions.times import DAY
from tidewatch.plans.feeds import jobs, sql
from tidewatch.plans.shop.jobs import (
    CONSUMER_GROUP,
    TOPIC,
    print_live_hot_items,
    publish_lines,
)
from tidewatch.plans.web.jobs import report_hot_urls
from tidewatch.session import temporary_settings
from tidewatch.sources.feeds import ACCESS_LOG_LINES, BEHAVIOR_LINES, LOGINS
from tidewatch.sources.lines import REQUEST_LINE, SHOP_LINE
from tidewatch.sources.topics import open_topic
from tidewatch.streaming.job import StreamJob, StreamSettings, Until

SHOP_TEXT = [line for line in SHOP_LINES if line is not None]


@pytest.fixture
def places(spark, tmp_path):
    """Return the session, paths and settings for a job that processes the available input and stops."""
    settings = StreamSettings(str(tmp_path / "checkpoint"), until=Until.CAUGHT_UP)
    return spark, str(tmp_path / "source"), str(tmp_path / "output"), settings


@pytest.fixture
def quarantine(spark, tmp_path):
    return lambda: spark.read.parquet(str(tmp_path / "output" / "quarantine"))


@pytest.mark.parametrize(
    ("load", "layout", "lines"),
    [
        (jobs.load_shop_files, SHOP_LINE, SHOP_TEXT),
        (jobs.load_log_files, REQUEST_LINE, LOG_LINES),
    ],
    ids=["shop", "web"],
)
def test_every_line_is_loaded_or_quarantined_once(
    spark, tmp_path, places, quarantine, load, layout, lines
):
    for _ in range(2):
        deliver(tmp_path / "source", None, lines)
        load(*places)
    source_df = create_df(spark, "line string", [(line,) for line in lines * 2])
    assert_rows_equal(load(*places).read(), layout.accepted(source_df))
    assert_rows_equal(quarantine().select("line", "reason"), layout.rejected(source_df))


@pytest.mark.parametrize(
    ("remember_days", "loaded"), [(None, [10, 100, 50, 99]), (2, [10, 100, 99])]
)
def test_max_file_age_is_opt_in_and_files_are_never_reprocessed(
    tmp_path, places, remember_days, loaded
):
    *job_args, settings = places
    for days in ([10, 100], [50, 99]):
        for day in days:
            deliver(tmp_path / "source", None, [f"{day},2,3,pv,4"])
            os.utime(max((tmp_path / "source").iterdir()), (day * DAY, day * DAY))
        events = jobs.load_shop_files(
            *job_args, replace(settings, remember_days=remember_days)
        )
    assert_rows_equal(events.read().select("user_id"), [(day,) for day in loaded])


def test_strict_load_fails_before_writing(tmp_path, places):
    deliver(tmp_path / "source", None, ["1,2,3,pv,4"])
    events = jobs.load_shop_files(*places, strict=True)
    deliver(tmp_path / "source", None, ["5,6,7,pv,8", "5,six,7,pv,8"])
    with pytest.raises(StreamingQueryException, match="bad_number in part-0001"):
        jobs.load_shop_files(*places, strict=True)
    assert_rows_equal(events.read(), [(1, 2, 3, "pv", 4)])


def test_rows_with_null_key_or_event_time_are_quarantined(tmp_path, places, quarantine):
    deliver(
        tmp_path / "source",
        LOGINS,
        [(1, 5, None, None, 9), (2, None, "a", "fail", 9), (3, 5, "a", "fail", None)],
    )
    for _ in range(2):
        assert_rows_equal(jobs.load_logins(*places).read(), [(1, 5, None, None, 9)])
    assert_rows_equal(quarantine().select("seq"), [(2,), (3,)])


def test_missing_and_mistyped_columns_fail_the_load(spark, tmp_path, places):
    create_df(
        spark, "seq bigint, user_id int, ip string, event_type string", []
    ).write.parquet(str(tmp_path / "source"))
    expected_error = (
        "user_id must be bigint but is int; event_time must be bigint but is missing"
    )
    with pytest.raises(StreamingQueryException, match=expected_error):
        jobs.load_logins(*places)


@pytest.mark.parametrize("arrives_later", [False, True], ids=["beside", "later"])
@pytest.mark.parametrize(
    ("schema", "row", "problem"),
    [
        (
            "seq long, user_id long, ip string, event_time long",
            (3, 5, "a", 9),
            "event_type must be string",
        ),
        (
            "seq long, user_id int, ip string, event_type string, event_time long",
            (3, 5, "a", "fail", 9),
            "MERGE",
        ),
    ],
    ids=["missing", "mistyped"],
)
def test_valid_file_does_not_mask_schema_mismatch(
    spark, tmp_path, places, arrives_later, schema, row, problem
):
    (tmp_path / "source").mkdir()
    events = jobs.load_logins(*places)
    if arrives_later:
        deliver(
            tmp_path / "source" / "odd [name] 100%", LOGINS, [(1, 5, "a", "fail", 9)]
        )
        jobs.load_logins(*places)
    deliver(tmp_path / "source", LOGINS, [(2, 5, "a", "fail", 9)])
    create_df(spark, schema, [row]).write.parquet(str(tmp_path / "source" / "bad"))
    with pytest.raises(StreamingQueryException, match=problem):
        jobs.load_logins(*places)
    assert_rows_equal(events.read().select("seq"), [(1,)] if arrives_later else [])


def test_deduplication_reads_only_the_matching_hour_partition(tmp_path, places):
    deliver(
        tmp_path / "source",
        BEHAVIOR_LINES,
        [(hour, f"1,2,3,pv,{3600 * hour}") for hour in range(4)],
    )
    events = jobs.land_shop_messages(*places)
    deliver(
        tmp_path / "source",
        BEHAVIOR_LINES,
        [(8, "1,2,3,pv,7200"), (9, "1,2,3,pv,7201")],
    )
    with unreadable(
        file
        for file in tmp_path.glob("output/events/**/*.parquet")
        if "hour=2" not in str(file)
    ):
        jobs.land_shop_messages(*places)
    assert_rows_equal(events.read().select("seq"), [(0,), (1,), (2,), (3,), (9,)])


@pytest.mark.parametrize(
    ("load", "feed", "expected", "name"),
    [
        (jobs.land_shop_messages, BEHAVIOR_LINES, sql.DISTINCT_SHOP_EVENTS, "shop"),
        (jobs.load_logs_with_ledger, ACCESS_LOG_LINES, sql.LOG_FILE_LEDGER, "web"),
    ],
    ids=["resent-messages", "ledger"],
)
def test_incremental_load_matches_full_load(
    tmp_path, places, quarantine, load, feed, expected, name
):
    rows = generate_edge_case_feeds()[feed.name]
    for batch in split(rows, 4):
        deliver(tmp_path / "source", feed, batch)
        table = load(*places)
    full_data_dir = write_feeds(tmp_path / "whole", **{feed.name: rows})
    assert_rows_equal(table.read(), run_sql(full_data_dir, expected))
    rejected_rows = run_sql(
        full_data_dir,
        f"SELECT reason, line FROM ({sql.REJECTED_LINES}) WHERE feed = '{name}'",
    )
    assert_rows_equal(quarantine().select("reason", "line"), rejected_rows)


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, places, quarantine, tiny_pieces
):
    lines = [
        f"ip - - 1/1/1970:0:0:{line_no % 60} +0000 GET /{line_no}"
        for line_no in range(1, 301)
    ]
    lines[41] = lines[249] = "cut short"
    deliver(tmp_path / "source", None, lines)
    deliver(tmp_path / "source", None, lines[:2])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ledger = jobs.load_logs_with_ledger(*places, text=True)
    assert_rows_equal(
        ledger.read().drop("file_name"), [(300, 298, 42, 0, 59), (2, 2, None, 1, 2)]
    )
    assert_rows_equal(quarantine().select("line_no"), [(42,), (250,)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/output/requests").where(
            "url <> concat('/', line_no)"
        ),
        [],
    )


def test_published_messages_match_source_lines(spark, tmp_path, places):
    lines = SHOP_TEXT * 2 + ["  spaced  ", "ünïcödé 😀"]
    deliver(tmp_path / "source", None, lines)
    for _ in range(2):
        publish_lines(*places)
    messages = open_topic(str(tmp_path / "output"), TOPIC).messages(spark).read()
    assert_rows_equal(messages, [("hotitems", None, line.encode()) for line in lines])


def test_consumer_starts_at_latest_offset_and_resumes_from_checkpoint(
    spark, tmp_path, places
):
    topic = open_topic(str(tmp_path / "source"), TOPIC)
    console = io.StringIO()
    topic.publish(
        create_df(spark, "line string", [("1,111,1,pv,0",)]), "before-joining"
    )
    print_live_hot_items(*places, console=console)
    topic.publish(create_df(spark, "line string", [("1,222,1,pv,0",)]), "while-stopped")
    reports = print_live_hot_items(
        *places[:3], replace(places[3], until=Until.END_OF_INPUT), console=console
    )
    printed = console.getvalue()
    assert printed == "".join(
        row.report for row in reports.read().orderBy("window_end").collect()
    )
    assert (printed.count("商品ID=222"), printed.count("商品ID=111")) == (12, 0)


def test_reports_and_quarantine_share_a_single_source_read(
    tmp_path, places, quarantine, capsys, monkeypatch
):
    original_stop, rows_read = StreamingQuery.stop, []

    def count_and_stop(query):
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", count_and_stop)
    deliver(
        tmp_path / "source",
        None,
        ["ip - - 1/1/1970:0:0:1 +0000 GET /a", "cut", "ip - - 1/1/1970:0:0:5 + GET /b"],
    )
    (report,) = report_hot_urls(*places, echo=True).read().collect()
    assert (
        capsys.readouterr().out == report.report and "URL=/a 流量=1\n" in report.report
    )
    assert_rows_equal(quarantine().select("line"), [("cut",)])
    assert rows_read == [3]


def test_kafka_options_include_group_id_rate_limit_and_client_settings(spark, places):
    topic = open_topic("kafka://one:9092,two:9092", TOPIC)
    settings = places[3]
    server_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    consumer_options = server_options | {
        "subscribe": "hotitems",
        "kafka.group.id": "consumer-group",
        "startingOffsets": "latest",
    }
    assert (
        topic.consumer_options(StreamJob(spark, settings), CONSUMER_GROUP)
        == consumer_options
    )
    with temporary_settings(spark, {"spark.tidewatch.kafka.security.protocol": "SSL"}):
        rate_limited_job = StreamJob(spark, replace(settings, bytes_per_batch=6400))
        ssl_options = {"kafka.security.protocol": "SSL"}
        assert topic.consumer_options(
            rate_limited_job, CONSUMER_GROUP
        ) == consumer_options | ssl_options | {"maxOffsetsPerTrigger": "100"}
        assert topic.client_options(spark) == server_options | ssl_options


def test_cli_runs_a_job_and_prints_results(spark, tmp_path, capsys):
    deliver(
        tmp_path / "source",
        LOGINS,
        [(1, 1, "first-host", "fail", 0), (2, 1, "second-host", "fail", 1)],
    )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("source", "output", "checkpoint")
    ]
    main(
        [
            "job",
            "alert_on_fail_pairs",
            *path_args,
            "--until=end-of-input",
            "--show-rows=5",
        ]
    )
    assert "second-host" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "output")).count() == 1


def test_cli_runs_a_query(spark, tmp_path, awkward_data):
    main(
        [
            "query",
            "user_retention",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        QUERIES["user_retention"](spark, awkward_data),
    )


@pytest.mark.parametrize(
    ("command", "names"), [("job", JOBS), ("query", QUERIES)], ids=["job", "query"]
)
def test_cli_help_lists_all_jobs_and_queries(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
