"""Test feed response ingestion and source merging. The malformed response bodies are synthetic."""

import json

import pytest

from tests.support import (
    HOUR,
    at,
    make_df,
    read_report_text,
    collect_tuples,
    write_table,
)
from tocsin.operators.validation import ValidationError
from tocsin.plans import ingest
from tocsin.plans.prepare import prepare_series
from tocsin.settings import Settings
from tocsin.sinks.commits import OutputFolder
from tocsin.sinks.tables import read_published
from tocsin.sources import feed
from tocsin.sources.loaders import load_source
from tocsin.sources.tables import table_path

TEN_AM = at("2024-01-05 10:00")


def make_record(region="a", **overrides):
    defaults = {"alert_type": "air_raid", "started_at": "2024-01-05T10:00:00Z"}
    return {"id": 7, "location_oblast": region, **defaults, **overrides}


def make_payload(
    payload_id, body, status=200, endpoint="history", region_uid=1, fetched_at=TEN_AM
):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (payload_id, fetched_at, endpoint, region_uid, status, text)


def test_payload_validation_results(spark):
    title_only_record = make_record("", location_title="b")
    cases = [
        (
            [
                make_record(),
                title_only_record,
                make_record(alert_type="other"),
                5,
                [make_record()],
                {},
            ],
            "ok",
            4,
            2,
        ),
        ({"alerts": None, "data": {"x": 1}, "items": [make_record()]}, "ok", 1, 1),
        ({"data": [make_record()], "alerts": []}, "no_records", 0, 0),
        ([make_record(None), make_record(started_at="")], "no_records", 2, 0),
        (
            [make_record(), make_record(started_at="2024-01-05 10:00:00")],
            "bad_timestamp",
            2,
            2,
        ),
        ([make_record(), make_record(started_at="soon", alert_type=None)], "ok", 2, 1),
        ({"Alerts": [make_record()]}, "unsupported", None, None),
        ("null", "unsupported", None, None),
        ("[] trailing", "invalid_json", None, None),
        ('[{"id": 1', "invalid_json", None, None),
        (None, "invalid_json", None, None),
    ]
    rows = [make_payload(i, body) for i, (body, *_) in enumerate(cases)]
    rows += [
        make_payload(98, [make_record()], status=503),
        make_payload(99, None, status=None),
    ]
    validation_df = feed.validate_payloads(make_df(spark, "feed_payloads", rows))
    assert collect_tuples(
        validation_df, "payload_id", "verdict", "records", "kept_records"
    ) == [
        *((i, *expected) for i, (_, *expected) in enumerate(cases)),
        (98, "fetch_failed", None, None),
        (99, "fetch_failed", None, None),
    ]


def test_records_preserve_position_and_raw_text(spark, tmp_path):
    body = {"data": [None, make_record(" Київ", location_title="", extra=[1])]}
    payloads_df = make_df(
        spark,
        "feed_payloads",
        [make_payload(1, body), make_payload(1, body), make_payload(2, "<html>")],
    )
    assert collect_tuples(ingest.ingest_feed_records(payloads_df, str(tmp_path))) == [
        (1, 1, "data", 7, "", None, " Київ", "2024-01-05T10:00:00Z", None, "air_raid")
    ]
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert collect_tuples(quarantine_df, "payload_id", "reason", "body") == [
        (2, "invalid_json", "<html>")
    ]


def test_history_ingest_records_earliest_fetch_and_tolerates_failures(spark, tmp_path):
    duplicate_with_offset = make_record(started_at="2024-01-05T12:00:00+02:00")
    rows = [
        make_payload(-(2**63), [make_record()], fetched_at=TEN_AM + HOUR),
        *[make_payload(2**63 - 2, [make_record(), duplicate_with_offset])] * 2,
        make_payload(2**63 - 1, [make_record()]),
        make_payload(4, None, status=500, region_uid=2),
    ]
    write_table(tmp_path, "feed_payloads", rows)
    source_path = table_path(tmp_path, "feed_payloads")
    events_df = ingest.ingest_history_feed(spark, source_path, f"{tmp_path}/out")
    assert collect_tuples(events_df) == [(TEN_AM, "a", 2**63 - 2, 4)]
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/out/quarantine"), "region_uid"
    ) == [(2,)]


def test_history_ingest_fails_only_if_no_saved_file_loads(spark, tmp_path):
    responses_dir = tmp_path / "saved"
    responses_dir.mkdir()
    (responses_dir / "16.json").write_text('{"message": "try later"}')
    with pytest.raises(ValidationError, match="No history response loads"):
        ingest.ingest_history_feed(spark, str(responses_dir), f"{tmp_path}/out")
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/out/quarantine"), "region_uid"
    ) == [(16,)]
    (responses_dir / "17.json").write_text(json.dumps([make_record()], indent=2))
    assert (
        ingest.ingest_history_feed(spark, str(responses_dir), f"{tmp_path}/out").count()
        == 1
    )


def test_strict_prepare_series_tolerates_overlapping_and_failed_polls(spark, tmp_path):
    dst_overlap_times = [at("2024-10-27 00:30:00.000001"), at("2024-10-27 01:30")]
    events = [(time, ' "Київ", north ') for time in dst_overlap_times]
    body = [make_record(region, started_at=time.isoformat()) for time, region in events]
    polls = [
        make_payload(1, body),
        make_payload(2, body),
        make_payload(3, None, 500, region_uid=2),
    ]
    write_table(
        tmp_path,
        "feed_payloads",
        [*polls, make_payload(4, [make_record()], region_uid=9)],
    )
    settings = Settings(strict=True, history_regions=[1, 2], target="sirens", lags=[1])
    source_path = table_path(tmp_path, "feed_payloads")
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        prepare_series(spark, "history_feed", source_path, output_dir, settings)

    assert collect_tuples(
        read_published(spark, f"{output_dir}/quarantine"), "region_uid"
    ) == [(2,)]
    assert collect_tuples(
        read_published(spark, f"{output_dir}/regional_counts"), "sirens"
    ) == [(1,), (1,)]
    assert read_report_text(spark, f"{output_dir}/features").splitlines() == [
        "timestamp,sirens,hour,day_of_week,is_weekend,sirens_lag_1",
        "2024-10-27 03:00:00+02:00,1,3,6,1,1",
    ]
    cache_dir = OutputFolder(spark, f"{output_dir}/raw_cache").current()
    reloaded = load_source(spark, "local_csv", cache_dir, Settings(time_format="auto"))
    assert collect_tuples(reloaded.rows) == events


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    snapshot = make_payload(1, [make_record("a"), make_record("b")], endpoint="active")
    archived_events = [
        (TEN_AM, region, "local_csv", TEN_AM) for region in ("b", "c", "")
    ]
    write_table(tmp_path, "feed_payloads", [snapshot])
    write_table(tmp_path, "alert_events", archived_events)
    archive = {"archive": table_path(tmp_path, "alert_events")}
    active = {"active_feed": table_path(tmp_path, "feed_payloads")}
    for name, batches in {
        "apart": [active, archive, active],
        "at_once": [archive | active],
    }.items():
        for sources in batches:
            merged_df = ingest.merge_sources(spark, sources, f"{tmp_path}/{name}")
        assert collect_tuples(
            merged_df, "region", "in_archive", "in_csv", "in_feed"
        ) == [
            ("a", False, False, True),
            ("b", True, False, True),
            ("c", True, False, False),
        ]
