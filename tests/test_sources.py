"""Sinks and sources: CSV export, saved fetches, previews, JDBC options."""

import json

import pytest
from pyspark.sql import functions as F

from starloom.session import scratch_path
from starloom.sources.csv_export import export_csv, read_csv_text
from starloom.sources.fetch import fetch_responses
from starloom.sources.jdbc import read_options, write_options
from starloom.sources.previews import preview_tables


def test_csv_quoting_and_single_header(spark):
    df = spark.createDataFrame([(1, 'a, "b"', 27.0, "≥30°C"), (2, None, float("nan"), "  spaced "),
                                (3, "", 19.8, "multi\nline")], "id BIGINT, name STRING, temp DOUBLE, label STRING")
    path = scratch_path(spark, "csv-test")
    export_csv(df.repartition(3), path)
    lines = "".join(r["value"] + "\n" for r in spark.read.text(path, wholetext=True).collect())
    assert lines.count("id,name,temp,label\n") == 1
    assert '1,"a, ""b""",27.0,≥30°C\n' in lines
    assert "2,,,  spaced \n" in lines
    assert '3,,19.8,"multi\nline"\n' in lines
    back = {r["id"]: r for r in read_csv_text(spark, path, ["id", "name", "temp", "label"]).collect()}
    assert back["1"]["name"] == 'a, "b"' and back["2"]["name"] == "" and back["2"]["label"] == "  spaced "
    assert back["3"]["label"] == "multi\nline" and len(back) == 3


class CountingTransport:
    """Answers with a made-up body that records the request it answered."""

    def __call__(self, path, query):
        return 200, json.dumps({"path": path, "query": query})


def test_fetch_saved_once(spark):
    plan = spark.createDataFrame([("Recife", "/timeline/Recife/a/b", "q"), ("São Luís", "/timeline/S%C3%A3o/a/b", "q")],
                                 "city STRING, request_path STRING, query STRING")
    plan = plan.selectExpr("city", "date'2024-01-04' AS window_start", "date'2024-01-08' AS window_end",
                           "request_path", "query")
    target = scratch_path(spark, "fetch-test")
    saved = fetch_responses(plan, CountingTransport(), target, parallelism=2)
    first = sorted((r["city"], r["status"], r["body"], r["fetched_at"]) for r in saved.collect())
    again = sorted((r["city"], r["status"], r["body"], r["fetched_at"]) for r in spark.read.parquet(target).collect())
    assert first == again and len(first) == 2
    assert all("key=" not in r[2] for r in first)


def test_reply_ids_never_start_again(spark):
    plan = spark.range(50).selectExpr("string(id) AS city", "date'2024-01-04' AS window_start", "date'2024-01-08' AS window_end",
                                      "'/timeline' AS request_path", "'q' AS query")
    first, second = (sorted(r[0] for r in fetch_responses(plan, CountingTransport(), scratch_path(spark, f"fetch-ids-{k}"), parallelism=3)
                            .select("response_id").collect()) for k in range(2))
    assert len(set(first)) == len(set(second)) == 50 and 0 < first[-1] < second[0]


def test_previews_isolate_failures(spark):
    ok = spark.range(1200).toDF("n")

    def broken():
        return spark.read.parquet(scratch_path(spark, "missing-table"))

    got = preview_tables(spark, {"numbers": lambda: ok, "broken": broken}, n=500)
    counts = {r["table_name"]: r["count"] for r in got.groupBy("table_name").count().collect()}
    assert counts == {"numbers": 500, "broken": 1}
    assert got.filter("table_name = 'broken'").first()["error"]


def test_jdbc_options():
    r = read_options("jdbc:postgresql://db/warehouse", "fact.temperature", "temperature_id", 1, 1000, 8)
    assert r["partitionColumn"] == "temperature_id" and r["numPartitions"] == "8" and r["upperBound"] == "1000"
    with pytest.raises(ValueError):
        read_options("jdbc:x", "t", "id")
    w = write_options("jdbc:postgresql://db/warehouse", "dim.city")
    assert w["truncate"] == "true" and w["dbtable"] == "dim.city"


class _Reply:
    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_transport_retries_throttling(monkeypatch):
    import io
    import urllib.error

    from starloom.sources import fetch

    # made-up server answers: throttled twice, then a reply
    answers = [urllib.error.HTTPError("u", 429, "busy", {}, io.BytesIO(b"quota")),
               urllib.error.HTTPError("u", 503, "down", {}, io.BytesIO(b"later")),
               _Reply(200, '{"days": []}')]
    seen = []

    def fake_urlopen(url, timeout):
        seen.append(url)
        answer = answers.pop(0)
        if isinstance(answer, Exception):
            raise answer
        return answer

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    t = fetch.HttpTransport("https://api.example", api_key="k", retries=2, backoff=0.0)
    assert t("/timeline/x/a/b", "q=1") == (200, '{"days": []}')
    assert len(seen) == 3 and seen[0] == "https://api.example/timeline/x/a/b?q=1&key=k"


def test_http_transport_gives_up_on_client_errors(monkeypatch):
    import io
    import urllib.error

    from starloom.sources import fetch

    calls = []

    def fake_urlopen(url, timeout):
        calls.append(url)
        raise urllib.error.HTTPError(url, 404, "missing", {}, io.BytesIO(b"no such city"))

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    assert fetch.HttpTransport("https://api.example", retries=3, backoff=0.0)("/p", "q") == (404, "no such city")
    assert len(calls) == 1


# Made-up bodies: one JSON object, or text that only looks like one.
BODIES = {'{"days":[]}': True, ' {"days":[{"datetime":"2024-01-01"}]}\n': True, '{"days":[]}],{}': False, '{"days":[]},{}': False,
          '{"days":[]}{}': False, '{"days":[]},"x":{}': False, '[{"days":[]}]': False, '{"days":[]': False}


def test_bodies_must_be_one_object(spark):
    from starloom.plans.archive import read_lines
    from starloom.sources.replies import split_responses
    from starloom.sources.tables import RESPONSES_SCHEMA
    from starloom.streaming import jobs

    replies = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "response_id long, body string").selectExpr(
        "response_id", "'Recife' AS city", "date'2024-01-01' AS window_start", "date'2024-01-05' AS window_end", "200 AS status", "body",
        "timestamp_ntz'2024-01-05 00:00:00' AS fetched_at")
    right = {i for i, whole in enumerate(BODIES.values()) if whole}
    accepted, rejects = split_responses(replies)
    assert {r[0] for r in accepted.select("response_id").collect()} == right
    assert {r["reason"] for r in rejects.collect()} == {"invalid_json"}

    folder, state = scratch_path(spark, "bodies"), scratch_path(spark, "bodies-state")
    replies.write.parquet(f"{folder}/weather_responses-1.parquet")
    jobs.start_response_ingest(jobs.stream_table(spark, folder, "weather_responses", RESPONSES_SCHEMA), state).awaitTermination()
    rejected = jobs.read_batches(spark, f"{state}/rejects", jobs.REJECTED_SCHEMA).select("response_id").collect()
    assert {r[0] for r in rejected} == set(range(len(BODIES))) - right

    lines = replies.select(F.col("response_id").alias("line_no"), F.col("body").alias("line"))
    invalid = read_lines(lines, "2026-01-01 00:00:00").filter("reason = 'invalid_json'").collect()
    assert {r["line_no"] for r in invalid} == set(range(len(BODIES))) - right
