"""Planning and sending the daily API requests.

Requests are planned as a DataFrame, one per active city, and sent by
Spark tasks in parallel (Arrow batches through ``mapInPandas``).  The
replies are written once; later steps read the saved table, so a retried
or recomputed stage never repeats a request.  The access key lives in the
transport object and never in a column.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import encode_path_segment

# Request options: metric units, one record per day, JSON replies.
REQUEST_QUERY = "unitGroup=metric&include=days&contentType=json"
LOOKBACK_DAYS = 4
# No fetch sends so many requests in a millisecond, so the ids of two fetches never meet.
IDS_PER_MILLISECOND = 1 << 21
FETCH_SCHEMA = ("city STRING, window_start DATE, window_end DATE, status INT, body STRING, "
                "fetched_at TIMESTAMP_NTZ")


def request_plan(places: DataFrame, as_of: _dt.date, lookback_days: int = LOOKBACK_DAYS,
                 query: str = REQUEST_QUERY) -> DataFrame:
    """One request per distinct active city for the window as_of - lookback .. as_of."""
    cities = places.filter(F.col("active") & F.col("city").isNotNull()).select("city").distinct()
    start = F.date_sub(F.lit(as_of), lookback_days)
    end = F.lit(as_of)
    path = F.concat(F.lit("/timeline/"), encode_path_segment("city"), F.lit("/"),
                    F.date_format(start, "yyyy-MM-dd"), F.lit("/"), F.date_format(end, "yyyy-MM-dd"))
    return cities.select("city", start.alias("window_start"), end.alias("window_end"),
                         path.alias("request_path"), F.lit(query).alias("query"))


class HttpTransport:
    """Sends one GET request; returns (status, body).

    Throttling (429), server errors (5xx) and connection failures are
    retried ``retries`` times with exponential backoff; the last answer is
    returned either way, a connection failure as status 0.  The access key
    is added to the URL here and never stored.
    """

    RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})

    def __init__(self, base_url: str, api_key: str | None = None, timeout: float = 30.0,
                 retries: int = 2, backoff: float = 1.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def _once(self, url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            try:
                return err.code, err.read().decode("utf-8", "replace")
            except (http.client.HTTPException, OSError):
                return err.code, ""
        except (http.client.HTTPException, OSError, ValueError) as err:  # cut off, refused, or no HTTP at all
            return 0, f"request failed: {err}"

    def __call__(self, path: str, query: str) -> tuple[int, str]:
        url = f"{self.base_url}{path}?{query}"
        if self.api_key:
            url += f"&key={self.api_key}"
        status, body = self._once(url)
        for attempt in range(self.retries):
            if status != 0 and status not in self.RETRY_STATUSES:
                break
            time.sleep(self.backoff * (2 ** attempt))
            status, body = self._once(url)
        return status, body


def _sender(transport):
    def send(batches):
        for pdf in batches:
            results = [transport(p, q) for p, q in zip(pdf["request_path"], pdf["query"])]
            yield pd.DataFrame({
                "city": pdf["city"], "window_start": pdf["window_start"], "window_end": pdf["window_end"],
                "status": [r[0] for r in results], "body": [r[1] for r in results],
                "fetched_at": [_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)] * len(pdf),
            })
    return send


def fetch_responses(plan: DataFrame, transport, target: str, parallelism: int | None = None) -> DataFrame:
    """Send every planned request in parallel, save (city, window, status, body) once, read it back.

    ``parallelism`` bounds the concurrent requests (one task per slice).  Each reply's
    ``response_id`` goes on from the time at which the fetch began, so replies of later
    fetches have higher ids, and several saved fetches can be staged together.
    """
    n = parallelism or plan.sparkSession.sparkContext.defaultParallelism
    first_id = time.time_ns() // 1_000_000 * IDS_PER_MILLISECOND
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # of the row in its partition
    replies = (plan.repartition(n).mapInPandas(_sender(transport), FETCH_SCHEMA)
               .withColumn("response_id", F.lit(first_id) + place * n + F.spark_partition_id()))
    replies.write.mode("overwrite").parquet(target)
    return plan.sparkSession.read.parquet(target)
