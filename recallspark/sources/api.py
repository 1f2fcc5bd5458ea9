"""Pull all records of a paged enforcement API, restartable at any point.

The API answers a request for a range of initiation dates with at most ``limit``
records from the offset ``skip`` on, and the range's total; offsets end at a
cap. A pull first asks for totals only and halves every range that offsets can't
reach the end of. Ranges and totals are written as the pull's plan, so all its
pages are known before the first is fetched, and can be fetched in any order.

Responses land as they came, unreadable ones too. What the plan has and the
landed pages don't is fetched next, whether the reason is a cut-off response or
a stopped run. The manifest is written last: a pull with one is complete.

A fetcher is a function that turns a table of requests into their responses.
``http_fetcher`` sends them from the executors; other sources of answers, such
as an archive, can take its place.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallspark.sources.committed import read_committed, write_committed
from recallspark.sources.pages import result_count

#: A request: an inclusive range of dates (yyyyMMdd, or NULL for all records), an offset and a page size.
REQUEST = "start string, end string, skip bigint, limit int"
RESPONSE = f"{REQUEST}, http_status int, body string, fetched_at timestamp"
PLAN = "start string, end string, total bigint, source_url string, pulled_at string, first_year int, last_year int"
Fetcher = Callable[[DataFrame], DataFrame]

PAGE_SIZE = 1000
OFFSET_CAP = 25_000
#: Times a page is asked for before an unreadable answer fails the pull.
ATTEMPTS = 3
#: Pages fetched between two writes; a stop loses no more than these.
WAVE = 200


def http_fetcher(url: str, timeout: float = 30.0, pause: float = 0.3, clients: int = 4) -> Fetcher:
    """Ask the API at ``url``, with so many clients at once and a pause after each request."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for start, end, skip, limit in zip(batch["start"], batch["end"], batch["skip"], batch["limit"], strict=True):
                search = {} if start is None else {"search": f"recall_initiation_date:[{start} TO {end}]"}
                query = urllib.parse.urlencode(search | {"limit": limit, "skip": skip})
                try:
                    with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as answer:
                        answers.append((answer.status, answer.read().decode("utf-8", errors="replace")))
                except urllib.error.HTTPError as error:
                    answers.append((error.code, error.read().decode("utf-8", errors="replace")))
                time.sleep(pause)
            yield batch.assign(http_status=[s for s, _ in answers], body=[b for _, b in answers], fetched_at=pd.Timestamp.now("UTC"))

    return lambda requests: requests.repartition(clients).mapInPandas(ask, RESPONSE)


def halves(start: str, end: str) -> list[tuple[str, str]]:
    """Two ranges that cover a range of dates without a gap."""
    first, last = (dt.datetime.strptime(d, "%Y%m%d").date() for d in (start, end))
    middle = first + (last - first) // 2
    text = lambda d: d.isoformat().replace("-", "")
    return [(start, text(middle)), (text(middle + dt.timedelta(1)), end)]


def is_landed() -> Column:
    """Whether a response settles its request: records, or word that there are none."""
    return (F.col("http_status") == 404) | (F.col("http_status") == 200) & result_count().isNotNull()


def refuse_errors(responses: DataFrame) -> None:
    """Fail on HTTP errors other than 404."""
    error = responses.filter(~F.col("http_status").isin(200, 404)).select("http_status", "start", "end", "skip").first()
    if error:
        raise RuntimeError("HTTP {} for initiation dates {} to {} at offset {}".format(*error))


def totals(spark: SparkSession, fetch: Fetcher, ranges: Sequence[tuple[str | None, str | None]]) -> list[int]:
    """How many records each range holds, by asking for one record of it."""
    found: dict[tuple[str | None, str | None], int] = {}
    for _ in range(ATTEMPTS):
        requests = spark.createDataFrame([(*r, 0, 1) for r in ranges if r not in found], REQUEST)
        total = F.when(F.col("http_status") == 404, F.lit(0)).otherwise(F.get_json_object("body", "$.meta.results.total").cast("long"))
        answers = spark.createDataFrame(fetch(requests).select("start", "end", "skip", "http_status", F.when(is_landed(), total).alias("total")).toArrow())
        refuse_errors(answers)
        found |= {(r["start"], r["end"]): r["total"] for r in answers.filter("total is not null").collect()}
        if len(found) == len(set(ranges)):
            return [found[r] for r in ranges]
    raise RuntimeError(f"no readable total for initiation dates {next(r for r in ranges if r not in found)}")


def plan_ranges(spark: SparkSession, fetch: Fetcher, first_year: int, last_year: int, reach: int) -> list[tuple[str, str, int]]:
    """Ranges of at most ``reach`` records that cover each year, and all dates before and after, with their totals."""
    years = [(f"{y}0101", f"{y}1231") for y in range(first_year, last_year + 1)]
    ranges, planned = [("00010101", f"{first_year - 1}1231"), *years, (f"{last_year + 1}0101", "99991231")], []
    while ranges:
        counted = list(zip(ranges, totals(spark, fetch, ranges), strict=True))
        planned += [(*r, total) for r, total in counted if total <= reach]
        beyond = [r for r, total in counted if total > reach]
        for start, end in beyond:
            if start == end:
                raise ValueError(f"{start} has more records than offsets can reach")
        ranges = [half for r in beyond for half in halves(*r)]
    return sorted(planned)


def pull_pages(spark: SparkSession, out_dir: str, fetch: Fetcher, source_url: str, first_year: int, last_year: int, pulled_at: str | None = None,
               page_size: int = PAGE_SIZE, offset_cap: int = OFFSET_CAP, wave: int = WAVE) -> DataFrame:
    """Land every page of the API under ``out_dir``, and a manifest.

    Running it again with the same folder goes on where the last run stopped and
    fetches no landed page again. Returns the landed pages: page_name, start,
    end, skip, fetched_at and body. Records without a whole initiation date are
    in no range; only the manifest's total, that of a request without a range,
    counts them. An HTTP error other than 404, a page that stays unreadable, and
    a single day beyond the reach of offsets end the run with an error.
    """
    plan = read_committed(spark, out_dir, "plan")
    if plan is None:
        everything = [(None, None, totals(spark, fetch, [(None, None)])[0])]
        ranges = plan_ranges(spark, fetch, first_year, last_year, offset_cap + page_size)
        about = (source_url, pulled_at or dt.datetime.now(dt.timezone.utc).isoformat(), first_year, last_year)
        plan = write_committed(spark.createDataFrame([(*r, *about) for r in everything + ranges], PLAN).coalesce(1), out_dir, "plan")
    skips = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(page_size).cast("long")))
    wanted = plan.filter("start is not null and total > 0").select("start", "end", skips.alias("skip"), F.lit(page_size).alias("limit"))
    name = F.format_string("%s-%s_page_%06d.json", "start", "end", "skip")
    # The requests of all missing pages, a short row for each page; after a wave only its own responses are read.
    missing = missing_pages(wanted, landed_pages(spark, out_dir)).orderBy("start", "skip").collect()
    tried: Counter[tuple] = Counter()
    while missing:
        requests, missing = missing[:wave], missing[wave:]
        tried.update(requests)
        for request in requests:
            if tried[request] > ATTEMPTS:
                raise RuntimeError("unreadable page for initiation dates {} to {} at offset {}".format(*request))
        folder = f"{out_dir}/pages/{uuid.uuid4().hex}"
        fetch(spark.createDataFrame(requests, REQUEST)).withColumn("page_name", name).write.parquet(folder)
        responses = spark.read.parquet(folder)
        refuse_errors(responses)
        landed = {tuple(r) for r in responses.filter(is_landed()).select("start", "end", "skip").collect()}
        missing = [r for r in requests if r[:3] not in landed] + missing
    pages = landed_pages(spark, out_dir)
    if read_committed(spark, out_dir, "manifest") is None:
        listed = write_committed(pages.select("page_name", result_count().cast("long").alias("records"), "fetched_at"), out_dir, "manifest_pages")
        manifest = plan.filter("start is null").select("source_url", "pulled_at", F.col("total").alias("total_reported_by_api"), F.array("first_year", "last_year").alias("years_covered"))
        write_committed(manifest.withColumn("pages", F.lit(listed.count())), out_dir, "manifest")
    return pages


def missing_pages(wanted: DataFrame, landed: DataFrame) -> DataFrame:
    return wanted.join(landed.select("start", "end", "skip"), ["start", "end", "skip"], "left_anti").select("start", "end", "skip", "limit")


def landed_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed responses that settle their request."""
    columns = ["page_name", "start", "end", "skip", "fetched_at", "body"]
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(f"{out_dir}/pages").filter(is_landed()).select(columns)
    except AnalysisException:
        return spark.createDataFrame([], f"page_name string, {RESPONSE}").select(columns)
