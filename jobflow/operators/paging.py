"""Keyset pagination over the jobs of a package.

A listing is ordered by creation time in whole milliseconds, the precision of a cursor, and then by job
id. Following the cursors therefore visits every job exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from jobflow.functions.columns import evaluate_once, first_match, named_struct
from jobflow.functions.cursors import decode_cursor, encode_cursor
from jobflow.functions.documents import json_object, public_job_json, append_json_field
from jobflow.functions.identifiers import MIN_BIGINT
from jobflow.operators import ordered
from jobflow.operators.answers import get_public_jobs
from jobflow.operators.keyed import lookup_join
from jobflow.operators.packages import prefilter_by_packages
from jobflow.operators.payloads import with_stored_package_id
from jobflow.operators.requests import (
    GET_PACKAGE_JOBS,
    arrived_after,
    filter_by_operation,
    arrival_position,
)
from jobflow.operators.state_log import with_current_state
from jobflow.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 100

_LISTING_ORDER = ["created_millis", "job_id"]
# Requests join listings on blocks of this many jobs, which avoids a cross join within each package.
_BLOCK_SIZE = 64


def listed_jobs(
    jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the public records of the jobs that appear in a listing, with ``package_id`` and ``created_millis``."""
    public_jobs = get_public_jobs(jobs.filter(col("created_at").isNotNull()), job_state)
    return with_stored_package_id(public_jobs, payloads).withColumn(
        "created_millis", unix_millis("created_at")
    )


def _cursor() -> Column:
    return encode_cursor(col("job_id"), col("created_millis"))


def build_all_pages(
    package_jobs: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Build every page of every listing, with its first and last job ids, next cursor and ``page_json``."""
    numbered_jobs = ordered.with_window_measures(
        package_jobs,
        ["package_id"],
        _LISTING_ORDER,
        place=ordered.row_number(),
        next=ordered.next_row(*_LISTING_ORDER),
    )
    ends_full_page = col("place") % page_size == 0
    next_cursor = when(
        ends_full_page, encode_cursor(col("next.job_id"), col("next.created_millis"))
    )
    item = struct(
        "place",
        "job_id",
        public_job_json().alias("json"),
        next_cursor.alias("next_cursor"),
    )
    pages = numbered_jobs.groupBy(
        "package_id", ceil(col("place") / page_size).alias("page_number")
    ).agg(sort_array(collect_list(item)).alias("items"))
    first_item = element_at("items", 1)
    last_item = element_at("items", -1)
    header = json_object(
        cursor=last_item["next_cursor"],
        packageId=col("package_id"),
        page=col("page_number"),
    )
    jobs_json = concat(lit("["), array_join("items.json", ","), lit("]"))
    return pages.select(
        "package_id",
        "page_number",
        size("items").alias("job_count"),
        first_item["job_id"].alias("first_job_id"),
        last_item["job_id"].alias("last_job_id"),
        last_item["next_cursor"].alias("next_cursor"),
        append_json_field(header, "jobs", jobs_json).alias("page_json"),
    )


def build_page_responses(
    requests: DataFrame, jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return one row per job on each requested page, or a single row with ``item_number`` 0 for an empty page."""
    page_requests = _parse_page_requests(requests)
    package_jobs = listed_jobs(
        *prefilter_by_packages(
            filter_by_operation(requests, GET_PACKAGE_JOBS), jobs, job_state, payloads
        )
    )
    fetched_jobs = materialize(
        _get_page_jobs_with_lookahead(
            page_requests.filter(col("status") == "ok"), package_jobs
        )
    )
    is_on_page = col("item_number") <= col("size")
    items = fetched_jobs.filter(is_on_page).select(
        "request_id",
        col("item_number").cast("int"),
        lit("ok").alias("status"),
        "job_id",
        "state",
    )
    empty_pages = page_requests.join(
        items.filter(col("item_number") == 1), "request_id", "left_anti"
    ).select("request_id", lit(0).alias("item_number"), "status")
    next_cursors = fetched_jobs.filter(~is_on_page).select(
        "request_id", _cursor().alias("next_cursor")
    )
    return lookup_join(
        items.unionByName(empty_pages, allowMissingColumns=True),
        next_cursors,
        "request_id",
    )


def page_summaries_as_of(
    requests: DataFrame, jobs: DataFrame, job_state: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return each page request's outcome, job_count and next_cursor as of its arrival.

    A job with a ``since`` value exists only from that request onward and is listed under that request's time.
    A page therefore draws on three ranges: all jobs from ``earlier`` milliseconds than its own request, the
    ``visible`` jobs from the same millisecond, and pre-existing jobs (null ``since``) from ``later`` ones.
    """
    page_requests = _parse_page_requests(requests)
    jobs, job_state, payloads = prefilter_by_packages(
        page_requests, jobs, job_state, payloads
    )
    package_jobs = with_stored_package_id(
        with_current_state(jobs.filter(col("created_at").isNotNull()), job_state),
        payloads,
    )
    sort_key = named_struct(
        created_millis=unix_millis("created_at"), job_id=col("job_id")
    )
    valid_requests = page_requests.filter(
        (col("status") == "ok") & col("package_id").isNotNull()
    ).withColumns(
        {
            "start": coalesce("start", _boundary_key(lit(MIN_BIGINT))),
            "millis": unix_millis("at.received_at"),
        }
    )
    listing, offsets = _compute_page_offsets(
        package_jobs.select("package_id", sort_key.alias("entry"), "since"),
        valid_requests,
    )
    jobs_by_millis = listing.select(
        "package_id", col("entry.created_millis").alias("millis"), "entry", "since"
    )
    visible_jobs = (
        lookup_join(valid_requests, jobs_by_millis, ["package_id", "millis"], "inner")
        .filter(arrived_after("since") & (col("entry") >= col("start")))
        .groupBy("request_id")
        .agg(sort_array(collect_list("entry")).alias("visible"))
    )

    page_size = col("size")
    n_earlier = zeroifnull("earlier")
    n_visible = zeroifnull(array_size("visible"))
    pages = page_requests.join(offsets, "request_id", "left").join(
        visible_jobs, "request_id", "left"
    )
    next_job_lookups = {
        "place": (when(page_size < n_earlier, col("skipped") + page_size + 1), listing),
        "stored_place": (
            when(
                page_size >= n_earlier + n_visible,
                col("stored_skipped") + page_size - n_earlier - n_visible + 1,
            ),
            listing.filter(col("since").isNull()),
        ),
    }
    for position_col, (next_position, candidate_jobs) in next_job_lookups.items():
        lookup_df = candidate_jobs.select(
            "package_id", position_col, col("entry").alias(f"by_{position_col}")
        )
        pages = lookup_join(
            pages.withColumn(position_col, next_position),
            lookup_df,
            ["package_id", position_col],
        )
    next_job = coalesce(
        "by_place",
        get("visible", (page_size - n_earlier).try_cast("int")),
        "by_stored_place",
    )
    return pages.select(
        "request_id",
        col("status").alias("outcome"),
        when(
            col("status") == "ok",
            least(page_size, n_earlier + n_visible + zeroifnull("later")),
        ).alias("job_count"),
        encode_cursor(next_job["job_id"], next_job["created_millis"]).alias(
            "next_cursor"
        ),
    )


def _boundary_key(millis: Column, job_id: str = "") -> Column:
    return named_struct(created_millis=millis, job_id=lit(job_id))


def _compute_page_offsets(
    package_jobs: DataFrame, page_requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the jobs with their positions, and the offsets and sizes of each request's earlier and later ranges."""
    start, millis = col("start"), col("millis")
    bounds = [
        start,
        greatest(start, _boundary_key(millis)),
        greatest(start, _boundary_key(millis + 1)),
    ]
    boundary_markers = posexplode(
        array(*bounds, _boundary_key(lit(-1 - MIN_BIGINT), "z"))
    ).alias("mark", "entry")
    jobs_and_markers = package_jobs.withColumn("is_job", lit(1)).unionByName(
        page_requests.select(
            "package_id", "request_id", lit(0).alias("is_job"), boundary_markers
        ),
        allowMissingColumns=True,
    )
    numbered_df = materialize(
        ordered.with_window_measures(
            jobs_and_markers,
            ["package_id"],
            ["entry", "is_job", "request_id", "mark"],
            place=ordered.running_total(col("is_job")),
            stored_place=ordered.running_total(
                col("is_job") * col("since").isNull().cast("int")
            ),
        )
    )

    def get_offset(position_col: str, marker_index: int) -> Column:
        return F.max(when(col("mark") == marker_index, col(position_col)))

    return numbered_df.filter("is_job = 1"), numbered_df.filter("is_job = 0").groupBy(
        "request_id"
    ).agg(
        get_offset("place", 0).alias("skipped"),
        (get_offset("place", 1) - get_offset("place", 0)).alias("earlier"),
        get_offset("stored_place", 2).alias("stored_skipped"),
        (get_offset("stored_place", 3) - get_offset("stored_place", 2)).alias("later"),
    )


def _parse_page_requests(requests: DataFrame) -> DataFrame:
    page_requests = filter_by_operation(requests, GET_PACKAGE_JOBS).select(
        "request_id",
        "package_id",
        "page_cursor",
        arrival_position().alias("at"),
        coalesce("page_size", lit(DEFAULT_PAGE_SIZE)).cast("bigint").alias("size"),
        evaluate_once(start=decode_cursor(col("page_cursor"))),
    )
    is_malformed = (col("size") < 0) | (
        col("page_cursor").isNotNull() & col("start").isNull()
    )
    return page_requests.withColumn(
        "status", first_match({"bad_request": is_malformed}, "ok")
    )


def _get_page_jobs_with_lookahead(
    page_requests: DataFrame, package_jobs: DataFrame
) -> DataFrame:
    """Return the jobs on each requested page plus one lookahead job, with their ``item_number``."""
    page_requests = page_requests.filter(col("package_id").isNotNull())
    # Sort each request into the listing just before its first job, so the running job count gives its offset.
    jobs_and_requests = package_jobs.select(
        "package_id", *_LISTING_ORDER, "state", lit(1).alias("is_job")
    ).unionByName(
        page_requests.select(
            "package_id", "start.*", "request_id", "size", lit(0).alias("is_job")
        ),
        allowMissingColumns=True,
    )
    order_cols = [*_LISTING_ORDER, "is_job", "request_id"]
    numbered_df = materialize(
        ordered.with_window_measures(
            jobs_and_requests,
            ["package_id"],
            order_cols,
            place=ordered.running_total(col("is_job")),
        )
    )

    listing = numbered_df.filter(col("is_job") == 1).select(
        "package_id",
        floor(col("place") / _BLOCK_SIZE).alias("block"),
        "place",
        *_LISTING_ORDER,
        "state",
    )
    job_counts = listing.groupBy("package_id").agg(F.max("place").alias("length"))
    first_position = col("place") + 1
    last_position = least(col("place") + col("size") + 1, "length")
    request_blocks = (
        lookup_join(
            numbered_df.filter(col("is_job") == 0), job_counts, "package_id", "inner"
        )
        .filter(first_position <= last_position)
        .select(
            "request_id",
            "package_id",
            "size",
            col("place").alias("skipped"),
            explode(
                sequence(
                    floor(first_position / _BLOCK_SIZE),
                    floor(last_position / _BLOCK_SIZE),
                )
            ).alias("block"),
        )
    )
    item_number = col("place") - col("skipped")
    return (
        lookup_join(request_blocks, listing, ["package_id", "block"], "inner")
        .filter(item_number.between(1, col("size") + 1))
        .select(
            "request_id",
            "size",
            item_number.alias("item_number"),
            *_LISTING_ORDER,
            "state",
        )
    )
