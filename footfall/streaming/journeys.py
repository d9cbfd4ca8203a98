"""Live views of visitor journeys: page transitions and abandoned carts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import (
    MINUTE,
    to_micros,
    period_index,
    period_start,
    shift_timestamp,
)
from footfall.operators.catalogue import with_page_type
from footfall.operators.messages import parse_messages
from footfall.operators.sessions import (
    CLICK_ORDER,
    SESSION_GAP,
    get_page_transitions,
    sessionize,
)
from footfall.operators.validation import REQUIRED_FIELDS, is_click
from footfall.streaming.incremental import (
    ArrivalClock,
    EventHistory,
    ChangelogTable,
    TimeRange,
    is_from_earlier_batch,
    compute_delta,
)
from footfall.streaming.jobs import StreamJob
from footfall.workspace import cached

_NUM_VISITOR_BUCKETS = 4096
_MAX_BROADCAST_HASHES = 1_000_000


class PageFlow:
    """Counts page transitions, assigning each to the ``window`` of its second click.

    A late click that falls between two existing clicks splits their transition in two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = 5 * MINUTE,
        session_gap: timedelta = SESSION_GAP,
    ):
        self._ledger = ChangelogTable(
            spark, path, "window_start timestamp, from_page string, to_page string"
        )
        self._window = window
        self._gap = session_gap

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        schema = "user_id string, page_url string, bucket int"
        history = EventHistory(
            messages.sparkSession, job, schema, self._gap, order=["bucket", "user_id"]
        )

        def process_batch(clicks: DataFrame, batch_id: int) -> None:
            with cached(clicks):
                existing_clicks = history.near(history.add(clicks, batch_id)).filter(
                    is_from_earlier_batch(batch_id)
                )
                with cached(
                    _build_before_after_timelines(
                        (
                            _get_adjacent_clicks(clicks, existing_clicks)
                            if batch_id
                            else existing_clicks
                        ),
                        clicks,
                    )
                ) as timelines:
                    self._ledger.book(self._signed_moves(timelines), batch_id)

        bucket = pmod(F.hash("user_id"), lit(_NUM_VISITOR_BUCKETS)).alias("bucket")
        return job.write_updates(
            job.clicks(messages).select("user_id", *CLICK_ORDER, bucket), process_batch
        )

    def read(self) -> DataFrame:
        return self._ledger.read().withColumnRenamed("amount", "moves")

    def _signed_moves(self, timelines: DataFrame) -> DataFrame:
        transitions = get_page_transitions(sessionize(timelines, self._gap))
        delta = when(col("user_id").startswith("+"), 1).otherwise(-1)
        return transitions.withColumns(
            {"window_start": period_start("event_time", self._window), "amount": delta}
        )


def _build_before_after_timelines(
    existing_clicks: DataFrame, new_clicks: DataFrame
) -> DataFrame:
    """Build two timelines per visitor, marked by a ``user_id`` prefix: "+" includes the new clicks and "-" doesn't."""

    def prefix_user_ids(clicks: DataFrame, *signs: str) -> DataFrame:
        exploded = clicks.withColumn("sign", explode(array(*map(lit, signs))))
        return exploded.select(concat("sign", "user_id").alias("user_id"), *CLICK_ORDER)

    return prefix_user_ids(existing_clicks, "-", "+").union(
        prefix_user_ids(new_clicks, "+")
    )


def _get_adjacent_clicks(
    new_clicks: DataFrame, existing_clicks: DataFrame
) -> DataFrame:
    """Return the existing clicks that may be adjacent to a new click.

    Only the buckets of visitors with new clicks are read. In a minute where such a visitor has no new click, only
    the first and last clicks can be adjacent to one.
    """
    minute = period_index("event_time", MINUTE)
    click = struct(*CLICK_ORDER)
    buckets, new_click_count = new_clicks.agg(
        concat_ws(", ", lit(-1), collect_set("bucket")), count("*")
    ).first()
    # Hash the join keys to keep the lookup tables small. A collision only adds transitions that cancel out.
    visitor_hash = xxhash64("user_id")
    visitor_minute_hash = xxhash64("user_id", minute)
    visitors = new_clicks.select(visitor_hash.alias("visitor")).distinct()
    visitor_minutes = new_clicks.select(visitor_minute_hash.alias("spell")).distinct()
    if new_click_count <= _MAX_BROADCAST_HASHES:
        visitors = broadcast(visitors)
        visitor_minutes = broadcast(visitor_minutes)
    return (
        existing_clicks.filter(f"bucket IN ({buckets})")
        .join(visitors, visitor_hash == col("visitor"), "semi")
        .join(visitor_minutes, visitor_minute_hash == col("spell"), "left")
        .groupBy("user_id", minute, when(col("spell").isNotNull(), click))
        .agg(array_distinct(array(F.min(click), F.max(click))).alias("ends"))
        .select("user_id", inline("ends"))
    )


class AbandonedCarts:
    """Detects cart clicks that the same visitor didn't follow with a checkout click within ``checkout_timeout``.

    A cart is reported once broker time exceeds its deadline by more than the job's allowed lateness. A checkout that
    arrives even later retracts the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalogue: DataFrame,
        checkout_timeout: timedelta = 15 * MINUTE,
    ):
        self._ledger = ChangelogTable(
            spark, path, "cart_time timestamp, user_id string"
        )
        self._catalogue = catalogue
        self._patience = checkout_timeout

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        history = EventHistory(
            messages.sparkSession,
            job,
            "user_id string, page_type string",
            self._patience,
        )
        clock = ArrivalClock(messages.sparkSession, job)
        delay_micros = to_micros(self._patience + job.lateness)
        event_columns = ("event_time", "user_id", "page_type")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(
                batch_df.groupBy(*event_columns).agg(*clock.readings())
            ) as aggregates:
                arrival_ranges = clock.advance(aggregates, batch_id)
                affected_periods = history.add(aggregates.dropna(), batch_id)
            if arrival_ranges:
                due_range = TimeRange(
                    *(
                        arrival_range.last - delay_micros
                        for arrival_range in arrival_ranges
                    )
                )
                funnel_events = history.near(affected_periods, due_range).withColumn(
                    "was_known", is_from_earlier_batch(batch_id)
                )
                self._ledger.book(self._changes(funnel_events, due_range), batch_id)

        # All other messages only advance the arrival clock.
        is_funnel_event = is_click(job.max_ahead) & col("page_type").isin(
            "cart", "checkout"
        )
        events = with_page_type(
            parse_messages(messages, REQUIRED_FIELDS), self._catalogue
        )
        arrivals = events.select(
            "broker_time",
            *(when(is_funnel_event, col(name)).alias(name) for name in event_columns),
        )
        return job.write_updates(arrivals, process_batch)

    def read(self) -> DataFrame:
        deadline = shift_timestamp("cart_time", self._patience)
        return self._ledger.read().select(
            "user_id", "cart_time", deadline.alias("deadline")
        )

    def _changes(self, funnel_events: DataFrame, due_range: TimeRange) -> DataFrame:
        """Return the deltas from including new events and advancing the cutoff from ``due_range``'s start to its end.

        Events are bucketed into periods as long as the checkout timeout. Each cart then only needs to be compared with
        two existing checkouts and two new ones: the last in its own period and the first in the next.
        """
        funnel_events = funnel_events.withColumn(
            "stretch", period_index("event_time", self._patience)
        )
        carts = (
            funnel_events.filter(
                (col("page_type") == "cart")
                & (unix_micros("event_time") < due_range.last)
            )
            .groupBy("user_id", "stretch", col("event_time").alias("cart_time"))
            .agg(bool_or("was_known").alias("was_known"))
        )
        candidates = array(
            struct(col("stretch").alias("serves"), F.max("event_time").alias("paid")),
            struct(
                (col("stretch") - 1).alias("serves"), F.min("event_time").alias("paid")
            ),
        )
        checkouts = (
            funnel_events.filter(col("page_type") == "checkout")
            .groupBy(
                col("user_id").alias("buyer"),
                "stretch",
                col("was_known").alias("was_paid"),
            )
            .agg(candidates.alias("candidates"))
            .select("buyer", "was_paid", inline("candidates"))
        )
        join_conditions = [
            col("user_id") == col("buyer"),
            col("stretch") == col("serves"),
            col("paid").between(
                col("cart_time"), shift_timestamp("cart_time", self._patience)
            ),
        ]
        was_reported = (
            col("was_known")
            & (unix_micros("cart_time") < due_range.first)
            & (count_if("was_paid") == 0)
        )
        return (
            carts.join(checkouts, join_conditions, "left")
            .groupBy("user_id", "cart_time", "was_known")
            .agg(compute_delta(was_reported, count("paid") == 0).alias("amount"))
        )
