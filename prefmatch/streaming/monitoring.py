"""Monitoring tables updated incrementally from the notification log."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefmatch.functions.times import utc_date
from prefmatch.operators.joins import prefilter_by_keys
from prefmatch.reports.sends import deduplicate_sends
from prefmatch.sources import schemas
from prefmatch.sources.schemas import DATE, NUMBER, TEXT, TIME
from prefmatch.sources.tables import KeyedTable, AggregateTable, Table
from prefmatch.streaming.job import StreamJob
from prefmatch.vocabulary import PAIR_KEYS


class LastSentStream(StreamJob):
    """Tracks the latest send timestamp per user-job pair so that runs can avoid a full log scan."""

    reads = (schemas.MATCH_HISTORY,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.columns(user_id=TEXT, job_id=TEXT, last_sent=TIME)
        self.last_sent = AggregateTable(
            spark,
            f"{folder}/last_sent",
            schema,
            keys=PAIR_KEYS,
            combine={"last_sent": F.max},
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.last_sent.merge(
            batch.withColumnRenamed("sent_timestamp", "last_sent").dropna(
                subset="last_sent"
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.last_sent.read()

    def read_sends(self, history: Table) -> DataFrame:
        """Union the stored latest sends with unprocessed log writes, for use as ``Stores.read_sends``."""
        unprocessed_dfs = [df for _, df in self.bookmark(history).unread()]
        latest_sends = self.last_sent.unfolded().withColumnRenamed(
            "last_sent", "sent_timestamp"
        )
        return reduce(DataFrame.unionByName, unprocessed_dfs, latest_sends)


class DailySendsStream(StreamJob):
    """Counts log rows and distinct sends per day and job. Sends are deduplicated across all batches."""

    reads = (schemas.MATCH_HISTORY,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = Table(
            spark, f"{folder}/seen", schemas.MATCH_HISTORY, order=["sent_timestamp"]
        )
        self.daily = AggregateTable(
            spark,
            f"{folder}/daily",
            schemas.columns(sent_date=DATE, job_id=TEXT, log_rows=NUMBER, sends=NUMBER),
            keys=["sent_date", "job_id"],
            combine={"log_rows": F.sum, "sends": F.sum},
        )

    def process(self, batch: DataFrame, label: str) -> None:
        valid_rows = batch.dropna(subset="sent_timestamp")
        sends = deduplicate_sends(valid_rows)
        # The semi-join lets Spark broadcast a small batch, which avoids shuffling previously seen sends.
        seen_in_range = self.seen.read().filter(
            _batch_time_range_filter(valid_rows, "sent_timestamp")
        )
        duplicates = seen_in_range.join(sends, sends.columns, "left_semi")
        self.seen.append(sends.join(duplicates, sends.columns, "left_anti"), label)

        def build_increments(df: DataFrame, log_rows: int, sends: int) -> DataFrame:
            counts = F.lit(log_rows).alias("log_rows"), F.lit(sends).alias("sends")
            return df.select(
                utc_date(F.col("sent_timestamp")).alias("sent_date"), "job_id", *counts
            )

        new_sends = self.seen.written(label)
        self.daily.merge(
            build_increments(valid_rows, log_rows=1, sends=0).union(
                build_increments(new_sends, log_rows=0, sends=1)
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.daily.read()


class UnloggedMatchStream(StreamJob):
    """Tracks stored matches that do not yet have a log row with the same user-job pair and timestamp.

    The two writes can arrive in either order with unbounded delay, so a match is added immediately and removed
    when its log row arrives. If a pair is stored again, the later write replaces the earlier one.
    """

    reads = (schemas.MATCHED_JOBS, schemas.MATCH_HISTORY)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.columns(user_id=TEXT, job_id=TEXT, matched_timestamp=TIME)
        self.logged = Table(
            spark, f"{folder}/logged", schema, order=["matched_timestamp"]
        )
        self.unconfirmed = KeyedTable(
            spark, f"{folder}/unconfirmed", schema, keys=PAIR_KEYS
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        stored, history = streams
        stored_rows = stored.select(
            *PAIR_KEYS, "matched_timestamp", F.lit(True).alias("is_stored")
        )
        return stored_rows.union(
            history.select(*PAIR_KEYS, "sent_timestamp", F.lit(False))
        )

    def process(self, batch: DataFrame, label: str) -> None:
        timestamp_col = "matched_timestamp"
        join_keys = self.logged.schema.names
        self.logged.append(
            batch.filter("NOT is_stored")
            .dropna(subset=timestamp_col)
            .select(*join_keys),
            label,
        )
        stored = (
            batch.filter("is_stored")
            .groupBy(*PAIR_KEYS)
            .agg(F.max(timestamp_col).alias(timestamp_col))
        )
        logged_in_range = self.logged.read().filter(
            _batch_time_range_filter(batch.filter("is_stored"), timestamp_col)
        )
        # Defer deduplicating log rows until here, where it can share a shuffle with the join.
        logged_sends = prefilter_by_keys(logged_in_range, stored, join_keys).distinct()
        confirmed = self.unconfirmed.read().join(
            self.logged.written(label).distinct(), join_keys, "left_semi"
        )
        unlogged = stored.dropna(subset=timestamp_col).join(
            logged_sends, join_keys, "left_anti"
        )
        self.unconfirmed.replace(
            unlogged, label, clearing=stored.unionByName(confirmed)
        )

    def result(self) -> DataFrame:
        return self.unconfirmed.read()


def _batch_time_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate for the batch's time range. Literal bounds enable data skipping when scanning a large log."""
    min_micros, max_micros = batch.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return F.col(column).between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
