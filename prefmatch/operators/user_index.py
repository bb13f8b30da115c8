"""An inverted index of users, built once so that each batch of jobs reads only its candidate users."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.operators.filing import (
    ANY_JOB,
    ANY_USER,
    JOB,
    MAX_SLICED_LIST_LENGTH,
    USER,
    tags_of,
    values_of,
    with_index_entries,
)
from prefmatch.operators.rules import ListRule
from prefmatch.sources.folders import create_working_folder

# A batch with more entries than this would read most of the index, so it falls back to a full scan of the users.
MAX_LOOKUP_ENTRIES = 200


class UserIndex:
    """Materialized users, unique by ``user_id``, plus a copy sorted by their index entries for one rule."""

    def __init__(self, users: DataFrame, rule: ListRule):
        self._users, self._rule = users, rule
        # Create the folder eagerly, because one created during a batch is cleaned up with that batch.
        self._folder = create_working_folder(users.sparkSession, "user-index")

    @cached_property
    def _by_entry(self) -> DataFrame:
        """The sorted index, written lazily for the first batch that is small enough to use it."""
        users, rule = self._users, self._rule
        values_col = values_of(rule, USER)
        # Every job has the ANY_JOB tag, so a user with a long list is indexed only under it and is always read.
        entries = F.when(F.size(values_col) > MAX_SLICED_LIST_LENGTH, F.lit([ANY_JOB]))
        entries = entries.otherwise(F.concat(values_col, tags_of(rule, USER)))
        indexed = with_index_entries(users, [rule], USER).select(
            *users.columns, F.explode(entries).alias("_entry")
        )
        path = f"{self._folder}/{uuid.uuid4().hex}"
        indexed.sort("_entry").write.parquet(path)
        return users.sparkSession.read.schema(indexed.schema).parquet(path)

    def candidates(self, jobs: DataFrame) -> DataFrame:
        """Return the distinct users who pass the rule for any of the jobs. May include false positives."""
        entries = F.explode(
            F.concat(values_of(self._rule, JOB), tags_of(self._rule, JOB))
        ).alias("entry")
        job_entries = (
            with_index_entries(jobs, [self._rule], JOB).select(entries).distinct()
        )
        lookup_keys = [row.entry for row in job_entries.take(MAX_LOOKUP_ENTRIES + 1)]
        if len(lookup_keys) > MAX_LOOKUP_ENTRIES or ANY_USER in lookup_keys:
            return self._users
        return (
            self._by_entry.filter(F.col("_entry").isin(lookup_keys))
            .drop("_entry")
            .distinct()
        )
