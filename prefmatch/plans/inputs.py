"""The input tables of a data folder and the derived tables shared by most jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from prefmatch.matching.postings import normalize_jobs
from prefmatch.matching.profiles import stated_preferences, user_preferences
from prefmatch.matching.strict import match_distinct_jobs
from prefmatch.matching.taxonomy import Taxonomy
from prefmatch.sources.readers import Dataset

# Fixed default for the current time, so that job results are reproducible.
DEFAULT_TIME = datetime(2024, 2, 1, 12, tzinfo=UTC)
DEFAULT_DATE = DEFAULT_TIME.date()


class Inputs(Dataset):
    """A data folder that exposes its derived tables as methods."""

    def taxonomy(self) -> Taxonomy:
        return Taxonomy.load(self.domain_catalog)

    def preferences(self) -> DataFrame:
        """Return the user preferences used for strict matching."""
        return user_preferences(self.users_raw)

    def profiles(self) -> DataFrame:
        """Return the user profiles used for lenient matching."""
        return stated_preferences(self.users_raw)

    def postings(self) -> DataFrame:
        """Return the normalized job postings used for lenient matching."""
        return normalize_jobs(self.jobs_raw, self.taxonomy())

    def matches(self) -> DataFrame:
        """Return the strict matches, excluding duplicates caused by duplicate job rows."""
        return match_distinct_jobs(self.preferences(), self.jobs_clean)
