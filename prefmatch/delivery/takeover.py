"""In-place migration of stores written by a legacy system."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.delivery.cycle import Run, run_cycle
from prefmatch.delivery.stores import Stores
from prefmatch.delivery.upkeep import find_missing_legacy_sends, repair_stored_matches
from prefmatch.matching.cooldown import COOLDOWNS, Cooldowns
from prefmatch.operators.joins import is_estimated_small
from prefmatch.sources.readers import Dataset


def run_takeover(
    data: Dataset, stores: Stores, run_time: datetime, cooldowns: Cooldowns = COOLDOWNS
) -> DataFrame:
    """Merge the legacy history, repair lost writes in the match store, then run the cycle and return its report.

    ``data`` provides the legacy history, users and jobs. Existing files stay in place, and each step writes only
    changed rows. Columns that no step writes, including partition columns, keep their values. A large match store
    is first compacted into a snapshot, so one shuffle serves the repair, the run and all later reads.

    Raises ``CycleFailed`` if a step fails. A store missing its ID or timestamp columns fails before any write.
    Retrying with the same ``run_time`` skips completed steps.
    """
    run = Run.at(stores, run_time)
    label = f"takeover-{run.label}"
    with run.step("open the inputs"):
        stores.matches.read()
        history = stores.history.read()
        legacy_history = data.legacy_history
        jobs_clean = data.jobs_clean
    with run.step("merge the older log"):
        stores.rejected_sends.append(legacy_history.filter(F.isnull("job_id")), label)
        stores.history.append(find_missing_legacy_sends(history, legacy_history), label)
    with run.step("repair the stored matches"):
        if not stores.matches.has(label):
            if stores.matches.rests_on_adopted_data() and not is_estimated_small(
                stores.matches.snapshot(0)
            ):
                stores.matches.compact()
            repair_stored_matches(
                stores.matches, stores.history.read(), jobs_clean, run_time, label
            )
    return run_cycle(
        data.spark,
        data.path("users_raw"),
        data.path("jobs_clean"),
        stores,
        run_time,
        cooldowns,
    )
