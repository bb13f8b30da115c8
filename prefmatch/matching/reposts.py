"""Assign a canonical id to postings that appear under multiple URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefmatch.operators.components import connected_components
from prefmatch.operators.joins import lookup


def group_reposts(jobs_raw: DataFrame) -> DataFrame:
    """Group job board pages into connected components linked by shared application URLs.

    The group id is the component's smallest ``source_url``. Pages sharing an application URL are linked to the
    smallest of them rather than pairwise, so a widely shared URL adds only one edge per page.
    """
    pages = jobs_raw.filter(F.col("source_url") != "").select(
        F.col("source_url").alias("node"), "url"
    )
    pages_with_url = pages.filter(F.col("url") != "")
    shared_urls = (
        pages_with_url.groupBy("url")
        .agg(F.min("node").alias("other"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    components = connected_components(
        lookup(pages_with_url, shared_urls, ["url"], "inner").select("node", "other")
    )
    return (
        pages.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("source_url"),
            F.coalesce("smallest", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
