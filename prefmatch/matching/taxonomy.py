"""Job domain taxonomy, used to map a posting's scope text to domain ids."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from prefmatch.functions.lists import fingerprint
from prefmatch.functions.reuse import built_once
from prefmatch.operators.joins import skew_aware_join, lookup

# Catalogs with up to this many entries are inlined into queries as literals. Larger ones are joined.
INLINED_ENTRIES = 500


def build_domain_taxonomy(catalog: DataFrame) -> DataFrame:
    """Return one row per valid catalog entry, numbered from 0 by category and then by position within it."""
    ordinal = F.row_number().over(Window.orderBy("category_no", "place")) - 1
    return _flatten_catalog(catalog).select(
        ordinal.alias("ordinal"), "category", "domain_id", "title"
    )


@dataclass(frozen=True)
class Taxonomy:
    """Catalog lookups. If a title or an id is duplicated, its first entry is used.

    ``inlined`` holds the entries of a small catalog, so that lookups need neither a join nor a shuffle.
    """

    entries: DataFrame
    inlined: tuple[Row, ...] | None

    @classmethod
    def load(cls, catalog: DataFrame) -> "Taxonomy":
        derived_cols = {
            "scope": F.lower("title"),
            "position": F.struct("category_no", "place"),
        }
        entries = _flatten_catalog(catalog).withColumns(derived_cols)
        first_rows = entries.orderBy("position").take(INLINED_ENTRIES + 1)
        return cls(
            entries, tuple(first_rows) if len(first_rows) <= INLINED_ENTRIES else None
        )

    def with_domains(self, df: DataFrame, scopes_col: str, name: str) -> DataFrame:
        """Add an array column with the domain id of each lowercase title in ``scopes_col``, or null if unknown."""
        return self._translated(df, scopes_col, name, "scope", "domain_id")

    def with_categories(
        self, df: DataFrame, domain_ids_col: str, name: str
    ) -> DataFrame:
        """Add an array column with the category of each domain in ``domain_ids_col``, or null if unknown."""
        return self._translated(df, domain_ids_col, name, "domain_id", "category")

    def with_nearest(self, scopes: DataFrame, max_distance: int) -> DataFrame:
        """Add to each distinct ``scope`` a ``nearest`` struct: the closest title's edit ``distance`` and ``domain_id``.

        The struct is null if no title is within ``max_distance``.
        """

        def score_title(title: Column, position: Column, domain_id: Column) -> Column:
            distance = F.levenshtein("scope", title, max_distance).alias("distance")
            return F.struct(
                distance, position.alias("position"), domain_id.alias("domain_id")
            )

        if self.inlined is not None:
            titles, ids = (
                _string_array(entry[name] for entry in self.inlined)
                for name in ("scope", "domain_id")
            )
            scores = F.transform(
                titles,
                lambda title, index: score_title(title, index, F.get(ids, index)),
            )
            return scopes.withColumn(
                "nearest",
                F.array_min(F.filter(scores, lambda score: score["distance"] >= 0)),
            )

        titles = self.entries.select(
            F.col("scope").alias("title"), "position", "domain_id"
        )
        nearest = (
            _find_fuzzy_candidates(scopes.select("scope"), titles, max_distance)
            .select("scope", score_title(*map(F.col, titles.columns)).alias("nearest"))
            .filter("nearest.distance >= 0")
            .groupBy("scope")
            .agg(F.min("nearest").alias("nearest"))
        )
        return scopes.join(nearest, "scope", "left")

    def _translated(
        self, df: DataFrame, items: str, name: str, source: str, target: str
    ) -> DataFrame:
        if self.inlined is not None:
            return df.withColumn(
                name, _lookup_values(self.inlined, items, source, target)
            )

        mapping = self.entries.groupBy(F.col(source).alias("item")).agg(
            F.min_by(target, "position").alias("found")
        )
        hashed = df.withColumn("_list", fingerprint(F.col(items)))
        exploded = (
            hashed.select("_list", items)
            .distinct()
            .select("_list", F.posexplode(items).alias("place", "item"))
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("place", "found")))[
            "found"
        ]
        mapped_lists = (
            lookup(exploded, mapping, ["item"])
            .groupBy("_list")
            .agg(ordered_values.alias("_found"))
        )
        return (
            lookup(hashed, mapped_lists, ["_list"])
            .withColumn(name, F.coalesce("_found", items))
            .drop("_list", "_found")
        )


def _flatten_catalog(catalog: DataFrame) -> DataFrame:
    return (
        catalog.select(
            "category_no", "category", F.posexplode("entries").alias("place", "entry")
        )
        .select(
            "category_no",
            "place",
            "category",
            F.col("entry.id").alias("domain_id"),
            "entry.title",
        )
        .dropna(subset=["domain_id", "title"])
    )


def _string_array(values: Iterable[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


@built_once
def _lookup_values(
    entries: tuple[Row, ...], items: str, source: str, target: str
) -> Column:
    first_by_key = {entry[source]: entry[target] for entry in reversed(entries)}
    mapping = F.map_from_arrays(
        _string_array(first_by_key), _string_array(first_by_key.values())
    )
    return F.transform(items, lambda item: F.try_element_at(mapping, item))


def _find_fuzzy_candidates(
    scopes: DataFrame, titles: DataFrame, max_edits: int
) -> DataFrame:
    """Use an equi-join to find the ``scope`` and ``title`` pairs that may be within ``max_edits`` edits.

    If a title is split into ``max_edits + 1`` segments, at least one of them appears unchanged in any matching
    scope, offset by at most ``max_edits`` characters.
    """
    segments = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))
    start, end = (
        F.floor(F.col("length") * (F.col("part") + step) / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    title_segments = titles.withColumn("length", F.length("title")).withColumn(
        "part", segments
    )
    scope_segments = (
        scopes.withColumn("longer", offsets)
        .withColumn("part", segments)
        .withColumn("moved", offsets)
        .withColumn("length", F.length("scope") + F.col("longer"))
        .withColumn(
            "text", F.substring("scope", start + F.col("moved") + 1, end - start)
        )
    )
    keys = ["length", "part", "text"]
    return skew_aware_join(
        scope_segments,
        title_segments.withColumn("text", F.substring("title", start + 1, end - start)),
        keys,
    )
