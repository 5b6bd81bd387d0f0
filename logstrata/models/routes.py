"""Learn route templates such as ``/product/{number}/{name}`` from the URLs as logged.

Paths with the same first piece and length form a family. A place in a family varies if many
different pieces occur there, except for pieces that a good share of its distinct paths have. This
counts paths rather than requests, so a best seller doesn't become a route of its own. First
pieces are told apart by traffic instead, since a site has many and all of them are fixed.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.functions.text import matches_whole
from logstrata.operators.joins import LookupTable, salt
from logstrata.operators.parsing import parse_lines
from logstrata.sources.scratch import materialize, materialize_with_metrics
from logstrata.sources.tables import read_access_lines

_FAMILY_KEYS = ["root", "depth"]


class RouteModel(NamedTuple):
    """The literal root segments, and each family's literal segments as ``position/segment``."""

    roots: LookupTable
    families: LookupTable


def extract_paths(lines: DataFrame) -> DataFrame:
    """Extract ``path`` (no query or fragment) and ``served`` (2xx/3xx) from well-formed lines."""
    path = F.regexp_extract("request", "^[^?#]*+", 0).alias("path")
    served = matches_whole(F.col("status_code"), "[23][0-9]{2}").alias("served")
    parsed = parse_lines(lines, ["request", "status_code"])
    return parsed.where(F.col("request").startswith("/")).select(path, served)


def _placeholder(segment: Column) -> Column:
    """Return the placeholder for a variable path segment, preserving its file extension."""
    extension = F.regexp_extract(segment, r"(?<=.)\.[A-Za-z][A-Za-z0-9]{0,4}\z", 0)
    stem = F.left(segment, F.length(segment) - F.length(extension))
    placeholder = (
        F.when(stem == "", "")
        .when(matches_whole(stem, "[0-9]{1,11}"), "{number}")
        .when(matches_whole(stem, "[0-9A-Fa-f-]{12,}+"), "{id}")
        .otherwise("{name}")
    )
    return F.concat(placeholder, extension)


def _with_family(paths: DataFrame, roots: LookupTable, salt_col: Column) -> DataFrame:
    """Add ``root`` (a placeholder unless literal), ``depth`` and ``pieces`` (later segments)."""
    split = paths.withColumn("pieces", F.split("path", "/")).withColumn(
        "root", F.col("pieces")[1]
    )
    return roots.join_to(split, ["root"], salt_col, "left").withColumns(
        {
            "root": F.when(F.col("is_fixed"), F.col("root")).otherwise(
                _placeholder(F.col("root"))
            ),
            "depth": F.size("pieces") - 1,
            "pieces": F.slice("pieces", 3, F.size("pieces")),
        }
    )


def fit_routes(
    path_counts: DataFrame,
    total_requests: int,
    max_literals: int = 10,
    max_roots: int = 1000,
) -> RouteModel:
    """Fit routes on each distinct ``path`` and its ``count``; counts sum to ``total_requests``."""
    roots = LookupTable.stored(
        path_counts.groupBy(F.split("path", "/")[1].alias("root"))
        .agg((F.sum("count") * max_roots >= total_requests).alias("is_fixed"))
        .where(F.col("is_fixed") & ~matches_whole(F.col("root"), "[0-9]++"))
    )
    keys = [*_FAMILY_KEYS, "place"]
    segments = materialize(
        _with_family(path_counts, roots, salt("path"))
        .select(*_FAMILY_KEYS, F.posexplode("pieces").alias("place", "piece"))
        .groupBy(*keys, "piece")
        .count()
    )
    stats = segments.groupBy(keys).agg(
        F.count("*").alias("kinds"), F.sum("count").alias("paths")
    )
    is_common = (F.col("kinds") <= max_literals) | (
        F.col("count") * max_literals >= F.col("paths")
    )
    is_numeric_param = matches_whole(F.col("piece"), "[0-9]++") & (F.col("kinds") > 1)
    families = (
        LookupTable.scanned(stats)
        .join_to(segments, keys, salt("piece"))
        .where(is_common & ~is_numeric_param)
        .groupBy(_FAMILY_KEYS)
        .agg(F.collect_list(F.concat_ws("/", "place", "piece")).alias("fixed"))
    )
    return RouteModel(roots, LookupTable.stored(families))


def with_route(df: DataFrame, routes: RouteModel, salt_by: str = "path") -> DataFrame:
    """Add the ``route`` template for each ``path``, including unseen ones, as a grouping key."""

    def render_segment(segment: Column, position: Column) -> Column:
        is_literal = F.array_contains("fixed", F.concat_ws("/", position, segment))
        return F.when(is_literal, segment).otherwise(_placeholder(segment))

    with_family = _with_family(df, routes.roots, salt(salt_by))
    route = F.concat_ws("/", F.lit(""), "root", F.transform("pieces", render_segment))
    joined = routes.families.join_to(with_family, _FAMILY_KEYS, salt(salt_by), "left")
    return joined.select(*df.columns, route.alias("route"))


def traffic_by_route(lines: DataFrame) -> DataFrame:
    """Return request count and share, distinct path count and top path for each inferred route.

    ``served_share`` distinguishes the site's real routes from those requested only by scanners.
    """
    counts = (F.count("*").alias("count"), F.count_if("served").alias("served"))
    path_counts, metrics = materialize_with_metrics(
        extract_paths(lines).groupBy("path").agg(*counts), requests=F.sum("count")
    )
    total_requests = metrics["requests"] or 1
    return (
        with_route(path_counts, fit_routes(path_counts, total_requests))
        .groupBy("route")
        .agg(
            F.sum("count").alias("request_count"),
            (F.sum("count") / total_requests).alias("request_share"),
            F.count("*").alias("distinct_paths"),
            F.min(F.struct(-F.col("count"), "path"))["path"].alias("example_path"),
            (F.sum("served") / F.sum("count")).alias("served_share"),
        )
    )


def learn_url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates from logged URLs by detecting variable path segments."""
    return traffic_by_route(read_access_lines(spark, data_dir))
