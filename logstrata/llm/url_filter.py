"""URL allowlists and blocklists, stored as sorted digest arrays that workers memory-map.

Workers on the same machine share one copy of the list through the page cache, and a lookup reads
only the pages it touches. Lists of any size therefore require no shuffle and no heap memory.
"""

import math
import uuid
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.arrays import hash_strings, ranges, run_start_mask
from logstrata.llm.corpus import null_to_empty, read_pages, with_struct_fields
from logstrata.llm.expressions import ascii_lower
from logstrata.llm.runtime import sliced_arrow_udf, task_file_system
from logstrata.sources.files import Location
from logstrata.sources.scratch import materialize_with_metrics, release, scratch_folder
from logstrata.sources.tables import summary_frame

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "host string, path string, verdict string"
RULES_PER_FILE = 2_000_000
# Default crawl rules, as (host, path, verdict) tuples.
CRAWL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_DESCRIPTION = "digest_table.json"
_FOUND = "rule string, verdict string"
_SLICE_BYTES = 200_000


@dataclass(frozen=True)
class DigestTable:
    """A stored rule list, bucketed by ``digest % len(files)``. An empty bucket's file is None."""

    folder: str
    files: list[str | None]
    digest_bits: int
    most_labels: int
    path_lengths: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "DigestTable":
        """Load the table that :func:`build_digest_table` last wrote to ``folder``."""
        location = Location(spark, folder)
        return cls(
            **(location / _DESCRIPTION).read_json() | {"folder": location.absolute}
        )

    def fitting_keys(self, host: str, path: str) -> list[str]:
        """Return a URL's candidate keys in this table (host suffix + path prefix), longest first."""
        labels = host.rsplit(".", self.most_labels)[-self.most_labels :]
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        keys = (
            ".".join(labels[i:]) + prefix
            for i in range(len(labels))
            for prefix in prefixes
        )
        return sorted(keys, key=len, reverse=True)


def build_digest_table(
    rules: DataFrame, folder: str, digest_bits: int = 64
) -> DigestTable:
    """Write rules (``host``, ``path``, ``verdict``) to a shared folder, sorted by their xxHash.

    A null path is treated as empty and matches every path. If duplicate rules conflict, block takes
    precedence. Rules with no host, an unknown verdict or a non-empty path without a leading slash
    are dropped. Fewer ``digest_bits`` cause more collisions, which slow lookups but do not affect
    verdicts.
    """
    digest_udf = sliced_arrow_udf(
        partial(_hash_keys, digest_bits), "long", _SLICE_BYTES
    )
    host = ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    entries_df, metrics = materialize_with_metrics(
        rules.where(host.rlike(r"^[^/]+\z") & path.rlike(r"^(/|\z)"))
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict")),
        most_labels=F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)),
        path_lengths=F.collect_set(F.length("path")),
    )
    location = Location(rules.sparkSession, folder)
    location.make_folder()
    num_buckets = max(math.ceil(metrics["rows"] / RULES_PER_FILE), 1)
    folder_url = location.absolute
    rule_key = F.concat("host", "path")
    files_by_bucket = dict(
        entries_df.select(
            digest_udf(rule_key).alias("digest"), rule_key.alias("rule"), "verdict"
        )
        .withColumn("number", F.pmod("digest", F.lit(num_buckets)))
        .groupBy("number")
        .applyInArrow(
            lambda rows: _write_sorted(folder_url, rows), "number long, file string"
        )
        .collect()
    )
    release(entries_df)
    files = [files_by_bucket.get(bucket) for bucket in range(num_buckets)]
    path_lengths = sorted(metrics["path_lengths"])
    table = DigestTable(
        folder_url, files, digest_bits, metrics["most_labels"], path_lengths
    )
    (location / _DESCRIPTION).write_json(asdict(table))
    return table


def apply_url_rules(
    pages: DataFrame, table: DigestTable, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains when its path is a prefix of the URL path. The
    longest rule takes precedence, with ties broken by the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. A URL that is null or lacks ``://`` gets an empty host
    and path. The number of lookups per URL is bounded regardless of its length. Rows are evaluated
    independently, regardless of ids or duplicates. Empty input returns no rows.
    """
    for file_name in filter(None, table.files):
        pages.sparkSession.sparkContext.addFile(f"{table.folder}/{file_name}")
    match_udf = sliced_arrow_udf(
        partial(_match_best_rules, table, default), _FOUND, _SLICE_BYTES
    )
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    return with_struct_fields(parsed_df, match_udf("host", "path"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest crawl rule that matches its URL."""
    rules_df = summary_frame(spark, CRAWL_RULES, RULE_COLUMNS)
    table = build_digest_table(rules_df, scratch_folder(spark))
    verdicts_df = apply_url_rules(
        read_pages(spark, data_dir).select("page_id", "url"), table
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def _hash_keys(bits: int, keys: pa.Array) -> pa.Array:
    return pa.array((hash_strings(keys) >> np.uint64(64 - bits)).view(np.int64))


def _write_sorted(folder: str, rows: pa.Table) -> pa.Table:
    """Write a sorted bucket to a unique file, so a failed task attempt cannot corrupt the table."""
    file_name = f"rules-{uuid.uuid4().hex}.arrow"
    sorted_rows = (
        rows.select(["digest", "rule", "verdict"]).sort_by("digest").combine_chunks()
    )
    fs, path = task_file_system(f"{folder}/{file_name}")
    with fs.open_output_stream(path) as stream, pa.ipc.new_file(
        stream, sorted_rows.schema
    ) as writer:
        writer.write_table(sorted_rows)
    return pa.table({"number": rows["number"][:1], "file": [file_name]})


def _match_best_rules(
    table: DigestTable, default: str, hosts: pa.Array, paths: pa.Array
) -> pa.Array:
    """Look up all candidate keys for a batch of URLs and return each URL's longest match."""
    keys = pa.array(
        map(table.fitting_keys, hosts.to_pylist(), paths.to_pylist()),
        pa.list_(pa.string()),
    )
    flat_keys = keys.flatten()
    url_indices = pc.list_parent_indices(keys).to_numpy()
    digests = _hash_keys(table.digest_bits, flat_keys).to_numpy()
    buckets = digests % len(table.files)
    verdicts = np.full(len(flat_keys), None, object)
    for bucket in np.unique(buckets):
        if file := table.files[bucket]:
            key_indices = np.flatnonzero(buckets == bucket)
            matches, matched_verdicts = _probe(
                file, digests[key_indices], flat_keys.take(key_indices)
            )
            verdicts[key_indices[matches]] = matched_verdicts
    matches = np.flatnonzero(verdicts)
    best_matches = matches[run_start_mask(url_indices[matches])]
    match_by_url = np.full(len(keys), -1)
    match_by_url[url_indices[best_matches]] = best_matches
    take_indices = pa.array(match_by_url, mask=match_by_url < 0)
    columns = [
        flat_keys.take(take_indices),
        pa.array(verdicts, pa.string()).take(take_indices).fill_null(default),
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _probe(
    file: str, digests: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and verdicts of the keys found in the file.

    Each key is compared with every entry that shares its digest, to handle hash collisions.
    """
    with pa.memory_map(SparkFiles.get(file)) as mapped_file:
        entries = pa.ipc.open_file(mapped_file).get_batch(0)
        stored_digests = entries["digest"].to_numpy()
        starts = np.searchsorted(stored_digests, digests)
        counts = np.searchsorted(stored_digests, digests, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), counts)
        candidates = entries.take(ranges(starts, counts))
        is_match = pc.equal(candidates["rule"], keys.take(key_indices)).to_numpy(
            zero_copy_only=False
        )
        return (
            key_indices[is_match],
            candidates["verdict"].to_numpy(zero_copy_only=False)[is_match],
        )


URL_VERDICTS_SQL = f"""
WITH rules(domain, start, verdict) AS (VALUES {", ".join(map(repr, CRAWL_RULES))}),
urls AS (
    SELECT page_id, row_number() OVER () AS row_no,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""
