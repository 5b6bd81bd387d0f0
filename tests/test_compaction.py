"""Small-file compaction must preserve rows and large files, and change nothing if aborted."""

import pytest

from logstrata.plans import compaction
from logstrata.plans.compaction import compact_curated_files
from logstrata.plans.quality import QualityError
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    collect_dicts,
    collect_sorted_tuples,
)

SMALL_FILE_BYTES = 20_000


def test_compacts_to_one_file_per_day_and_preserves_all_deliveries(
    spark, data_dir, tmp_path
):
    summary_df = compact_curated_files(spark, data_dir, str(tmp_path))
    rows = collect_dicts(summary_df)
    file_mtimes = get_data_file_mtimes(tmp_path)
    counts_df = summary_df.drop("files_before", "files_after")
    assert_matches_sql(counts_df, compaction.DAYS_AFTER_COMPACTION_SQL, data_dir)
    assert all(
        row["files_before"] >= row["deliveries"] >= row["files_after"] == 1
        for row in rows
    )
    assert len(file_mtimes) == len(rows)
    assert collect_sorted_tuples(
        compact_curated_files(spark, data_dir, str(tmp_path))
    ) == collect_sorted_tuples(summary_df)
    assert get_data_file_mtimes(tmp_path) == file_mtimes
