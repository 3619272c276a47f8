import pytest

from onwing.models import neighbours
from tests.support import collect_column, list_shuffle_files, size_limits


def make_points_with_duplicates(spark):
    """Build a DataFrame where the first 40 rows share two feature vectors and the rest are unique."""
    feature_exprs = ", ".join(
        f"double(xxhash64(IF(id < 40, id % 2, id), {axis}))" for axis in range(15)
    )
    return spark.range(5000).selectExpr(
        "id AS reading_id", "id % 9 AS rul", f"array({feature_exprs}) AS inputs"
    )


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_deduplication_keeps_lowest_ids_per_point(spark, broadcast_rows):
    with size_limits(spark, task_rows=32_768, broadcast_rows=broadcast_rows):
        deduplicated_df = neighbours._drop_excess_duplicates(
            make_points_with_duplicates(spark), 5
        )
    assert collect_column(deduplicated_df, "reading_id") == [
        *range(10),
        *range(40, 5000),
    ]


def test_deduplication_shuffles_full_rows_only_for_points_with_excess_duplicates(spark):
    files_before = list_shuffle_files(spark)
    deduplicated_df = neighbours._drop_excess_duplicates(
        make_points_with_duplicates(spark), 5
    )
    assert len(deduplicated_df.collect()) == 4970
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 40 * 5000
    )
