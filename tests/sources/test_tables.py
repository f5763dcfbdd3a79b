"""Tests for repartitioning small tables across the available cores."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import physical_plan
from txflow.sources.tables import read_table_repartitioned


@pytest.mark.parametrize(("rows_per_group", "shuffled"), [(4000, True), (20, False)])
def test_repartitions_only_tables_with_few_row_groups(
    spark, configure, tmp_path, rows_per_group, shuffled
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("one task keeps half of these cores busy")
    configure({"spark.sql.files.openCostInBytes": 1})
    rng = random.Random(9)
    documents = pa.table({"text": [rng.randbytes(300).hex() for _ in range(4000)]})
    pq.write_table(
        documents, tmp_path / "documents.parquet", row_group_size=rows_per_group
    )

    df = read_table_repartitioned(spark, str(tmp_path), "documents")
    assert ("Exchange" in physical_plan(df)) == shuffled
    assert df.count() == 4000
