"""Store-backed jobs (Silver appends, Gold per batch, catalog) against their expected-result SQL."""

from __future__ import annotations

import pytest

from ridecell.plans import storage
from tests.oracle import assert_same

CASES = [
    (storage.read_batch_file, storage.READ_BATCH_FILE_SQL),
    (storage.count_bronze_files, storage.COUNT_BRONZE_FILES_SQL),
    (storage.silver_append_all_batches, storage.SILVER_APPEND_ALL_BATCHES_SQL),
    (storage.silver_month_slice, storage.SILVER_MONTH_SLICE_SQL),
    (storage.silver_partition_counts, storage.SILVER_PARTITION_COUNTS_SQL),
    (storage.gold_from_batch, storage.GOLD_FROM_BATCH_SQL),
    (storage.gold_after_all_batches, storage.GOLD_AFTER_ALL_BATCHES_SQL),
    (storage.register_catalog_tables, storage.REGISTER_CATALOG_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), tables_odd, sql)
