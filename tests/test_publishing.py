import shutil

import pytest

from martwright.operators import checks
from martwright.operators.publishing import StagedWriteLog
from tests.support import to_multiset


@pytest.fixture
def record_of(spark, warehouse):
    """Stage and validate one mart under run ID `today`, then return a `StagedWriteLog` factory."""

    def make_log(run_id):
        return StagedWriteLog(
            warehouse.table("t.results"), run_id, [warehouse.read("t.input")]
        )

    staged_write = warehouse.table("t.mart").draft(
        warehouse.store("t.input", spark.range(2))
    )
    assert make_log("today").drafts() == {}
    make_log("today").store(
        checks.run_suite({"mart": (staged_write.read(), [checks.NotNull("id")])}),
        {"mart": staged_write},
    )
    return make_log


def test_staged_writes_are_scoped_to_their_run_and_publish_idempotently(
    record_of, warehouse
):
    assert record_of("tomorrow").drafts() == record_of(None).drafts() == {}
    for _ in range(2):
        record_of("today").drafts()["mart"].publish()
        assert to_multiset(warehouse.read("t.mart")) == to_multiset([(0,), (1,)])


@pytest.mark.parametrize("rewritten", ["t.input", "t.results"])
def test_overwriting_input_or_results_invalidates_staged_writes(
    record_of, warehouse, rewritten
):
    warehouse.store(rewritten, warehouse.read(rewritten).limit(0))
    assert record_of("today").drafts() == {}


def test_retention_cleanup_invalidates_staged_writes(record_of, warehouse):
    (folder,) = warehouse.table("t.mart").unused_folders()
    shutil.rmtree(folder)
    assert record_of("today").drafts() == {}


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs():
        return {
            path.split(".")[-2]
            for path in warehouse.store("t.rows", spark.range(2)).inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        assert write_and_get_codecs() == {"snappy"}
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
