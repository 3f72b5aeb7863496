"""Session sizing helpers."""

from __future__ import annotations

from strata.session import scale_conf


def test_scale_conf_sizes_partitions_to_the_input():
    small = scale_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 << 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
