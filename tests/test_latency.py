"""Tests for the fixed per-task overhead of computing block histograms."""

import gc
import socket
from contextlib import suppress

from deedmark.ml.blocks import histograms
from deedmark.sources.shipping import ship_package


def test_histogram_worker_sets_tcp_nodelay_and_freezes_gc(spark):
    def probe_worker(_):
        list(histograms([], []))
        n_nagle_sockets = 0
        for fd in range(64 if hasattr(socket, "TCP_QUICKACK") else 0):
            with suppress(OSError), socket.fromfd(
                fd, socket.AF_INET, socket.SOCK_STREAM
            ) as sock:
                n_nagle_sockets += not sock.getsockopt(
                    socket.IPPROTO_TCP, socket.TCP_NODELAY
                )
        yield n_nagle_sockets, gc.get_freeze_count() > 10_000

    ship_package(spark)
    assert (
        spark.sparkContext.parallelize([], 2).mapPartitions(probe_worker).collect()
        == [(0, True)] * 2
    )
