"""Tests that function pickling and worker setup run once rather than in every short training job."""

import gc
import pickle
import socket

import numpy as np

from docktide.models import boosting, passes
from docktide.models.binned import Block
from docktide.models.tree_nodes import TreeParams


def test_function_is_pickled_once_across_jobs():
    class PickleSpy:
        def __reduce__(self):
            pickle_calls.append(self)
            return int, (3,)

    pickle_calls, spy = [], PickleSpy()
    cached_func = passes.PickleCachedFunction(lambda value: value + spy)
    assert [pickle.loads(pickle.dumps(cached_func))(job) for job in range(3)] == [
        3,
        4,
        5,
    ]
    assert len(pickle_calls) == 1


def test_boosting_reuses_pickled_function_across_tree_levels(spark, monkeypatch):
    def dumps_spy(func, *args):
        pickled_names.append(getattr(func, "__name__", None))
        return original_dumps(func, *args)

    pickled_names = []
    original_dumps = passes.cloudpickle.dumps
    monkeypatch.setattr(passes.cloudpickle, "dumps", dumps_spy)
    monkeypatch.setattr(
        boosting,
        "_histograms",
        passes.PickleCachedFunction(boosting._histograms.function),
    )
    block = Block(
        np.arange(8, dtype=np.uint8)[None],
        np.arange(8, dtype=np.uint32),
        np.arange(8, dtype=np.float32),
    )
    (tree,) = boosting.fit_boosted_trees(
        spark.sparkContext.parallelize([block], 2), TreeParams(1, 1, 3, 1, 42), 1, 1, 1
    )
    np.testing.assert_array_equal(tree.predict(block.bins), block.labels)
    assert pickled_names.count("_histograms") == 1


def test_prepare_worker_runs_once_and_enables_tcp_nodelay(monkeypatch):
    freeze_calls = []
    monkeypatch.setenv(passes.PREPARED_WORKER_ENV_VAR, "another process")
    monkeypatch.setattr(gc, "freeze", lambda: freeze_calls.append(True))
    closed_socket = socket.socket()
    closed_socket.close()
    with socket.socket() as unconnected_socket:
        monkeypatch.setattr(
            gc, "get_objects", lambda: [closed_socket, freeze_calls, unconnected_socket]
        )
        passes.prepare_worker()
        passes.prepare_worker()
        assert unconnected_socket.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
    assert len(freeze_calls) == 1
