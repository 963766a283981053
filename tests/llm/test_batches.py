import threading
import time

import pytest

from riskloom.llm import batches


@pytest.fixture(autouse=True)
def impatient(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.001)
    monkeypatch.setattr(batches, "MAX_BATCHES_AHEAD", 3)


def test_prefetches_up_to_limit_while_consumer_is_stalled():
    fetched, limit_reached = [], threading.Event()

    def generate_batches():
        for batch_id in range(10):
            fetched.append(batch_id)
            if batch_id == 3:
                limit_reached.set()
            yield batch_id

    results = batches.map_with_prefetch(str, generate_batches())
    assert next(results) == "0"
    assert limit_reached.wait(10)
    time.sleep(0.05)
    assert fetched == [0, 1, 2, 3]
    assert "".join(results) == "123456789"


def test_prefetch_error_propagates_to_consumer():
    error_triggered = threading.Event()

    def generate_batches():
        yield 0
        error_triggered.set()
        raise EOFError

    results = batches.map_with_prefetch(str, generate_batches())
    assert next(results) == "0" and error_triggered.wait(10)
    with pytest.raises(EOFError):
        next(results)
