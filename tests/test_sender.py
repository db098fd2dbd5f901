import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from vectorload import Client, DeliveryError
from vectorload.options import Connection, LoadOptions
from vectorload.sinks import delivery, sender
from vectorload.sinks.client import get_object_ids


class ScriptedClient(Client):
    """Fake client that replays responses in order, then accepts all objects.

    Each response is either the IDs to reject or an exception to raise.
    """

    def __init__(self, *responses):
        super().__init__(Connection(), 1)
        self.answers = list(responses)
        self.requests = []
        self.traces = []
        self.events = []

    def get_class(self, name):
        return None

    def send(self, objects, consistency_level):
        self.requests.append("".join(get_object_ids(objects)))
        self.traces.append(objects["trace"].to_pylist())
        response = self.answers.pop(0) if self.answers else ""
        if isinstance(response, Exception):
            raise response
        return {object_id: f"no {object_id}" for object_id in response}

    def finish(self):
        self.events.append("finish")

    def close(self):
        self.events.append("close")


def make_record_batches(ids, groups=None, length=4):
    batch = pa.record_batch(
        {
            "object_id": pa.array(list(ids), pa.string()),
            "trace": pa.array(range(len(ids)), pa.int64()),
            "request_group": pa.array(groups or [0] * len(ids), pa.int64()),
        }
    )
    return [batch.slice(start, length) for start in range(0, len(ids) + 1, length)]


def send(client, batches, size=3, retries=2, stop=False, fail=False):
    batch_sender = sender.Sender(
        lambda: client, 1, size, retries, 1.5, None, stop, fail
    )
    return [receipt for batch in batch_sender(batches) for receipt in batch.to_pylist()]


@pytest.fixture
def pauses(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(sender.time, "sleep", sleep_durations.append)
    return sleep_durations


@settings(deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 2), st.sampled_from("abcdefg")), max_size=60
    ),
    size=st.integers(1, 8),
    length=st.integers(1, 20),
)
def test_batching_matches_reference_implementation(rows, size, length):
    rows = sorted(rows, key=lambda row: row[0])
    expected, position_by_id = [], {}
    for position, (group, object_id) in enumerate(rows):
        position_by_id[object_id] = position
        if (
            len(position_by_id) == size
            or position + 1 == len(rows)
            or rows[position + 1][0] != group
        ):
            expected.append(sorted(position_by_id.values()))
            position_by_id = {}
    client = ScriptedClient()
    receipts = send(
        client,
        make_record_batches([r[1] for r in rows], [r[0] for r in rows], length),
        size,
    )
    assert client.traces == expected
    assert sorted(receipt["trace"] for receipt in receipts) == list(range(len(rows)))


@pytest.mark.parametrize(
    ("count", "sizes"), [(2, [2]), (3, [3]), (4, [3, 1]), (6, [3, 3])]
)
def test_flushes_final_batch_only_if_non_empty(count, sizes):
    client = ScriptedClient()
    send(client, make_record_batches("abcdef"[:count]))
    assert list(map(len, client.requests)) == sizes
    assert client.events == ["finish", "close"]


def test_empty_partition_does_not_open_connection():
    client = ScriptedClient()
    assert send(client, make_record_batches("")) == [] and client.events == []


def test_retries_failed_requests_with_backoff_and_per_batch_limit(pauses):
    error = ConnectionError("down")
    client = ScriptedClient(error, error, "", error, error, error)
    receipts = send(client, make_record_batches("abcdefg"))
    assert client.requests == ["abc"] * 3 + ["def"] * 3 + ["g"]
    assert pauses == [1.5] * 4
    assert [(r["outcome"], r["paused"]) for r in receipts if r["object_id"] == "d"] == [
        ("request_error", True),
        ("request_error", True),
        ("request_error", False),
    ]


def test_retries_only_rejected_objects_without_backoff(pauses):
    client = ScriptedClient("ac", "c")
    receipts = send(client, make_record_batches("abc"))
    assert (client.requests, pauses) == (["abc", "ac", "c"], [])
    successful_attempts = {
        r["object_id"]: r["attempt_no"] for r in receipts if r["outcome"] == "ok"
    }
    assert successful_attempts == {"b": 1, "a": 2, "c": 3}


def test_request_and_object_errors_share_retry_limit(pauses):
    client = ScriptedClient("bc", TimeoutError(), "c")
    send(client, make_record_batches("abcd"))
    assert (client.requests, pauses) == (["abc", "bc", "bc", "d"], [1.5])


def test_retry_exhaustion_fails_task_and_reports_ids_and_errors():
    client = ScriptedClient("", "df")
    with pytest.raises(
        DeliveryError, match=r"no d \(ids \['d'\]\); no f \(ids \['f'\]\)"
    ):
        send(client, make_record_batches("abcdefghi"), retries=0, stop=True, fail=True)
    assert client.requests == ["abc", "def"]
    assert client.events == ["finish", "close"]


def test_unexpected_client_exception_is_not_retried():
    client = ScriptedClient(KeyError("bug"))
    with pytest.raises(KeyError):
        send(client, make_record_batches("abc"))
    assert client.requests == ["abc"]


def test_interrupted_task_closes_client_without_calling_finish():
    def yield_batches_then_fail():
        yield from make_record_batches("abcdefgh")
        raise EOFError

    client = ScriptedClient()
    with pytest.raises(EOFError):
        send(client, yield_batches_then_fail())
    assert client.events == ["close"]


def test_pickled_sender_runs_without_library_installed(tmp_path):
    delivery.register_pickle_by_value()
    batch_sender = delivery.make_sender(
        LoadOptions.of(className="Note", path=str(tmp_path)), 1
    )
    script = (
        "import pickle, sys; sys.modules['vectorload'] = None;"
        "assert pickle.load(sys.stdin.buffer).connect().get_class('Note') is None"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(batch_sender),
        check=True,
    )
