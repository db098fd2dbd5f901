import inspect
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.jobs.odd_rows import EDGE_CASE_ROWS
from vectorload import storage


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory) -> str:
    """The sample tables with the odd rows added, each as a folder of two files."""
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        (table := folder / f"{name}.parquet").mkdir()
        pq.write_table(sample, table / "sample.parquet")
        pq.write_table(pa.Table.from_pylist(rows, sample.schema), table / "odd.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def runs(spark, tables, tmp_path_factory):
    """Runs a job once per session, and gives its result and its work folder.

    Micro-batches are kept smaller than the messages, which therefore come in two.
    """
    done = {}
    limit = storage.size(spark, f"{tables}/topic_messages.parquet") * 2 // 3

    def run(job):
        if job not in done:
            work = tmp_path_factory.mktemp(job.__name__)
            writes = "work_dir" in inspect.signature(job).parameters
            with mock.patch(
                "vectorload.jobs.tables.micro_batch_bytes", return_value=limit
            ):
                done[job] = job(spark, tables, *([str(work)] if writes else [])), work
        return done[job]

    return run
