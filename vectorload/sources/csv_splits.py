"""Parallel reader for CSV files whose quoted fields may span lines.

Whether a line starts a record depends on every quote before it, which is why Spark reads such a file
in a single task. Here each split is first scanned for its line count and its final quote state under
both possible initial states (outside or inside quotes). A prefix scan over these summaries gives
each split its actual initial state. Each split then reads the records that start in it, continuing
past its boundary to finish the last one. Only the summaries and the headers are shuffled.

A quote opens a quoted field only at the start of the field, so a stray quote corrupts only its own
record.
"""

from __future__ import annotations

import codecs
import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorload.storage import Scratch, arrow_location

SPLIT_BYTES = 64 << 20
# An unclosed quote turns the rest of the file into one malformed record. Truncate it near this size.
MAX_RECORD_BYTES = 128 << 20

_BLOCK_BYTES = 1 << 20
# Estimated cost of opening a file, in bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 20
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)\z"
_FILE_END = 2**63 - 1

# _UNCLOSED_QUOTE_PATTERNS match a line that ends inside a quoted field. The first applies to lines
# that start outside quotes, the second to lines that start inside.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
_CLOSED_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?:[^",][^,]*)?'
_FIELDS_PATTERN = rf'(?:(?:"{_CLOSED_QUOTE_PATTERN}|[^",][^,]*)?,)*'
_UNCLOSED_QUOTE_PATTERNS = (
    rf'\A{_FIELDS_PATTERN}"{_QUOTED_CONTENT_PATTERN}\z',
    rf'\A(?:{_CLOSED_QUOTE_PATTERN},{_FIELDS_PATTERN}")?{_QUOTED_CONTENT_PATTERN}\z',
)

_SUMMARY_SCHEMA = """file_id string, location string, first long, end long,
    n_lines long, from_outside long, from_inside long, header binary"""


def plan_splits(
    files: DataFrame,
    scratch: Scratch,
    multi_line: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Plan the input splits for a manifest's ``files``, attaching the file's ``header`` to each.

    Compressed files are not split. If ``multi_line`` is false, every line break ends a record.
    """
    size = F.col("file_bytes")
    step = F.when(F.col("file_id").rlike(_COMPRESSED_SUFFIX_PATTERN), size).otherwise(
        split_bytes
    )
    starts = F.sequence(F.lit(0), size - 1, step)
    split_starts = files.filter(size > 0).withColumn("first", F.explode(starts))
    end = F.when(F.col("first") + step < size, F.col("first") + step).otherwise(
        _FILE_END
    )
    splits = split_starts.select("file_id", "location", "first", end.alias("end"))
    n_tasks = _task_count(files, split_bytes)
    summarise = functools.partial(_summarise_splits, multi_line)
    summaries = scratch.save(
        splits.repartition(n_tasks).mapInArrow(summarise, _SUMMARY_SCHEMA)
    )

    # Each split either resets the quote state to a fixed value, preserves it, or flips it.
    file_window = Window.partitionBy("file_id").orderBy("first")
    resets_state = F.expr("from_outside = from_inside")
    flips_state = F.expr("from_outside > from_inside")
    with_flips = summaries.withColumn(
        "flips", F.count_if(flips_state).over(file_window)
    )
    last_reset = F.last(
        F.when(resets_state, F.col("from_outside") + F.col("flips")), True
    ).over(file_window)
    with_state = with_flips.withColumn(
        "ends_inside", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1
    )
    planned = with_state.select(
        *splits.columns,
        F.lag("ends_inside", 1, False).over(file_window).alias("is_inside"),
        (F.sum("n_lines").over(file_window) - F.col("n_lines") + 1).alias("line_no"),
        F.lit(multi_line).alias("multi_line"),
        F.first("header").over(file_window).cast("string").alias("header"),
    )
    return planned.repartition(n_tasks)


def read_records(splits: DataFrame, *extra_columns: str) -> DataFrame:
    """Read the records in ``splits`` as file_id, line_no and line_text.

    line_no is the record's first line, counting the header as line 1. ``extra_columns`` are copied
    from each split to its records.
    """
    kept_columns = ["file_id", *extra_columns]
    schema = splits.select(
        *kept_columns, "line_no", F.lit(None).cast("binary").alias("line_text")
    ).schema
    records = splits.mapInArrow(
        functools.partial(_read, kept_columns), schema.toNullable()
    )
    return records.withColumn("line_text", F.col("line_text").cast("string"))


def _task_count(files: DataFrame, split_bytes: int) -> int:
    n_files, n_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("file_bytes"))
    ).first()
    n_splits = n_files + n_bytes // split_bytes
    tasks_by_size = math.ceil((n_bytes + n_files * _FILE_OPEN_COST_BYTES) / SPLIT_BYTES)
    n_tasks = min(
        n_splits, max(tasks_by_size, files.sparkSession.sparkContext.defaultParallelism)
    )
    return max(n_tasks, 1)


def _summarise_splits(
    multi_line: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        n_lines = 0
        is_inside = np.array([[False], [True]])
        for lines, line_offsets in _read_line_blocks(split["location"], split["first"]):
            n_in_split = np.searchsorted(line_offsets[:-1], split["end"]).item()
            if n_in_split:
                is_inside = _in_quotes_after_lines(
                    lines[:n_in_split], is_inside, multi_line
                )[:, -1:]
            n_lines += n_in_split
            if line_offsets[-1] >= split["end"]:
                break
        header = b""
        if not split["first"]:
            _, texts = next(
                _read_split_records(split["location"], 0, 1, False, 1, multi_line),
                (0, None),
            )
            header = texts[0].as_py() if texts else b""
        summary = [
            *split.values(),
            n_lines,
            *is_inside.ravel().astype(int).tolist(),
            header,
        ]
        names = [*split, "n_lines", "from_outside", "from_inside", "header"]
        yield pa.record_batch([[value] for value in summary], names)


def _read(
    kept: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.select(
            ["location", "first", "end", "is_inside", "line_no", "multi_line"]
        )
        for row_index, split in enumerate(splits.to_pylist()):
            for line_numbers, texts in _read_split_records(**split):
                metadata = batch.select(kept).take(np.full(len(texts), row_index))
                yield metadata.append_column("line_no", line_numbers).append_column(
                    "line_text", texts
                )


def _read_split_records(
    location: str, first: int, end: int, is_inside: bool, line_no: int, multi_line: bool
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the line numbers and text of records that start in the byte range ``[first, end)``."""
    # Buffer the last record of each block, since it may continue in the next block.
    pending_line_no, pending_text = None, bytearray()
    for lines, line_offsets in _read_line_blocks(location, first):
        in_quotes = _in_quotes_after_lines(lines, is_inside, multi_line)
        record_starts = np.flatnonzero(~np.append(is_inside, in_quotes[:-1]))
        grouped = pa.ListArray.from_arrays(
            np.concatenate([[0], record_starts, [len(lines)]]), lines
        )
        texts = pc.binary_join(grouped, b"")
        if pending_line_no and len(pending_text) < MAX_RECORD_BYTES:
            pending_text += texts[0].as_py()
        if pending_line_no and len(record_starts):
            yield pa.array([pending_line_no]), _strip_line_endings(
                pa.array([bytes(pending_text)])
            )
            pending_line_no = None
        starts_in_split = record_starts[line_offsets[record_starts] < end]
        if len(starts_in_split) == len(record_starts) > 0:
            pending_line_no = line_no + starts_in_split[-1].item()
            pending_text = bytearray(texts[-1].as_py())
            starts_in_split = starts_in_split[:-1]
        if len(starts_in_split):
            yield pa.array(line_no + starts_in_split), _strip_line_endings(
                texts.slice(1, len(starts_in_split))
            )
        is_inside = in_quotes[-1]
        line_no = line_no + len(lines)
        if not pending_line_no and line_offsets[-1] >= end:
            break
    if pending_line_no:
        yield pa.array([pending_line_no]), _strip_line_endings(
            pa.array([bytes(pending_text)])
        )


def _read_line_blocks(
    location: str, first: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of lines that start at or after byte ``first``, with their byte offsets.

    The offsets are the start of each line, followed by the end of the last line.
    """
    file_system, path = arrow_location(location)
    position = max(first - 1, 0)
    remainder = b""
    is_eof = False
    with (file_system.open_input_file if first else file_system.open_input_stream)(
        path
    ) as file:
        if first:
            file.seek(position)
        while not is_eof:
            content = remainder + file.read(max(_BLOCK_BYTES, len(remainder)))
            is_eof = len(content) == len(remainder)
            line_ends = (
                np.flatnonzero(np.frombuffer(content, np.uint8) == ord("\n")) + 1
            )
            bounds = np.unique([0, len(content)]) if is_eof else np.append(0, line_ends)
            valid_bounds = bounds[position + bounds >= first]
            if len(valid_bounds) > 1:
                offsets = valid_bounds.astype(np.int32)
                if position + valid_bounds[0] == 0 and content.startswith(
                    codecs.BOM_UTF8
                ):
                    offsets[0] = len(codecs.BOM_UTF8)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
                yield pa.Array.from_buffers(
                    pa.binary(), len(valid_bounds) - 1, buffers
                ), position + valid_bounds
            position, remainder = position + bounds[-1].item(), content[bounds[-1] :]


def _in_quotes_after_lines(
    lines: pa.Array, is_inside: bool | np.ndarray, multi_line: bool
) -> np.ndarray:
    """Return whether each line ends inside a quoted field, given the initial state ``is_inside``."""
    from_outside, from_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        & multi_line
        for pattern in _UNCLOSED_QUOTE_PATTERNS
    )
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, range(len(lines)), -1)
    )
    return (
        np.where(reset_index < 0, is_inside, (from_outside ^ flip_parity)[reset_index])
        ^ flip_parity
    )


def _strip_line_endings(texts: pa.Array) -> pa.Array:
    without_lf = pc.if_else(
        pc.ends_with(texts, "\n"), pc.binary_slice(texts, 0, -1), texts
    )
    return pc.if_else(
        pc.ends_with(texts, "\r\n"), pc.binary_slice(texts, 0, -2), without_lf
    )
