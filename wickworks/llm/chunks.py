"""Running numpy and Arrow code on pieces of a partition that are small enough to bound a task's memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 * 2**20

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Apply ``work`` to the batches of each partition. It yields columns by name."""
    declared = StructType.fromDDL(schema)
    layout = to_arrow_schema(declared)

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, layout)

    return rows.mapInArrow(run, declared)


def map_chunks(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to runs of whole rows that hold about ``chunk_bytes`` in their column ``text``."""

    def by_chunk(batches: Batches) -> Iterator[Mapping]:
        for batch in batches:
            for piece in chunk_slices(batch["text"], chunk_bytes):
                yield work(batch[piece])

    return map_partitions(rows, by_chunk, schema)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut an array of texts into runs of about ``chunk_bytes``, none of them empty."""
    return slice_by_size(pc.binary_length(values).to_numpy(), chunk_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into runs whose sizes, apart from the first of each run, add up to less than ``limit``."""
    cuts = [
        *np.flatnonzero(
            mark_run_starts(np.cumsum(sizes, dtype=np.int64) // limit)
        ).tolist(),
        len(sizes),
    ]
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Recut batches that are sorted by a numeric ``key``, so that no key's rows lie in two of them."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        held = [batch[last_group:]]
        if last_group:
            yield batch[:last_group]
    yield from held


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, without a copy, and the offsets of their borders."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ, in any column, from the row before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each element's run, and its position in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - (np.cumsum(lengths) - lengths)[run]


def dictionary_encode_words(
    values: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space. Gives each word's text and code, and the distinct words by code."""
    pieces = pc.ascii_split_whitespace(values)
    words = pc.list_flatten(pieces)
    real = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(real).dictionary_encode()
    return (
        pc.list_parent_indices(pieces).filter(real).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
