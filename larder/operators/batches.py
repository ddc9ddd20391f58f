"""Arrow batch coalescing for map-side pre-aggregation."""

from collections.abc import Iterator

import pyarrow as pa

from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 32 * 2**20


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into chunks large enough for effective pre-aggregation, with bounded memory use."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
