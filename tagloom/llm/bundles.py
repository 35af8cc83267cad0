"""Pack small records with the same route (partition key) into one binary value to shuffle fewer rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.sorting import runs, stable_argsort

BUNDLE_SCHEMA = "route bigint, records binary"
# Messages are bundles that include the sender's route, so that responses can be routed back.
MESSAGE_SCHEMA = f"{BUNDLE_SCHEMA}, sender bigint"


def bundle_by_route(routes: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `BUNDLE_SCHEMA` row per route, preserving their order. Routes must be non-negative."""
    order = stable_argsort(routes)
    run_starts, sizes = runs(routes[order])
    bundles = pack_records(records.take(order), sizes)
    return pa.record_batch(
        {"route": routes[order[run_starts]].astype(np.int64), "records": bundles}
    )


def encode_messages(
    group: pa.Table, routes: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Encode records as `MESSAGE_SCHEMA` rows. The sender is the `route` shared by all rows of `group`."""
    bundles = pa.table(bundle_by_route(routes, records))
    return bundles.append_column(
        "sender", pa.repeat(group["route"][0].as_py(), len(bundles))
    )


def decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into parallel arrays of senders and records."""
    sizes = pc.binary_length(messages["records"]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(messages["sender"].to_numpy(), sizes), unpacked(
        messages["records"], dtype
    )


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize records into binary values, where value i holds the next `sizes[i]` records."""
    offsets = np.append(0, np.cumsum(sizes)) * records.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(records).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpacked(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize binary `values` into a single concatenated array of records."""
    return np.frombuffer(bytearray().join(values.to_numpy(zero_copy_only=False)), dtype)


def as_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from `fields`. The first field must be an array and determines the length."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
