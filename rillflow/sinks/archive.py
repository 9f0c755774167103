"""Write rows to archive files (see ``rillflow.sources.archive`` for the format)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rillflow.sources.archive import MARKER_BYTES, SIGNATURE, SIZE_BYTES, SUFFIX, open_store


def write_archive(df: DataFrame, path: str) -> int:
    """Add ``df`` to the archive at ``path``, one file per task; returns the number of rows.

    A file gets its name once it is complete. A task that is run again writes the same file anew.
    """
    run = uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder)
        name = f"{run}-{TaskContext.get().partitionId():06d}"
        draft = f"{folder}/_{name}-{uuid.uuid4().hex}"
        marker, rows = os.urandom(MARKER_BYTES), 0
        with store.open_output_stream(draft) as file:
            file.write(SIGNATURE + marker)
            for batch in batches:
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch)
                body = block.getvalue()
                file.write(marker + body.size.to_bytes(SIZE_BYTES, "little"))
                file.write(body)
                rows += batch.num_rows
        store.move(draft, f"{folder}/{name}{SUFFIX}")
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    return df.mapInArrow(write, "rows long").agg({"rows": "sum"}).first()[0] or 0
