"""Fault injection for table writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql.readwriter import DataFrameWriter


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Make writes to ``table`` fail, leaving data files without a ``_SUCCESS`` marker."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        if Path(path).parent.stem != table:
            return original_write(writer, path)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise OSError(f"Made-up failure while writing {table}.")

    with patch.object(DataFrameWriter, "parquet", write_and_fail):
        yield
