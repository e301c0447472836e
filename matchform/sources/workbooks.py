"""Parses saved match workbooks into a single DataFrame of sheet rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.runtime import repartition_for_parallelism
from matchform.sources import sheet
from matchform.sources.folders import read_folder

# Pickle the parser module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sheet)

HEADER_ROW = 1

_SHEET_ROWS_SCHEMA = """
    file_name string, saved_at timestamp_ntz, row_no int, texts array<string>, is_number array<boolean>, error string
"""


def read_workbook_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.xlsx`` files as a ``workbooks`` table, using the modification time as ``saved_at``."""
    return read_folder(spark, input_dir, ".xlsx").select(
        substring_index("name", "/", -1).alias("file_name"),
        col("modified").alias("saved_at"),
        col("content").alias("xlsx"),
    )


def parse_sheet_rows(workbooks: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return one record per non-empty row of each workbook's first sheet, with cells in ``headers`` order.

    Every file produces a ``HEADER_ROW``. For an unreadable file it is the only row, and ``error`` holds the reason.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SHEET_ROWS_SCHEMA))

    def to_record_batch(
        metadata: dict, rows: dict[int, list[sheet.Cell]], error: str | None
    ) -> pa.RecordBatch:
        columns = {
            name: [value] * len(rows)
            for name, value in {**metadata, "error": error}.items()
        }
        columns["row_no"] = list(rows)
        columns["texts"] = [[text for text, _ in cells] for cells in rows.values()]
        columns["is_number"] = [
            [is_number for _, is_number in cells] for cells in rows.values()
        ]
        return pa.RecordBatch.from_pydict(columns, arrow_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook in (record for batch in batches for record in batch.to_pylist()):
            content = workbook.pop("xlsx") or b""
            try:
                parsed_batch = to_record_batch(
                    workbook, sheet.read_first_sheet(content, headers), None
                )
            except MemoryError:
                raise
            except Exception as exc:
                # Catch broadly: a corrupt file can raise ZIP, decompression, XML parsing or lookup errors.
                parsed_batch = to_record_batch(
                    workbook, {HEADER_ROW: []}, f"{type(exc).__name__}: {exc}"
                )
            yield parsed_batch

    return repartition_for_parallelism(
        workbooks.select("file_name", "saved_at", "xlsx"), "file_name"
    ).mapInArrow(parse_batches, _SHEET_ROWS_SCHEMA)
