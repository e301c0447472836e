"""Parse match workbook sheets into typed log rows and build a per-file data quality report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    rint,
    when,
)

from matchform.columns import RAW_LOG_COLUMNS
from matchform.functions.numbers import finite
from matchform.functions.parsing import parse_decimal
from matchform.sources.schemas import HEADERS
from matchform.sources.workbooks import HEADER_ROW, parse_sheet_rows

# Deduplication order for versions of a match: latest save time, then last file name, then highest row number.
SAVE_ORDER = ("saved_at", "file_name", "row_no")

# Workbook headers required by the feature job.
REQUIRED_HEADERS = "Date Time Comp Round Venue Result GF GA Opponent xG xGA Poss Sh SoT Dist Season Team".split()

_LOG_HEADERS = [HEADERS[name][0] for name in RAW_LOG_COLUMNS]


def extract_log_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Extract the match log columns from each workbook, as input for the other functions in this module."""
    return parse_sheet_rows(workbooks, _LOG_HEADERS)


def _cell_value(index: int, data_type: str) -> Column:
    text = get("texts", index)
    is_number = get("is_number", index)
    if data_type == "string":
        return text
    return when(is_number, text.try_cast("double")).when(
        ~is_number, parse_decimal(text)
    )


def _validate_number(name: str, data_type: str) -> Column:
    number = col(name)
    return (
        when(number == rint(number), number.try_cast("int"))
        if data_type == "int"
        else finite(number)
    )


def parse_log_rows(sheet_rows: DataFrame) -> DataFrame:
    """Parse the data rows of each sheet into typed columns. Missing columns and type mismatches become null."""
    types = {name: HEADERS[name][1] for name in RAW_LOG_COLUMNS}
    columns = [
        _cell_value(index, types[name]).alias(name)
        for index, name in enumerate(RAW_LOG_COLUMNS)
    ]
    numeric_columns = {
        name: _validate_number(name, data_type)
        for name, data_type in types.items()
        if data_type != "string"
    }
    return (
        sheet_rows.filter(col("row_no") > HEADER_ROW)
        .select(*SAVE_ORDER, *columns)
        .withColumns(numeric_columns)
    )


def get_unreadable_files(sheet_rows: DataFrame) -> DataFrame:
    """Return the files that are not valid workbooks, with the error raised when opening each one."""
    return sheet_rows.filter(isnotnull("error")).select(
        "file_name", "saved_at", "error"
    )


def build_file_report(sheet_rows: DataFrame) -> DataFrame:
    """Report each file's status, missing required headers and data row count."""
    is_header = col("row_no") == HEADER_ROW

    def header_if_missing(header: str) -> Column:
        is_present = bool_or(
            is_header & isnotnull(get("texts", _LOG_HEADERS.index(header)))
        )
        return when(~is_present, header)

    is_readable = count("error") == 0
    file_stats = sheet_rows.groupBy("file_name").agg(
        when(
            is_readable, concat_ws(",", *map(header_if_missing, REQUIRED_HEADERS))
        ).alias("missing_headers"),
        when(is_readable, count_if(col("row_no") > HEADER_ROW)).alias("n_rows"),
    )
    status = (
        when(isnull("n_rows"), "unreadable")
        .when(col("missing_headers") != "", "missing_columns")
        .when(col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_name", status.alias("status"), "missing_headers", "n_rows"
    )
