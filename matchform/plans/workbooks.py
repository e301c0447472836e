"""Jobs that process match workbooks from the ``workbooks`` table or the ``.xlsx`` files in ``workbooks_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import workbook_log
from matchform.plans.features import store_features
from matchform.runtime import materialize
from matchform.sources.tables import OutputFolder, read_table
from matchform.sources.workbooks import read_workbook_folder


def _load_sheet_rows(
    spark: SparkSession, data_dir: str, workbooks_dir: str | None
) -> DataFrame:
    files = (
        read_workbook_folder(spark, workbooks_dir)
        if workbooks_dir
        else read_table(spark, data_dir, "workbooks")
    )
    return workbook_log.extract_log_sheet_rows(files)


def _write_workbook_tables(sheet_rows: DataFrame, out: OutputFolder) -> DataFrame:
    df = materialize(sheet_rows)
    tables = {
        "workbook_log": workbook_log.parse_log_rows(df),
        "unreadable_workbooks": workbook_log.get_unreadable_files(df),
    }
    return out.write_all(tables)["workbook_log"]


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbooks_dir: str | None = None,
) -> DataFrame:
    """Load workbooks with varying schemas into one typed table. Writes ``workbook_log`` and ``unreadable_workbooks``."""
    return _write_workbook_tables(
        _load_sheet_rows(spark, data_dir, workbooks_dir),
        OutputFolder(spark, output_dir),
    ).drop("saved_at")


def workbook_audit(
    spark: SparkSession, data_dir: str, *, workbooks_dir: str | None = None
) -> DataFrame:
    """Report whether each workbook is readable, has the columns required by the feature job, and contains data rows."""
    return workbook_log.build_file_report(
        _load_sheet_rows(spark, data_dir, workbooks_dir)
    )


def workbooks_to_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    workbooks_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the model table from workbooks. Writes the same outputs as ``ingest_workbooks`` and ``match_features``."""
    out = OutputFolder(spark, output_dir)
    log = _write_workbook_tables(_load_sheet_rows(spark, data_dir, workbooks_dir), out)
    return store_features(log, data_dir, out, workbook_log.SAVE_ORDER, strict)
