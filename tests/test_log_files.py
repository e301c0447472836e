import math
import os
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from matchform.plans.log import match_log_csv_roundtrip, write_match_log
from matchform.sources.tables import SchemaMismatchError, read_table
from tests.support import add_row_numbers, collect_tuples, collect_dicts, make_log_row

# Characters that need special handling in CSV, combined below into synthetic names and notes.
EDGE_CASE_STRINGS = [
    "",
    *' ,"\\\n\r\t#\x00é',
    "\N{BYTE ORDER MARK}",
    "\N{EVERGREEN TREE}",
]


def test_csv_roundtrip_preserves_edge_case_values(spark, tables, out):
    texts = {"".join(parts) for parts in product(EDGE_CASE_STRINGS, repeat=3)} | {
        None,
        "null",
        "\\N",
        "NaN",
        "word " * 50_000,
    }
    log_rows = [
        make_log_row(text or "Ash", text, notes=text, formation=text) for text in texts
    ]
    extreme_values = {
        "xg": 0.1 + 0.2,
        "xga": math.inf,
        "poss": -math.inf,
        "dist": 5e-324,
    }
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 0, 123456),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    log_rows += [
        make_log_row("Ash", "Birch", scraped_at=timestamp, **extreme_values)
        for timestamp in timestamps
    ]
    data_dir = tables(match_log=add_row_numbers(log_rows))
    loaded_rows = collect_dicts(match_log_csv_roundtrip(spark, data_dir, out), "log_id")
    assert loaded_rows == collect_dicts(
        read_table(spark, data_dir, "match_log"), "log_id"
    )


def test_csv_is_partitioned_by_season_with_header_and_overwritten_on_rerun(
    spark, tables, out, tmp_path
):
    match_log_csv_roundtrip(
        spark,
        tables(match_log=add_row_numbers([make_log_row("Ash", "Birch", season=2019)])),
        out,
    )
    df = match_log_csv_roundtrip(
        spark,
        tables(match_log=add_row_numbers([make_log_row("Ash", "Birch", xg=math.nan)])),
        out,
    )
    assert collect_tuples(df, "season", "xg") == [(2020, None)]
    [file] = (tmp_path / "out" / "match_log.csv").glob("*/*.csv")
    assert file.parent.name == "season=2020"
    assert file.read_text().startswith("log_id,comp,team,opponent,")


def test_overwriting_one_season_preserves_other_partitions(spark, tables, out):
    def write_input_log(team):
        return tables(
            match_log=add_row_numbers(
                [make_log_row(team, "Birch", season=season) for season in (2019, 2020)]
            )
        )

    write_match_log(spark, write_input_log("Ash"), out)
    original_files = os.listdir(f"{out}/match_log_by_season.parquet/season=2019")
    stored_df = write_match_log(spark, write_input_log("Elm"), out, season=2020)
    assert collect_tuples(stored_df, "season", "team") == [(2019, "Ash"), (2020, "Elm")]
    assert (
        os.listdir(f"{out}/match_log_by_season.parquet/season=2019") == original_files
    )


def test_write_match_log_raises_on_schema_mismatch(spark, sample_dir, tmp_path):
    log_df = (
        read_table(spark, sample_dir, "match_log")
        .drop("xg")
        .withColumn("gf", col("gf").cast("string"))
    )
    log_df.write.parquet(str(tmp_path / "match_log.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="gf should be int but is string; xg should be double but is absent",
    ):
        write_match_log(spark, str(tmp_path))
