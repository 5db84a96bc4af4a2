"""Stage jobs against their equivalent SQL, run by DuckDB over the same tables."""

import duckdb
import pytest

from claimflow.plans import stages

CASES = {
    "strip_whitespace": (stages.stripped_text_cells, stages.STRIPPED_TEXT_CELLS_SQL, ["sheet_cells"]),
    "serial_to_timestamp": (stages.serial_dates, stages.SERIAL_DATES_SQL, ["sheet_cells"]),
    "mail_time_parse": (stages.parsed_mail_times, stages.PARSED_MAIL_TIMES_SQL, ["mail_log"]),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_matches_sql(spark, data_root, name, folder):
    job, sql, tables = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    cols = got.columns
    def norm(v):
        if v is None:
            return ""
        return str(v + 0.0) if isinstance(v, float) else str(v)

    def key(row):
        return tuple(norm(v) for v in row)

    assert sorted(map(key, [tuple(r[c] for c in cols) for r in got.collect()])) == sorted(map(key, want))
