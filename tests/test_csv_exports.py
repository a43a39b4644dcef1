"""CSV files with quotes, commas and line breaks, imported and written."""

import csv
import os

import pandas as pd
import pytest

from compare import compare
from risklens.plans.cleaning import import_csv_exports
from risklens.plans.stages import cleaned
from risklens.sources.exports import EXPORTS, read_csv_text
from risklens.sources.sinks import write_csv

# Made-up texts that a careless reader or writer breaks.
HARD = ['Road "A", north', "two\nlines", 'ends with a quote"', '"', 'back\\slash, "and quote\\"', " blanks kept ", "a,b"]


def delivered(table, name):
    """``table`` with the headers of a delivered file."""
    titles = {"sr_no": "Sr. No.", "mp": "Hon'ble Members of Parliament"}
    return table.rename(columns={c: titles.get(c, c.replace("_", " ").title() + (" ( ₹ )" if c in EXPORTS[name].money else ""))
                                 for c in table.columns})


@pytest.fixture(scope="module")
def folder(sf0001, tmp_path_factory):
    """The stored exports as CSV files, with hard texts among the works."""
    folder = tmp_path_factory.mktemp("delivered")
    for name, spec in EXPORTS.items():
        table = pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))[list(spec.columns)]
        if "work" in table:
            table.loc[:len(HARD) - 1, "work"] = HARD
        table.to_parquet(folder / f"{name}.parquet", coerce_timestamps="us")
        delivered(table, name).to_csv(folder / f"{name}.csv", index=False, quoting=csv.QUOTE_ALL, encoding="utf-8-sig")
    return folder


def test_imported_tables_equal_the_cleaned_ones(spark, folder, tmp_path):
    report = {r.dataset: r for r in import_csv_exports(spark, str(folder), str(tmp_path)).collect()}
    assert list(report) == list(EXPORTS)
    for name, spec in EXPORTS.items():
        want, found = cleaned(spark, str(folder), name), spark.read.parquet(str(tmp_path / f"{name}_clean"))
        rows = [tuple(r) for r in want.collect()]
        assert found.dtypes == want.dtypes and compare(found.collect(), rows, want.columns) == []
        r, amounts = report[name], [x[want.columns.index(spec.money[0])] for x in rows]
        assert r.rows_read == len(pd.read_parquet(folder / f"{name}.parquet")) == r.rows_loaded + r.summary_rows
        assert r.rows_loaded == len(rows) and r.amount == pytest.approx(sum(a for a in amounts if a is not None))
        assert r.mp_filled == (sum(x[want.columns.index("mp")] is not None for x in rows) if "mp" in want.columns else None)


@pytest.mark.parametrize("header", ["Parliament Member", "S No"])
def test_unknown_and_repeated_headers_fail(spark, folder, tmp_path, header):
    for name in EXPORTS:
        table = pd.read_csv(folder / f"{name}.csv", dtype=str, encoding="utf-8-sig")
        table.rename(columns={"Hon'ble Members of Parliament": header}).to_csv(tmp_path / f"{name}.csv", index=False)
    with pytest.raises(ValueError):
        import_csv_exports(spark, str(tmp_path))


def test_written_csv_reads_the_same_everywhere(spark, tmp_path):
    rows = [(str(i), text) for i, text in enumerate(HARD)] + [("7", None)]
    write_csv(spark.createDataFrame(rows, "id string, text string").coalesce(1), str(tmp_path / "out"))
    file = next((tmp_path / "out").glob("part-*.csv"))
    other = pd.read_csv(file, dtype=str, keep_default_na=False)
    assert list(zip(other["id"], other["text"])) == [(i, t or "") for i, t in rows]
    assert [tuple(r) for r in read_csv_text(spark, str(tmp_path / "out")).orderBy("id").collect()] == rows
