"""CSV exports read as text, header normalisation, schema guards and uid fallback."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from risklens.functions.scores import hashed_uid, stable_uid
from risklens.operators.cleaning import clean_export
from risklens.operators.schema import ensure_columns, normalize_types, require_columns
from risklens.sources.exports import (
    normalize_columns, read_export, read_exports, read_first_available, read_table, snake_case)
from risklens.sources.sinks import publish_table, stored

# A made-up calamity consent export: UTF-8 BOM, every field quoted, a footer row.
CONSENT_CSV = (
    "﻿\"Sr. No.\",\"Calamity Type\",\"Calamity Name\",\"Hon'ble Members of Parliament\","
    "\"Date of Consent\",\"Consent Amount ( ₹ )\"\n"
    + "".join(f"\"{i}\",\"Natural\",\"Flood 2023 in State {i % 3}\",\"Member {i}\",\"07-Dec-2025\",\"4,05,000\"\n"
              for i in range(1, 13))
    + "\"Grand Total\",\" \",\" \",\" \",\" \",\"48,60,000\"\n"
)


def test_snake_case_and_variants():
    assert snake_case("﻿Sr. No.") == "sr_no"
    assert snake_case("Consent Amount ( ₹ )") == "consent_amount"
    assert snake_case("Hon'ble Members of Parliament") == "hon_ble_members_of_parliament"


def test_csv_export_cleans_like_parquet(spark, tmp_path):
    (tmp_path / "calamity_consent.csv").write_text(CONSENT_CSV, encoding="utf-8")
    raw = read_export(spark, str(tmp_path), "calamity_consent")
    assert raw.columns == ["sr_no", "calamity_type", "calamity_name", "mp", "date_of_consent", "consent_amount"]
    out = clean_export(raw, "calamity_consent").orderBy("sr_no").collect()
    assert len(out) == 12
    assert out[0]["date_of_consent"] == dt.datetime(2025, 12, 7) and out[0]["consent_amount"] == 405000.0


def test_header_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`Work ID` int, `work-id` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_ensure_columns_never_overwrites(spark):
    df = spark.createDataFrame([(1.5,)], "final_risk_score double")
    out = ensure_columns(df, {"final_risk_score": "string", "is_completed": "boolean"}, {"is_completed": False})
    row = out.first()
    assert row["final_risk_score"] == 1.5 and row["is_completed"] is False
    with pytest.raises(ValueError):
        require_columns(df, ["work_uid"])


def test_normalize_types_turns_bad_values_into_null(spark):
    df = spark.createDataFrame([("12.5", "7", "2025-12-07", "yes", "  a  b "), ("NaN", "x", "31/02/2025", None, "NA")],
                               "final_risk_score string, signal_count string, sanction_date string, "
                               "is_completed string, state string")
    rows = normalize_types(df).collect()
    assert rows[0]["final_risk_score"] == 12.5 and rows[0]["signal_count"] == 7
    assert rows[0]["sanction_date"] == dt.date(2025, 12, 7) and rows[0]["is_completed"] is True
    assert rows[0]["state"] == "a b"
    assert rows[1]["final_risk_score"] is None and rows[1]["signal_count"] is None
    assert rows[1]["sanction_date"] is None and rows[1]["is_completed"] is False and rows[1]["state"] is None


def test_uid_prefers_ids_and_hashes_only_as_a_last_resort(spark):
    df = spark.createDataFrame([(" MW000000000123", None, "k|a", "X", 10000000.0),
                                ("  ", " WC/1 ", "k|b", "Y", 1.0),
                                (None, None, None, "Z", 10000000.0)],
                               "work_id string, work_code string, link_key string, state string, sanction_amount double")
    hashed = hashed_uid(dict(df.dtypes), ["state", "sanction_amount"])
    uids = [r[0] for r in df.select(stable_uid("work_id", "work_code", "link_key", fallback=hashed)).collect()]
    assert uids[:2] == ["mw000000000123", "wc/1"]
    import hashlib
    assert uids[2] == hashlib.sha1(b"Z|10000000.00").hexdigest()[:20]


def test_scored_csv_round_trip(spark, tmp_path):
    from risklens.operators.checks import require_unique_key
    from risklens.sources.exports import read_scored_csv
    from risklens.sources.sinks import write_csv

    df = spark.createDataFrame([("u1", 12.5, 3, True, "HIGH"), ("u2", None, None, False, None)],
                               "work_uid string, final_risk_score double, priority_rank long, is_completed boolean, "
                               "risk_category string")
    path = str(tmp_path / "scored")
    write_csv(df, path)
    back = {r["work_uid"]: r for r in read_scored_csv(spark, path).collect()}
    assert back["u1"]["final_risk_score"] == 12.5 and back["u1"]["priority_rank"] == 3
    assert back["u1"]["is_completed"] is True and back["u2"]["final_risk_score"] is None
    assert back["u2"]["risk_category"] is None and back["u2"]["flag_bad_dates"] is False
    require_unique_key(df, "work_uid")
    with pytest.raises(ValueError):
        require_unique_key(df.unionByName(df), "work_uid")


def test_published_table_stays_readable_when_a_run_stops(spark, tmp_path):
    def fail(written):
        assert written.count() == 9  # the new rows are there, but not yet shown
        raise RuntimeError("stopped")

    table = publish_table(spark.range(5), "test_published", str(tmp_path))
    assert table.count() == 5
    with pytest.raises(RuntimeError):
        publish_table(spark.range(9), "test_published", str(tmp_path), fail)
    broken = spark.range(9).select(F.raise_error(F.lit("stopped while writing")).alias("id"))
    with pytest.raises(Exception, match="stopped while writing"):
        publish_table(broken, "test_published", str(tmp_path))
    assert spark.table("test_published").count() == 5
    assert publish_table(spark.range(9), "test_published", str(tmp_path)).count() == 9
    with pytest.raises(ValueError):
        publish_table(spark.range(9), "works; drop", str(tmp_path))


def test_sources_are_tried_in_order(spark, sf0001):
    """A failing source and one without the required columns are passed over; a table is read by name."""
    exports = read_exports(spark, sf0001, ["mp_allocation", "calamity_consent"])
    assert {n: df.columns[0] for n, df in exports.items()} == {"mp_allocation": "sr_no", "calamity_consent": "sr_no"}
    spark.range(3).createOrReplaceTempView("test_numbers")
    sources = [("missing", lambda: read_exports(spark, sf0001, ["nowhere"])["nowhere"]), ("names", lambda: exports["mp_allocation"]),
               ("numbers", lambda: read_table(spark, "test_numbers"))]
    assert read_first_available(sources, ["id"]).count() == 3
    with pytest.raises(ValueError, match="missing.*names"):
        read_first_available(sources[:2], ["id"])


def test_written_tables_keep_generated_methods_short(spark, monkeypatch):
    """Java compiles methods of up to 8000 bytes; the session's own limit is back afterwards."""
    seen, name = [], "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), parquet(self, *a, **k))[1])
    assert stored(spark.range(3), "numbers").count() == 3
    assert seen == [8000] and spark.conf.get(name) == before
