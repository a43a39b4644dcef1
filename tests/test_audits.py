"""Record audits on a few made-up exports, with figures worked out by hand."""

import datetime as dt

import pytest

from risklens.plans import analytics, audits
from risklens.plans.stages import scored_works
from risklens.sources.exports import EXPORTS, read_export

MAY, JUNE = dt.datetime(2025, 5, 31), dt.datetime(2025, 6, 30)
ROWS = {
    "sanctioned_works": [
        {"work": "Road", "ida": "A", "mp": "Shri Rao", "sanction_date": "01-04-2024", "sanction_amount": "100", "extracted_at": MAY},
        {"work": "Road", "ida": "A", "mp": "RAO", "sanction_date": "01-04-2024", "sanction_amount": "150", "extracted_at": JUNE},
        {"work": "Well", "ida": "A", "mp": "rao ", "sanction_date": "01-03-2024", "sanction_amount": "50", "extracted_at": MAY},
        {"work": "Well", "ida": "A", "mp": "rao ", "sanction_date": "01-03-2024", "sanction_amount": "50", "extracted_at": JUNE},
    ],
    "recommended_works": [{"work": "Pond", "ida": "A", "recommended_date": "02-04-2024", "recommended_amount": "7"}],
    "completed_works": [{"work": "ROAD", "ida": "a", "completion_date": "02-04-2025", "amount_disbursed": "80"}],
    "work_expenditure": [
        {"work": "Road", "ida": "A", "vendor_name": "Acme", "payment_status": "Paid", "expenditure_date": "05-05-2024",
         "fund_disbursed_amount": "30", "extracted_at": MAY, "work_id": " "},
        {"work": "road", "ida": "a", "vendor_name": "ACME ", "payment_status": "PAID", "expenditure_date": "05-05-2024",
         "fund_disbursed_amount": "30", "extracted_at": JUNE},
        {"work": "Well", "ida": "A", "vendor_name": "Bolt", "payment_status": None, "expenditure_date": "01-06-2025",
         "fund_disbursed_amount": "40", "extracted_at": JUNE},
        {"work": None, "ida": None, "vendor_name": None, "payment_status": "paid", "expenditure_date": None,
         "fund_disbursed_amount": None, "extracted_at": JUNE},
    ],
    "mp_allocation": [{"mp": "Rao", "allocated_amount": "500", "financial_year": "2024-25"}] * 2,
    "calamity_consent": [
        {"calamity_type": "Natural", "calamity_name": "Flood", "mp": "Shri Rao", "date_of_consent": "01-01-2025", "consent_amount": "30"},
        {"calamity_type": "natural", "calamity_name": "FLOOD", "mp": "rao", "date_of_consent": "03-01-2025", "consent_amount": "30"},
        {"calamity_type": None, "calamity_name": "Fire", "mp": "Sen", "date_of_consent": None, "consent_amount": "40"},
    ],
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, rows in ROWS.items():
        columns = EXPORTS[name].columns
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], EXPORTS[name].raw_schema()).write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def _by(df, *keys):
    rows = [r.asDict() for r in df.collect()]
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_consents_add_up_at_every_level(spark, exports):
    rows = _by(audits.calamity_consent_summary(spark, exports), "level", "calamity_name", "calamity_type", "mp")
    flood = rows["detail", "flood", "natural", "rao"]
    assert (flood["consents"], flood["amount"], flood["mps"], flood["amount_share_pct"]) == (2, 60.0, 1, 60.0)
    assert flood["last_consent"] == dt.date(2025, 1, 3)
    assert rows["total", None, None, None]["mps"] == 2 and ("type", None, None, None) in rows
    for level in ("detail", "event", "type", "mp", "total"):
        assert sum(r["consents"] for k, r in rows.items() if k[0] == level) == 3


def test_late_exports(spark, exports):
    rows = _by(audits.late_export_audit(spark, exports), "source", "event_month", "export_month")
    late = rows["payment", dt.date(2024, 5, 1), dt.date(2025, 6, 1)]
    assert (late["lag_months"], late["late"], late["rows_to_date"], late["amount_to_date"]) == (13, True, 2, 60.0)
    unknown = rows["payment", None, dt.date(2025, 6, 1)]
    assert unknown["lag_months"] is None and unknown["late"] is False and unknown["amount"] == 0.0


def test_payments_by_status_and_repeats(spark, exports):
    rows = _by(audits.payment_status_summary(spark, exports), "link_key", "payment_status")
    assert {k: (r["payments"], r["amount"]) for k, r in rows.items()} == {
        ("road|a", "paid"): (2, 60.0), ("well|a", "unknown"): (1, 40.0)}
    (copy,) = audits.repeated_payments(spark, exports).collect()
    assert (copy["vendor"], copy["lines"], copy["extractions"], copy["repeated_amount"]) == ("acme", 2, 2, 30.0)


def test_vendor_shares(spark, exports):
    rows = _by(audits.vendor_concentration(spark, exports), "agency", "vendor")
    acme, bolt = rows["a", "acme"], rows["a", "bolt"]
    assert len(rows) == 2 and (acme["vendor_rank"], bolt["vendor_rank"]) == (1, 2)
    assert (acme["amount_share_pct"], acme["work_share_pct"]) == (60.0, 50.0)
    assert acme["payment_share_pct"] == pytest.approx(200 / 3)


def test_unlinked_records(spark, exports):
    rows = _by(audits.unlinked_records(spark, exports), "source", "link_key")
    assert {k: (r["records"], r["amount"]) for k, r in rows.items()} == {
        ("recommended", "pond|a"): (1, 7.0), ("expenditure", None): (1, 0.0)}


def test_member_funds(spark, exports):
    rows = _by(audits.mp_fund_utilisation(spark, exports), "mp", "financial_year")
    assert {k[1]: (r["allocated_amount"], r["sanctioned_works"], r["sanctioned_amount"], r["paid_amount"], r["unspent_to_date"])
            for k, r in rows.items()} == {
        "2023-24": (0.0, 1, 50.0, 0.0, 0.0), "2024-25": (500.0, 1, 150.0, 60.0, 440.0), "2025-26": (0.0, 0, 0.0, 40.0, 400.0)}


def test_revisions_keep_only_changes(spark, exports):
    rows = _by(audits.sanction_revision_history(spark, exports), "link_key", "version")
    assert set(rows) == {("road|a", 1), ("road|a", 2), ("well|a", 1)}
    assert rows["road|a", 1]["valid_to"] == JUNE and rows["road|a", 2]["amount_change"] == 50.0
    assert rows["well|a", 1]["valid_to"] is None


def test_unknown_headers_fail(spark, tmp_path):
    head = "Sr. No.,State,{},Constituency,Allocated Amount,Financial Year\n1,X,Rao,Y,5,2024-25\n"
    for header in ("Honble Members of Parliament", "Hon'ble Members of Parliaments"):
        folder = tmp_path / header[:5]
        folder.mkdir()
        (folder / "mp_allocation.csv").write_text(head.format(header))
        assert read_export(spark, str(folder), "mp_allocation").first()["mp"] == "Rao"
    (tmp_path / "mp_allocation.csv").write_text(head.format("Delegate"))
    with pytest.raises(ValueError, match="delegate"):
        read_export(spark, str(tmp_path), "mp_allocation")


def test_filtered_queue_pages_hold_each_work_once(spark, sf0001):
    scope = analytics.Sc.Scope(completion="open")
    pages = [analytics.filtered_work_queue(spark, sf0001, scope, page=p, page_size=100).collect() for p in (1, 2, 3)]
    expected = {r["work_uid"] for r in scored_works(spark, sf0001).filter("NOT coalesce(is_completed, false)").collect()}
    found = [r["work_uid"] for page in pages for r in page]
    assert pages[0][0]["total"] == len(expected) and len(found) == len(set(found)) == min(300, len(expected))
    sample = analytics.deep_sample(spark, sf0001)
    assert {r["work_uid"] for r in sample.collect()} == expected and len(sample.columns) == 20
    assert all(kind == "double" for _, kind in sample.dtypes[4:]), sample.dtypes
