"""Money and record audits over the cleaned exports.

They answer questions that the per-work scores leave open: who is paid, what is
still in process, what is recorded twice, what belongs to no sanctioned work,
and how figures move from one export to the next. Every job aggregates before it joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from risklens.functions.scores import financial_year_from_date, ratio_pct
from risklens.functions.text import nullif_blank
from risklens.operators import linkage as L
from risklens.operators.stats import join_on_groups, positions, value_counts
from risklens.plans.stages import cleaned
from risklens.plans.store import written

#: Months after which an exported record counts as late.
LATE_MONTHS = 6


def _name(c: str) -> Column:
    """A name for comparison: lower-cased, blank as null."""
    return F.lower(nullif_blank(c))


def _member(c: str = "mp") -> Column:
    """A member's name for comparison, without the honorific 'Shri'."""
    return nullif_blank(F.regexp_replace(_name(c), "^shri ", ""))


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def calamity_consent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consents and amounts per calamity event, type and member, with subtotals for each and the total."""
    keys = ["calamity_name", "calamity_type", "mp"]
    rows = cleaned(spark, data_dir, "calamity_consent").select(
        _name("calamity_name").alias("calamity_name"), _name("calamity_type").alias("calamity_type"),
        _member().alias("mp"), F.col("date_of_consent").cast("date").alias("day"), "consent_amount")
    rows = rows.withColumn("_mp", F.col("mp"))  # counted at every level, also where mp isn't grouped
    whole = rows.agg(_total("consent_amount")).first()[0]
    levels = {"detail": keys, "event": keys[:1], "type": keys[1:2], "mp": keys[2:], "total": []}
    parts = []
    for level, by in levels.items():
        sums = rows.groupBy(*by).agg(
            F.count("*").alias("consents"), _total("consent_amount").alias("amount"), F.count_distinct("_mp").alias("mps"),
            F.min("day").alias("first_consent"), F.max("day").alias("last_consent"))
        shown = [F.col(k) if k in by else F.lit(None).cast("string").alias(k) for k in keys]
        parts.append(sums.select(F.lit(level).alias("level"), *shown, "consents", "amount", "mps", "first_consent",
                                 "last_consent", ratio_pct(F.col("amount"), F.lit(whole)).alias("amount_share_pct")))
    return reduce(DataFrame.unionByName, parts)


def late_export_audit(spark: SparkSession, data_dir: str, late_months: int = LATE_MONTHS) -> DataFrame:
    """Payments and sanctions per month of the event and of the export, and what each month showed after each export."""
    def month(c: str) -> Column:
        return F.trunc(F.col(c).cast("date"), "month")

    def events(source: str, export: str, day: str, amount: str) -> DataFrame:
        return cleaned(spark, data_dir, export).select(
            F.lit(source).alias("source"), month(day).alias("event_month"), month("extracted_at").alias("export_month"),
            F.col(amount).alias("money"))

    lines = events("payment", "work_expenditure", "expenditure_date", "fund_disbursed_amount").union(
        events("sanction", "sanctioned_works", "sanction_date", "sanction_amount"))
    months = lines.groupBy("source", "event_month", "export_month").agg(F.count("*").alias("rows"), _total("money").alias("amount"))
    so_far = Window.partitionBy("source", "event_month").orderBy("export_month").rowsBetween(Window.unboundedPreceding, 0)
    lag = (12 * (F.year("export_month") - F.year("event_month")) + F.month("export_month") - F.month("event_month")).cast("long")
    return months.select(
        "*", lag.alias("lag_months"), F.coalesce(lag >= late_months, F.lit(False)).alias("late"),
        F.sum("rows").over(so_far).alias("rows_to_date"), F.sum("amount").over(so_far).alias("amount_to_date"))


def payment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines and money per work and payment status: money paid apart from money in process."""
    lines = L.with_link_key(cleaned(spark, data_dir, "work_expenditure"))
    status = F.coalesce(_name("payment_status"), F.lit("unknown")).alias("payment_status")
    return lines.groupBy("link_key", status).agg(F.count("*").alias("payments"), _total("fund_disbursed_amount").alias("amount"))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's share of an agency's payments, money and works, ranked by money."""
    lines = L.with_link_key(cleaned(spark, data_dir, "work_expenditure"), drop_null=False).select(
        _name("ida").alias("agency"), _name("vendor_name").alias("vendor"), "link_key", "fund_disbursed_amount")
    works = written(spark, "vendor-works", (data_dir,), lambda: lines.groupBy("agency", "vendor", "link_key").agg(
        F.count("*").alias("payments"), _total("fund_disbursed_amount").alias("amount")))

    def figures(*by: str) -> DataFrame:
        return works.groupBy(*by).agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"),
                                      F.count_distinct("link_key").alias("works"))

    agencies = figures("agency").select("agency", *(F.col(c).alias(f"all_{c}") for c in ("payments", "amount", "works")))
    vendors = written(spark, "vendor-totals", (data_dir,), lambda: join_on_groups(
        figures("agency", "vendor").filter("vendor IS NOT NULL"), agencies, ["agency"]).withColumn("_v", F.round("amount", 2)))
    ranks = positions(value_counts(vendors, "_v", ["agency"]), ["agency"]).select(
        "agency", "_v", (F.col("_n") - F.col("_below") - F.col("_c") + 1).cast("long").alias("vendor_rank"))
    shares = [ratio_pct(F.col(c), F.col(f"all_{c}")).alias(f"{name}_share_pct")
              for c, name in (("payments", "payment"), ("amount", "amount"), ("works", "work"))]
    return join_on_groups(vendors, ranks, ["agency", "_v"]).select(
        "agency", "vendor", "payments", F.round("amount", 2).alias("amount"), "works", *shares, "vendor_rank")


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines recorded more than once, with the money by which they may inflate a work's spending."""
    lines = L.with_link_key(cleaned(spark, data_dir, "work_expenditure")).select(
        "link_key", _name("vendor_name").alias("vendor"), F.col("expenditure_date").cast("date").alias("expenditure_date"),
        F.col("fund_disbursed_amount").alias("amount"), "extracted_at").filter("expenditure_date IS NOT NULL AND amount IS NOT NULL")
    sets = lines.groupBy("link_key", "vendor", "expenditure_date", "amount").agg(
        F.count("*").alias("lines"), F.count_distinct("extracted_at").alias("extractions"),
        F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at"))
    return sets.filter("lines > 1").withColumn("repeated_amount", (F.col("lines") - 1) * F.col("amount"))


def unlinked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations, completions and payments that belong to no sanctioned work."""
    sources = {"recommended": ("recommended_works", "recommended_date", "recommended_amount"),
               "completed": ("completed_works", "completion_date", "amount_disbursed"),
               "expenditure": ("work_expenditure", "expenditure_date", "fund_disbursed_amount")}
    parts = []
    for source, (export, date, money) in sources.items():
        day = F.col(date).cast("date")
        parts.append(L.with_link_key(cleaned(spark, data_dir, export), drop_null=False).groupBy("link_key").agg(
            F.count("*").alias("records"), _total(money).alias("amount"), F.min(day).alias("first_date"),
            F.max(day).alias("last_date")).select(F.lit(source).alias("source"), "*"))
    known = L.with_link_key(cleaned(spark, data_dir, "sanctioned_works")).select("link_key").distinct()
    return reduce(DataFrame.unionByName, parts).join(known, "link_key", "left_anti").select(
        "source", "link_key", "records", "amount", "first_date", "last_date")


def mp_fund_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's yearly limit against works sanctioned and money paid, and what remains unspent."""
    nothing = {"allocated_amount": F.lit(0.0), "sanctioned_works": F.lit(0).cast("long"), "sanctioned_amount": F.lit(0.0),
               "paid_amount": F.lit(0.0)}

    def part(df: DataFrame) -> DataFrame:
        return df.select("mp", "financial_year", *(F.col(c) if c in df.columns else v.alias(c) for c, v in nothing.items()))

    limits = cleaned(spark, data_dir, "mp_allocation").groupBy(
        _member().alias("mp"), nullif_blank("financial_year").alias("financial_year")).agg(
        F.coalesce(F.max("allocated_amount"), F.lit(0.0)).alias("allocated_amount"))
    works = L.latest_sanction(cleaned(spark, data_dir, "sanctioned_works"), extra=()).select(
        "link_key", _member().alias("mp"), financial_year_from_date("sanction_date").alias("financial_year"), "sanction_amount")
    sanctioned = works.groupBy("mp", "financial_year").agg(
        F.count("*").alias("sanctioned_works"), _total("sanction_amount").alias("sanctioned_amount"))
    paid = L.with_link_key(cleaned(spark, data_dir, "work_expenditure")).groupBy(
        "link_key", financial_year_from_date("expenditure_date").alias("financial_year")).agg(
        _total("fund_disbursed_amount").alias("paid_amount")).join(works.select("link_key", "mp"), "link_key")
    years = part(limits).union(part(sanctioned)).union(part(paid)).filter("mp IS NOT NULL").groupBy("mp", "financial_year").agg(
        *(F.sum(c).alias(c) for c in nothing))
    known = F.col("financial_year").isNotNull()
    so_far = Window.partitionBy("mp").orderBy("financial_year").rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum(F.when(known, F.col("allocated_amount") - F.col("paid_amount"))).over(so_far)
    return years.withColumn("unspent_to_date", F.when(known, left))


def sanction_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a work's sanctioned date and amount, with the exports between which it held."""
    rows = L.latest_per_key(L.with_link_key(cleaned(spark, data_dir, "sanctioned_works")), ["link_key", "extracted_at"],
                            ["sanction_date", "sanction_amount"], ["sanction_date", "sanction_amount"])
    rows = rows.withColumn("sanction_date", F.col("sanction_date").cast("date"))
    by_export = Window.partitionBy("link_key").orderBy("extracted_at")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(by_export)) for c in ("sanction_date", "sanction_amount")))
    marked = rows.withColumn("begins", (F.row_number().over(by_export) == 1) | ~same)
    return marked.filter("begins").select(
        "link_key", F.row_number().over(by_export).cast("long").alias("version"), "sanction_date", "sanction_amount",
        F.col("extracted_at").alias("valid_from"), F.lead("extracted_at").over(by_export).alias("valid_to"),
        (F.col("sanction_amount") - F.lag("sanction_amount").over(by_export)).alias("amount_change"))
