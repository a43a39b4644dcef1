"""Reference SQL (DuckDB) for the jobs whose results plain SQL can state.

Each constant restates one job over the raw export tables, registered as views
under their own names, without any of the Spark code: cleaning, linking,
features, peer statistics and rule signals. Tests run both and compare. The
statements share one chain of common table expressions, written once below and
assembled into a full statement per job. Model-based scores are not covered:
the isolation forest has no SQL form.
"""

from __future__ import annotations

from risklens.sources.exports import EXPORTS

# Snapshot date used by the monitoring jobs.
AS_OF_SQL = "DATE '2026-06-30'"

# Unicode White_Space as an RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIME = r"( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,9})?)?"
_TIME_BARE = r"( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
_MONTH_NAMES = ("['january','february','march','april','may','june','july','august','september','october',"
                "'november','december']")


def _null(c: str) -> str:
    return f"(CASE WHEN {c} IN ('', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE {c} END)"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _tidy(x: str) -> str:
    return f"regexp_replace({_trim(x)}, '{_WS}+', ' ', 'g')"


def _number(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _money(x: str) -> str:
    t = _trim(f"replace({x}, '₹', '')")
    t = f"regexp_replace({t}, '^[Rr][Ss]\\.?', '')"
    return _number(_trim(f"replace({t}, ',', '')"))


def _stamp(k: str, y: str, m: str, d: str) -> str:
    secs = (f"(coalesce(TRY_CAST({k}[6] AS DOUBLE), 0) + "
            f"coalesce(TRY_CAST('0.' || rpad(substr({k}[7], 1, 6), 6, '0') AS DOUBLE), 0))")
    return (f"TRY(make_timestamp(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT), "
            f"coalesce(TRY_CAST({k}[4] AS BIGINT), 0), coalesce(TRY_CAST({k}[5] AS BIGINT), 0), {secs}))")


def _timestamp(x: str) -> str:
    t = _trim(x)
    k = f"regexp_split_to_array({t}, '[^0-9A-Za-z]+')"
    day_first = " OR ".join(f"regexp_matches({t}, '^[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}[0-9]{{4}}{_TIME}$')"
                            for sep in ("/", "-", "\\."))
    year_first = f"regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_TIME}$')"
    month_first = f"regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}$')"
    named = f"regexp_matches({t}, '^[0-9]{{1,2}}-[A-Za-z]+-[0-9]{{4}}{_TIME_BARE}$')"
    month = (f"coalesce(nullif(list_position({_MONTHS}, lower({k}[2])), 0), "
             f"nullif(list_position({_MONTH_NAMES}, lower({k}[2])), 0))")
    return ("coalesce("
            f"CASE WHEN {day_first} THEN {_stamp(k, f'{k}[3]', f'{k}[2]', f'{k}[1]')} END, "
            f"CASE WHEN {year_first} THEN {_stamp(k, f'{k}[1]', f'{k}[2]', f'{k}[3]')} END, "
            f"CASE WHEN {month_first} THEN {_stamp(k, f'{k}[3]', f'{k}[1]', f'{k}[2]')} END, "
            f"CASE WHEN {named} AND {month} IS NOT NULL THEN {_stamp(k, f'{k}[3]', month, f'{k}[1]')} END)")


def _clean_select(name: str) -> str:
    spec = EXPORTS[name]
    cols = []
    for c in spec.columns:
        if c in spec.typed:
            cols.append(c)
        elif c == spec.serial:
            cols.append(f"{_number(_trim(_null(c)))} AS {c}")
        elif c in spec.dates:
            cols.append(f"{_timestamp(_null(c))} AS {c}")
        elif c in spec.money:
            cols.append(f"{_money(_null(c))} AS {c}")
        elif c in spec.verbatim:
            cols.append(f"{_null(c)} AS {c}")
        else:
            cols.append(f"{_tidy(_null(c))} AS {c}")
    footer = (f"coalesce(lower({_trim(_null(spec.serial))}) IN ('grand total', 'total', 'sub total', 'subtotal'), "
              "false)")
    return f"SELECT {', '.join(cols)} FROM {name} WHERE NOT {footer}"


def _key(work: str = "work", ida: str = "ida") -> str:
    return (f"CASE WHEN {work} IS NULL AND {ida} IS NULL THEN NULL "
            f"ELSE coalesce(lower({work}), '') || '|' || coalesce(lower({ida}), '') END")


def _sev(x: str, scale: float) -> str:
    return f"(100.0 * (1 - exp(-greatest(coalesce({x}, 0.0), 0.0) / {scale})))"


_SANCTION_PAYLOAD = ["state", "ida", "mp", "constituency", "work", "work_description", "work_category", "work_status",
                     "work_id", "work_code", "recommended_date", "sanction_date", "sanction_amount",
                     "financial_year", "district", "latitude", "longitude"]


def _desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def _peer(prefix: str, x: str) -> str:
    """Robust z, group size, outlier score and IQR flag of x within the trimmed category."""
    return f"""
{prefix}_stats AS (
  SELECT work_category AS g, count({x}) AS n, quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS m,
         quantile_cont({x}, 0.75) AS q3
  FROM features GROUP BY work_category),
{prefix}_mad AS (
  SELECT f.work_category AS g, median(abs(f.{x} - s.m)) AS mad
  FROM features f JOIN {prefix}_stats s ON f.work_category IS NOT DISTINCT FROM s.g
  WHERE f.{x} IS NOT NULL GROUP BY f.work_category),
{prefix}_peer AS (
  SELECT f.link_key,
         CASE WHEN f.{x} IS NOT NULL AND s.n >= 8 AND d.mad > 0 THEN round(0.6745 * (f.{x} - s.m) / d.mad, 4)
              ELSE 0.0 END AS {prefix}_robust_z,
         coalesce(s.n, 0) AS {prefix}_peer_group_n,
         coalesce(f.{x} IS NOT NULL AND s.n >= 8 AND s.q3 - s.q1 > 0
                  AND (f.{x} < s.q1 - 1.5 * (s.q3 - s.q1) OR f.{x} > s.q3 + 1.5 * (s.q3 - s.q1)), false)
           AS {prefix}_iqr_flag
  FROM features f
  LEFT JOIN {prefix}_stats s ON f.work_category IS NOT DISTINCT FROM s.g
  LEFT JOIN {prefix}_mad d ON f.work_category IS NOT DISTINCT FROM d.g)"""


CHAIN = f"""WITH
sanctioned AS ({_clean_select("sanctioned_works")}),
recommended AS ({_clean_select("recommended_works")}),
completed AS ({_clean_select("completed_works")}),
payments AS ({_clean_select("work_expenditure")}),
allocation AS ({_clean_select("mp_allocation")}),
calamity AS ({_clean_select("calamity_consent")}),
expenditure_summary AS (
  SELECT link_key, coalesce(sum(fund_disbursed_amount), 0.0) AS total_expenditure,
         count(work_id) AS num_transactions,
         count(DISTINCT nullif({_trim("vendor_name")}, '')) AS num_vendors,
         min(CAST(expenditure_date AS DATE)) AS first_expenditure_date,
         max(CAST(expenditure_date AS DATE)) AS last_expenditure_date
  FROM (SELECT *, {_key()} AS link_key FROM payments) WHERE link_key IS NOT NULL GROUP BY link_key),
sanction_keyed AS (
  SELECT {_key()} AS link_key, state, ida, mp, constituency, work, work_description, work_category, work_status,
         work_id, work_code, recommended_date, sanction_date, sanction_amount, financial_year, district, latitude, longitude
  FROM sanctioned),
latest_sanction AS (
  SELECT * EXCLUDE (rn) REPLACE (CAST(recommended_date AS DATE) AS recommended_date,
                                 CAST(sanction_date AS DATE) AS sanction_date) FROM (
    SELECT *, row_number() OVER (PARTITION BY link_key ORDER BY sanction_date DESC NULLS LAST,
                                 sanction_amount DESC NULLS LAST, {_desc(_SANCTION_PAYLOAD)}) AS rn
    FROM sanction_keyed WHERE link_key IS NOT NULL) WHERE rn = 1),
latest_recommendation AS (
  SELECT link_key, recommended_date, recommended_amount FROM (
    SELECT {_key()} AS link_key, CAST(recommended_date AS DATE) AS recommended_date, recommended_amount,
           row_number() OVER (PARTITION BY {_key()} ORDER BY recommended_date DESC NULLS LAST,
                              recommended_amount DESC NULLS LAST) AS rn
    FROM recommended) WHERE link_key IS NOT NULL AND rn = 1),
latest_completion AS (
  SELECT link_key, completion_date, completed_amount FROM (
    SELECT {_key()} AS link_key, CAST(completion_date AS DATE) AS completion_date, amount_disbursed AS completed_amount,
           row_number() OVER (PARTITION BY {_key()} ORDER BY completion_date DESC NULLS LAST,
                              amount_disbursed DESC NULLS LAST) AS rn
    FROM completed) WHERE link_key IS NOT NULL AND rn = 1),
allocation_per_constituency AS (
  SELECT state, mp, constituency, max(allocated_amount) AS allocated_amount FROM allocation
  WHERE state IS NOT NULL AND mp IS NOT NULL AND constituency IS NOT NULL GROUP BY state, mp, constituency),
linked AS (
  SELECT s.*, r.recommended_amount, c.completion_date, c.completed_amount,
         e.total_expenditure, e.num_transactions, e.num_vendors, e.first_expenditure_date, e.last_expenditure_date,
         a.allocated_amount
  FROM latest_sanction s
  LEFT JOIN latest_recommendation r USING (link_key)
  LEFT JOIN latest_completion c USING (link_key)
  LEFT JOIN expenditure_summary e USING (link_key)
  LEFT JOIN allocation_per_constituency a ON s.state = a.state AND s.mp = a.mp AND s.constituency = a.constituency),
metrics AS (
  SELECT * REPLACE (CASE WHEN num_transactions IS NOT NULL THEN total_expenditure ELSE completed_amount END
                    AS total_expenditure),
         CASE WHEN num_transactions IS NOT NULL THEN 'transaction_sum'
              WHEN completed_amount IS NOT NULL THEN 'completed_amount_fallback' ELSE 'missing' END
           AS expenditure_source,
         CASE WHEN sanction_amount > 0 THEN sanction_amount END AS v
  FROM linked),
features_base AS (
  SELECT *,
         total_expenditure - v AS expenditure_variance_amount,
         (total_expenditure - v) / v * 100 AS expenditure_variance_pct,
         total_expenditure / v * 100 AS utilization_pct,
         CASE WHEN (total_expenditure - v) / v * 100 IS NOT NULL
              THEN greatest((total_expenditure - v) / v * 100, 0.0) END AS overspend_pct,
         total_expenditure / v AS disbursement_to_sanction_ratio,
         completion_date IS NOT NULL AS is_completed, completion_date IS NULL AS is_open,
         CAST(date_diff('day', recommended_date, sanction_date) AS DOUBLE) AS days_rec_to_sanction,
         CAST(date_diff('day', sanction_date, completion_date) AS DOUBLE) AS days_sanction_to_complete,
         CASE WHEN completion_date IS NULL AND sanction_date IS NOT NULL
              THEN greatest(CAST(date_diff('day', sanction_date, {AS_OF_SQL}) AS DOUBLE), 0.0) END
           AS days_open_since_sanction,
         CASE WHEN completion_date IS NULL AND last_expenditure_date IS NOT NULL
              THEN greatest(CAST(date_diff('day', last_expenditure_date, {AS_OF_SQL}) AS DOUBLE), 0.0) END
           AS days_since_last_expenditure,
         coalesce(sanction_date < recommended_date, false) AS bad_recommendation_date,
         coalesce(completion_date < sanction_date, false) AS bad_completion_date,
         coalesce(sanction_date > {AS_OF_SQL}, false) AS future_sanction_date,
         coalesce(completion_date > {AS_OF_SQL}, false) AS future_completion_date,
         coalesce(sanction_amount < 0, false) AS negative_sanction_amount,
         coalesce(total_expenditure < 0, false) AS negative_expenditure,
         sanction_amount IS NULL AS missing_sanction_amount,
         sanction_date IS NULL AS missing_sanction_date,
         trim(regexp_replace(lower(coalesce(work_description, work, '')), '{_WS}+', ' ', 'g')) AS work_text,
         lower(coalesce(nullif({_trim("work_id")}, ''), nullif({_trim("work_code")}, ''),
                        nullif({_trim("link_key")}, ''))) AS work_uid
  FROM metrics),
features AS (
  SELECT *,
         CASE WHEN days_open_since_sanction IS NOT NULL THEN greatest(days_open_since_sanction - 365, 0.0) END
           AS days_over_general_one_year_benchmark,
         CAST(bad_recommendation_date AS BIGINT) + CAST(bad_completion_date AS BIGINT)
           + CAST(future_sanction_date AS BIGINT) + CAST(future_completion_date AS BIGINT)
           + CAST(negative_sanction_amount AS BIGINT) + CAST(negative_expenditure AS BIGINT)
           + CAST(missing_sanction_amount AS BIGINT) + CAST(missing_sanction_date AS BIGINT)
           AS data_quality_issue_count,
         CASE WHEN length(work_text) >= 8
              THEN count(*) OVER (PARTITION BY state, constituency, ida, work_text) ELSE 1 END
           AS duplicate_group_count,
         length(work_text) >= 8 AND count(*) OVER (PARTITION BY state, constituency, ida, work_text) > 1
           AS is_duplicate_candidate,
         coalesce(nullif({_trim("financial_year")}, ''),
                  CASE WHEN sanction_date IS NOT NULL THEN
                    CAST(CASE WHEN month(sanction_date) >= 4 THEN year(sanction_date) ELSE year(sanction_date) - 1 END
                         AS VARCHAR) || '-' ||
                    lpad(CAST((CASE WHEN month(sanction_date) >= 4 THEN year(sanction_date)
                                    ELSE year(sanction_date) - 1 END + 1) % 100 AS VARCHAR), 2, '0') END)
           AS financial_year_label
  FROM features_base),
{_peer("cost", "sanction_amount")},
{_peer("duration", "days_sanction_to_complete")},
signals AS (
  SELECT f.*, c.cost_robust_z, c.cost_peer_group_n, 100.0 * (1 - exp(-abs(c.cost_robust_z) / 2.0)) AS cost_outlier_score,
         c.cost_iqr_flag AS flag_cost_outlier,
         d.duration_robust_z, d.duration_peer_group_n,
         100.0 * (1 - exp(-abs(d.duration_robust_z) / 2.0)) AS duration_outlier_score,
         d.duration_iqr_flag AND f.is_completed AS flag_duration_outlier,
         {_sev("CASE WHEN f.sanction_amount > 0 THEN f.overspend_pct END", 10.0)} AS financial_overspend_severity,
         coalesce(CASE WHEN f.sanction_amount > 0 THEN f.overspend_pct END > 0, false)
           AS flag_disbursement_over_sanction,
         {_sev("f.days_over_general_one_year_benchmark", 180.0)} AS overdue_open_score,
         {_sev("f.days_since_last_expenditure - 180", 180.0)} AS stalled_expenditure_score,
         NOT f.is_completed AND f.days_open_since_sanction IS NOT NULL
           AND coalesce(f.days_over_general_one_year_benchmark > 0, false) AS flag_overdue_open_work,
         NOT f.is_completed AND coalesce(f.days_since_last_expenditure > 180, false) AS flag_stalled_expenditure,
         f.is_duplicate_candidate AS flag_duplicate_candidate,
         CASE WHEN f.is_duplicate_candidate THEN 100.0 ELSE 0.0 END AS duplicate_risk_score,
         f.bad_recommendation_date OR f.bad_completion_date OR f.future_sanction_date OR f.future_completion_date
           AS flag_bad_dates,
         least(70.0 * CAST(f.bad_recommendation_date OR f.bad_completion_date OR f.future_sanction_date
                           OR f.future_completion_date AS INTEGER)
               + 70.0 * CAST(f.negative_sanction_amount OR f.negative_expenditure AS INTEGER), 100.0)
           AS data_integrity_risk_score
  FROM features f JOIN cost_peer c USING (link_key) JOIN duration_peer d USING (link_key)),
scored AS (
  SELECT *,
         round(0.60 * financial_overspend_severity + 0.40 * cost_outlier_score, 2) AS financial_risk_score,
         round(0.50 * overdue_open_score + 0.25 * stalled_expenditure_score + 0.25 * duration_outlier_score, 2)
           AS execution_risk_score
  FROM signals),
rules AS (
  SELECT *,
         round(18.0 * CAST(flag_disbursement_over_sanction AS INTEGER) + 15.0 * CAST(flag_bad_dates AS INTEGER)
               + 18.0 * CAST(flag_overdue_open_work AS INTEGER) + 12.0 * CAST(flag_stalled_expenditure AS INTEGER)
               + 14.0 * CAST(flag_duplicate_candidate AS INTEGER) + 10.0 * CAST(flag_cost_outlier AS INTEGER)
               + 13.0 * CAST(flag_duration_outlier AS INTEGER), 2) AS rule_risk_score,
         CAST(flag_disbursement_over_sanction AS BIGINT) + CAST(flag_bad_dates AS BIGINT)
           + CAST(flag_overdue_open_work AS BIGINT) + CAST(flag_stalled_expenditure AS BIGINT)
           + CAST(flag_duplicate_candidate AS BIGINT) + CAST(flag_cost_outlier AS BIGINT)
           + CAST(flag_duration_outlier AS BIGINT) AS signal_count,
         CAST(financial_risk_score >= 60 AS BIGINT) + CAST(execution_risk_score >= 60 AS BIGINT)
           + CAST(duplicate_risk_score >= 60 AS BIGINT) AS independent_signal_count
  FROM scored),
ruled AS (
  SELECT *,
         CASE WHEN rule_risk_score IS NULL THEN NULL WHEN rule_risk_score <= 25 THEN 'LOW'
              WHEN rule_risk_score <= 50 THEN 'MEDIUM' WHEN rule_risk_score <= 75 THEN 'HIGH' ELSE 'CRITICAL' END
           AS rule_risk_category
  FROM rules)
"""


def _statement(select: str) -> str:
    return CHAIN + select


CLEAN_SANCTIONED_WORKS_SQL = _statement("SELECT * FROM sanctioned")
CLEAN_RECOMMENDED_WORKS_SQL = _statement("SELECT * FROM recommended")
CLEAN_COMPLETED_WORKS_SQL = _statement("SELECT * FROM completed")
CLEAN_WORK_EXPENDITURE_SQL = _statement("SELECT * FROM payments")
CLEAN_MP_ALLOCATION_SQL = _statement("SELECT * FROM allocation")
CLEAN_CALAMITY_CONSENT_SQL = _statement("SELECT * FROM calamity")


def _raw_values(kind: str) -> str:
    parts = []
    for name, spec in EXPORTS.items():
        for c in (spec.money if kind == "money" else spec.dates):
            parts.append(f"SELECT {c} AS raw_text FROM {name}")
    return " UNION ALL ".join(parts)


PARSE_MONEY_VALUES_SQL = (
    f"SELECT raw_text, {_money(_null('raw_text'))} AS amount, count(*) AS rows "
    f"FROM ({_raw_values('money')}) WHERE raw_text IS NOT NULL GROUP BY raw_text")
PARSE_DATE_VALUES_SQL = (
    f"SELECT raw_text, {_timestamp(_null('raw_text'))} AS parsed, count(*) AS rows "
    f"FROM ({_raw_values('dates')}) WHERE raw_text IS NOT NULL GROUP BY raw_text")
EXPENDITURE_SUMMARY_SQL = _statement("SELECT * FROM expenditure_summary")
LATEST_SANCTION_PER_WORK_SQL = _statement(
    "SELECT link_key, state, ida, mp, constituency, work, work_description, work_category, work_status, work_id, "
    "work_code, recommended_date, sanction_date, sanction_amount FROM latest_sanction")
LATEST_RECOMMENDATION_PER_WORK_SQL = _statement("SELECT * FROM latest_recommendation")
LATEST_COMPLETION_PER_WORK_SQL = _statement("SELECT * FROM latest_completion")
ALLOCATION_PER_CONSTITUENCY_SQL = _statement("SELECT * FROM allocation_per_constituency")
LINKED_WORKS_SQL = _statement(
    "SELECT link_key, state, ida, mp, constituency, work, work_description, work_category, work_status, work_id, "
    "work_code, recommended_date, sanction_date, sanction_amount, recommended_amount, completion_date, "
    "completed_amount, total_expenditure, num_transactions, num_vendors, first_expenditure_date, "
    "last_expenditure_date, allocated_amount FROM linked")
WORK_FINANCIAL_METRICS_SQL = _statement(
    "SELECT link_key, expenditure_source, total_expenditure, expenditure_variance_amount, expenditure_variance_pct, "
    "utilization_pct, overspend_pct, disbursement_to_sanction_ratio, is_completed, is_open, days_rec_to_sanction, "
    "days_sanction_to_complete FROM features")
WORK_OPEN_AGES_SQL = _statement(
    "SELECT link_key, days_open_since_sanction, days_since_last_expenditure, days_over_general_one_year_benchmark "
    "FROM features")
WORK_INTEGRITY_FLAGS_SQL = _statement(
    "SELECT link_key, bad_recommendation_date, bad_completion_date, future_sanction_date, future_completion_date, "
    "negative_sanction_amount, negative_expenditure, missing_sanction_amount, missing_sanction_date FROM features")
WORK_DATA_QUALITY_SQL = _statement(
    "SELECT link_key, data_quality_issue_count, CASE data_quality_issue_count WHEN 0 THEN 'GOOD' WHEN 1 THEN 'WATCH' "
    "WHEN 2 THEN 'POOR' ELSE 'CRITICAL' END AS data_quality_status FROM features")
DUPLICATE_WORK_GROUPS_SQL = _statement(
    "SELECT link_key, work_text, duplicate_group_count, is_duplicate_candidate FROM features")
STABLE_WORK_UID_SQL = _statement("SELECT link_key, work_uid FROM features")
VALIDATE_UNIQUE_WORK_UID_SQL = _statement(
    "SELECT work_uid, count(*) AS works, list_sort(list(link_key ORDER BY link_key)[1:10]) AS examples "
    "FROM features GROUP BY work_uid HAVING count(*) > 1")
FINANCIAL_YEAR_LABEL_SQL = _statement("SELECT link_key, financial_year_label AS financial_year FROM features")
COST_PEER_OUTLIERS_SQL = _statement(
    "SELECT link_key, cost_robust_z, cost_peer_group_n, cost_outlier_score, flag_cost_outlier FROM signals")
DURATION_PEER_OUTLIERS_SQL = _statement(
    "SELECT link_key, duration_robust_z, duration_peer_group_n, duration_outlier_score, flag_duration_outlier "
    "FROM signals")
EXPOSURE_PERCENTILE_SQL = _statement(
    "SELECT link_key, CASE WHEN sanction_amount IS NULL THEN 0.0 ELSE round((rank() OVER (ORDER BY sanction_amount) "
    "+ (count(*) OVER (PARTITION BY sanction_amount) - 1) / 2.0) / count(sanction_amount) OVER () * 100, 2) END "
    "AS financial_exposure_percentile FROM features")
FINANCIAL_SIGNALS_SQL = _statement(
    "SELECT link_key, financial_overspend_severity, flag_disbursement_over_sanction, financial_risk_score FROM ruled")
EXECUTION_SIGNALS_SQL = _statement(
    "SELECT link_key, overdue_open_score, stalled_expenditure_score, flag_overdue_open_work, flag_stalled_expenditure, "
    "execution_risk_score FROM ruled")
DUPLICATE_SIGNALS_SQL = _statement("SELECT link_key, flag_duplicate_candidate, duplicate_risk_score FROM ruled")
INTEGRITY_SIGNALS_SQL = _statement("SELECT link_key, data_integrity_risk_score, flag_bad_dates FROM ruled")
RULE_SCORE_SQL = _statement(
    "SELECT link_key, rule_risk_score, signal_count, independent_signal_count, rule_risk_category FROM ruled")
PRIMARY_RISK_REASON_SQL = _statement(
    "SELECT link_key, CASE WHEN financial_risk_score >= execution_risk_score AND financial_risk_score >= "
    "duplicate_risk_score THEN 'Financial deviation / cost anomaly' WHEN execution_risk_score >= duplicate_risk_score "
    "THEN 'Execution delay / stalled spending' ELSE 'Potential duplicate / similar work' END AS primary_risk_reason "
    "FROM ruled")
HIGH_RISK_EXPOSURE_BY_STATE_SQL = _statement(
    "SELECT state, works, high_rule_works, high_rule_sanction, high_rule_expenditure, "
    "round(high_rule_works * 100.0 / works, 2) AS high_rule_rate_pct, "
    "CASE WHEN sum(high_rule_sanction) OVER () > 0 THEN round(high_rule_sanction / sum(high_rule_sanction) OVER () "
    "* 100, 2) ELSE 0.0 END AS exposure_share_pct FROM ("
    "SELECT state, count(*) AS works, count(*) FILTER (WHERE rule_risk_category IN ('HIGH', 'CRITICAL')) "
    "AS high_rule_works, coalesce(sum(sanction_amount) FILTER (WHERE rule_risk_category IN ('HIGH', 'CRITICAL')), 0.0) "
    "AS high_rule_sanction, coalesce(sum(total_expenditure) FILTER (WHERE rule_risk_category IN ('HIGH', 'CRITICAL')), "
    "0.0) AS high_rule_expenditure FROM ruled GROUP BY state)")


def _audit(source: str, keys: str, key: str) -> str:
    return (f"SELECT '{source}' AS source, coalesce(sum(n), 0) AS rows, count(*) AS keys, "
            f"count(*) FILTER (WHERE n > 1) AS repeated_keys, "
            f"coalesce(list_sort(list(k ORDER BY k) FILTER (WHERE n > 1))[1:10], []) AS examples, "
            f"count(*) FILTER (WHERE n > 1) = 0 AS passed "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {keys} WHERE {key} IS NOT NULL GROUP BY {key})")


JOIN_KEY_AUDIT_SQL = _statement(" UNION ALL ".join([
    _audit("sanctioned", "sanctioned", _key()),
    _audit("recommended", "recommended", _key()),
    _audit("completed", "completed", _key()),
    _audit("allocation", "allocation",
           "CASE WHEN state IS NOT NULL AND mp IS NOT NULL AND constituency IS NOT NULL "
           "THEN state || '|' || mp || '|' || constituency END"),
]))

REFERENCE_SQL = {
    "clean_sanctioned_works": CLEAN_SANCTIONED_WORKS_SQL,
    "clean_recommended_works": CLEAN_RECOMMENDED_WORKS_SQL,
    "clean_completed_works": CLEAN_COMPLETED_WORKS_SQL,
    "clean_work_expenditure": CLEAN_WORK_EXPENDITURE_SQL,
    "clean_mp_allocation": CLEAN_MP_ALLOCATION_SQL,
    "clean_calamity_consent": CLEAN_CALAMITY_CONSENT_SQL,
    "parse_money_values": PARSE_MONEY_VALUES_SQL,
    "parse_date_values": PARSE_DATE_VALUES_SQL,
    "expenditure_summary": EXPENDITURE_SUMMARY_SQL,
    "latest_sanction_per_work": LATEST_SANCTION_PER_WORK_SQL,
    "latest_recommendation_per_work": LATEST_RECOMMENDATION_PER_WORK_SQL,
    "latest_completion_per_work": LATEST_COMPLETION_PER_WORK_SQL,
    "allocation_per_constituency": ALLOCATION_PER_CONSTITUENCY_SQL,
    "join_key_audit": JOIN_KEY_AUDIT_SQL,
    "linked_works": LINKED_WORKS_SQL,
    "work_financial_metrics": WORK_FINANCIAL_METRICS_SQL,
    "work_open_ages": WORK_OPEN_AGES_SQL,
    "work_integrity_flags": WORK_INTEGRITY_FLAGS_SQL,
    "work_data_quality": WORK_DATA_QUALITY_SQL,
    "duplicate_work_groups": DUPLICATE_WORK_GROUPS_SQL,
    "stable_work_uid": STABLE_WORK_UID_SQL,
    "validate_unique_work_uid": VALIDATE_UNIQUE_WORK_UID_SQL,
    "financial_year_label": FINANCIAL_YEAR_LABEL_SQL,
    "cost_peer_outliers": COST_PEER_OUTLIERS_SQL,
    "duration_peer_outliers": DURATION_PEER_OUTLIERS_SQL,
    "exposure_percentile": EXPOSURE_PERCENTILE_SQL,
    "financial_signals": FINANCIAL_SIGNALS_SQL,
    "execution_signals": EXECUTION_SIGNALS_SQL,
    "duplicate_signals": DUPLICATE_SIGNALS_SQL,
    "integrity_signals": INTEGRITY_SIGNALS_SQL,
    "rule_score": RULE_SCORE_SQL,
    "primary_risk_reason": PRIMARY_RISK_REASON_SQL,
    "high_risk_exposure_by_state": HIGH_RISK_EXPOSURE_BY_STATE_SQL,
}
