"""Reference SQL (DuckDB dialect) stating exactly what each query returns.

The statements run over views named after the raw tables (``adverse_events``,
``patients``, ``drugs``, ...). They are written independently of the Spark
plans, straight from the rules, and the test suite compares both results.
Reference dates are the UTC date of the latest report arrival, as in
``vigilflow.queries``.
"""

from __future__ import annotations

from vigilflow.functions.text import WHITESPACE

# Every whitespace character trimmed around terms, as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

SYMPTOM_CASE = """CASE lower(trim(x, {WS}))
    WHEN 'cardiac arrest' THEN 10 WHEN 'stroke' THEN 10 WHEN 'death' THEN 10
    WHEN 'anaphylaxis' THEN 9 WHEN 'respiratory failure' THEN 9
    WHEN 'liver failure' THEN 8 WHEN 'kidney failure' THEN 8 WHEN 'sepsis' THEN 8
    WHEN 'seizure' THEN 7 WHEN 'breathing difficulty' THEN 7
    WHEN 'bleeding' THEN 6 WHEN 'paralysis' THEN 6
    WHEN 'hospitalized' THEN 5 WHEN 'chest pain' THEN 5
    WHEN 'jaundice' THEN 4 WHEN 'edema' THEN 4
    WHEN 'bruising' THEN 3
    WHEN 'rash' THEN 2 WHEN 'swelling' THEN 2
    WHEN 'nausea' THEN 1 WHEN 'vomiting' THEN 1 WHEN 'headache' THEN 1 WHEN 'fatigue' THEN 1
    WHEN 'dizziness' THEN 1 WHEN 'insomnia' THEN 1 WHEN 'anxiety' THEN 1 WHEN 'itching' THEN 1
    ELSE 0 END"""

OUTCOME_CASE = """CASE lower(trim(outcome, {WS}))
    WHEN 'death' THEN 20 WHEN 'life-threatening' THEN 15 WHEN 'hospitalized' THEN 8
    WHEN 'severe' THEN 6 WHEN 'moderate' THEN 3 WHEN 'mild' THEN 1 ELSE 0 END"""

CLASS_CASE = """CASE lower(drug_class)
    WHEN 'chemotherapy' THEN 5 WHEN 'anticoagulant' THEN 4 WHEN 'immunosuppressant' THEN 4
    WHEN 'antiplatelet' THEN 3 WHEN 'ace_inhibitor' THEN 2 WHEN 'corticosteroid' THEN 2
    WHEN 'ssri' THEN 2 WHEN 'antibiotic' THEN 1 WHEN 'antidiabetic' THEN 1 ELSE 0 END"""

# Strict date of the first ten characters (deadline reading) of an expression E.
STRICT_DATE = """(CASE WHEN regexp_full_match(substr({E}, 1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    THEN CAST(try_strptime(substr({E}, 1, 10), '%Y-%m-%d') AS DATE) END)"""

_LENIENT_RE = "'(?s)([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?'"
# yyyy-MM of the lenient reading of an expression E.
LENIENT_MONTH = """(CASE WHEN regexp_full_match(trim({E}, {WS}), {RE}) THEN strftime(try_strptime(
    regexp_extract(trim({E}, {WS}), {RE}, 1) || '-' ||
    coalesce(nullif(regexp_extract(trim({E}, {WS}), {RE}, 2), ''), '1') || '-' ||
    coalesce(nullif(regexp_extract(trim({E}, {WS}), {RE}, 3), ''), '1'), '%Y-%m-%d'), '%Y-%m') END)"""

AS_OF = "(SELECT CAST(timezone('UTC', max(received_at)) AS DATE) FROM adverse_events)"


def _fill(sql: str) -> str:
    return (sql.replace("{SYMPTOM_CASE}", SYMPTOM_CASE).replace("{OUTCOME_CASE}", OUTCOME_CASE)
            .replace("{CLASS_CASE}", CLASS_CASE).replace("{WS}", WS).replace("{AS_OF}", AS_OF))


def strict_date(expr: str) -> str:
    return STRICT_DATE.replace("{E}", expr)


def lenient_month(expr: str) -> str:
    return _fill(LENIENT_MONTH.replace("{RE}", _LENIENT_RE).replace("{E}", expr))


EVENT_SEVERITY_SCORES_SQL = _fill("""
SELECT *, CAST(symptom_score + outcome_score AS INTEGER) AS severity_score FROM (
  SELECT *,
    CAST(coalesce(list_sum(list_transform(string_split(symptoms, ','), lambda x: {SYMPTOM_CASE})), 0) AS INTEGER)
      AS symptom_score,
    CAST({OUTCOME_CASE} AS INTEGER) AS outcome_score
  FROM adverse_events)
""")

PATIENT_RISK_SCORES_SQL = """
SELECT *, CAST((CASE WHEN age >= 65 THEN 3 WHEN age >= 50 THEN 1 ELSE 0 END)
  + (CASE WHEN has_diabetes THEN 2 ELSE 0 END) + (CASE WHEN has_hypertension THEN 1 ELSE 0 END)
  + (CASE WHEN has_kidney_disease THEN 3 ELSE 0 END) AS INTEGER) AS patient_risk_score
FROM patients
"""

DRUG_RISK_SCORES_SQL = _fill("""
SELECT *, CAST({CLASS_CASE} + (CASE WHEN black_box_warning THEN 3 ELSE 0 END) AS INTEGER)
  AS drug_risk_score
FROM drugs
""")

ENRICHED_EVENTS_SQL = f"""
WITH ev AS ({EVENT_SEVERITY_SCORES_SQL}),
p AS ({PATIENT_RISK_SCORES_SQL}),
d AS ({DRUG_RISK_SCORES_SQL}),
j AS (
  SELECT ev.patient_id, ev.drug_id, ev.event_date, ev.symptoms, ev.severity, ev.outcome,
         ev.reported_by, ev.received_at, ev.source_file, ev.severity_score,
         p.age, p.gender, p.has_diabetes, p.has_hypertension, p.has_kidney_disease, p.patient_risk_score,
         d.drug_name, d.drug_class, d.manufacturer, d.black_box_warning, d.drug_risk_score,
         CAST(ev.severity_score + coalesce(p.patient_risk_score, 0) + coalesce(d.drug_risk_score, 0)
              AS INTEGER) AS total_score
  FROM ev LEFT JOIN p ON ev.patient_id = p.patient_id LEFT JOIN d ON ev.drug_id = d.drug_id),
f AS (
  SELECT *, CASE WHEN total_score >= 30 THEN 'CRITICAL' WHEN total_score >= 20 THEN 'HIGH'
                 WHEN total_score >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
         (coalesce(lower(severity) IN ('life-threatening', 'severe'), false)
          OR coalesce(lower(outcome) IN ('death', 'hospitalized'), false)
          OR total_score >= 20) AS fda_reportable
  FROM j)
SELECT *, CASE WHEN fda_reportable THEN strftime({strict_date('event_date')} + 15, '%Y-%m-%d') END
  AS reporting_deadline
FROM f
"""


def with_silver(body: str) -> str:
    """A statement over the silver table, given as a CTE named ``silver``."""
    return f"WITH silver AS ({ENRICHED_EVENTS_SQL})\n" + _fill(body)


MEASURES = """count(*) AS total_events,
  count(*) FILTER (WHERE outcome = 'death') AS deaths,
  count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events,
  count(*) FILTER (WHERE fda_reportable) AS fda_reportable_count"""

SIGNALS_BODY = f"""
SELECT *, CASE WHEN deaths > 0 THEN 'STRONG' WHEN high_risk_events >= 2 THEN 'MODERATE'
               WHEN total_events >= 2 THEN 'WEAK' ELSE 'MINIMAL' END AS signal_strength,
          (deaths > 0 OR high_risk_events >= 2) AS requires_investigation
FROM (SELECT drug_id, drug_name, drug_class, {MEASURES},
        avg(total_score) AS avg_severity_score, max(total_score) AS max_severity_score,
        count(DISTINCT patient_id) AS unique_patients_affected
      FROM silver GROUP BY drug_id, drug_name, drug_class)
"""

SAFETY_SIGNALS_SQL = with_silver(SIGNALS_BODY)

REPORTABLE_BODY = """
SELECT patient_id, drug_id, drug_name, event_date, symptoms, severity, outcome, total_score,
       risk_tier, reporting_deadline, age, gender, black_box_warning, reported_by,
       CAST(CAST(reporting_deadline AS DATE) - {AS_OF} AS INTEGER) AS days_until_deadline
FROM silver WHERE fda_reportable
"""

REPORTABLE_EVENTS_SQL = with_silver(REPORTABLE_BODY + " ORDER BY reporting_deadline NULLS FIRST")

MONTHLY_TRENDS_BODY = f"""
SELECT year_month, count(*) AS total_events,
       count(*) FILTER (WHERE outcome = 'death') AS deaths,
       count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events,
       avg(total_score) AS avg_severity,
       count(*) FILTER (WHERE fda_reportable) AS fda_reportable_events
FROM (SELECT *, {lenient_month('event_date')} AS year_month FROM silver)
GROUP BY year_month
"""

MONTHLY_TRENDS_SQL = with_silver(MONTHLY_TRENDS_BODY + " ORDER BY year_month NULLS FIRST")

TIER_SUMMARY_SQL = with_silver(f"""
SELECT risk_tier, {MEASURES}, avg(total_score) AS avg_total_score
FROM silver GROUP BY risk_tier
ORDER BY CASE risk_tier WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END
""")

DANGER_ORDER = """deaths DESC,
  CASE signal_strength WHEN 'STRONG' THEN 0 WHEN 'MODERATE' THEN 1 WHEN 'WEAK' THEN 2 ELSE 3 END,
  high_risk_events DESC, drug_id ASC NULLS LAST, drug_name ASC NULLS FIRST, drug_class ASC NULLS FIRST"""

RANKED_COLUMNS = """drug_id, drug_name, drug_class, total_events, deaths, high_risk_events,
  avg_severity_score, signal_strength, requires_investigation"""

DANGEROUS_DRUGS_SQL = with_silver(f"""
, signals AS ({SIGNALS_BODY})
SELECT CAST(row_number() OVER (ORDER BY {DANGER_ORDER}) AS INTEGER) AS rank, {RANKED_COLUMNS}
FROM signals ORDER BY rank
""")

INVESTIGATION_LIST_SQL = with_silver(f"""
, signals AS ({SIGNALS_BODY})
SELECT CAST(row_number() OVER (ORDER BY {DANGER_ORDER}) AS INTEGER) AS rank, {RANKED_COLUMNS}
FROM signals WHERE requires_investigation ORDER BY rank
""")

DEADLINE_COUNTDOWN_SQL = with_silver("""
SELECT patient_id, drug_id, drug_name, event_date, risk_tier, reporting_deadline, days_until_deadline,
       CASE WHEN days_until_deadline IS NULL THEN 'UNKNOWN' WHEN days_until_deadline < 0 THEN 'OVERDUE'
            WHEN days_until_deadline <= 3 THEN 'URGENT' WHEN days_until_deadline <= 7 THEN 'DUE_SOON'
            ELSE 'ON_TRACK' END AS urgency
FROM (SELECT *, CAST(CAST(reporting_deadline AS DATE) - {AS_OF} AS INTEGER) AS days_until_deadline
      FROM silver WHERE fda_reportable)
ORDER BY days_until_deadline NULLS FIRST
""")

RISK_BY_DRUG_CLASS_SQL = with_silver(f"""
SELECT drug_class, {MEASURES}, avg(total_score) AS avg_total_score, max(total_score) AS max_total_score,
       count(DISTINCT drug_id) AS distinct_drugs
FROM silver GROUP BY drug_class ORDER BY avg_total_score DESC
""")

ELDERLY_HIGH_RISK_SQL = with_silver("""
SELECT patient_id, age, gender, has_diabetes, has_hypertension, has_kidney_disease, drug_id, drug_name,
       event_date, symptoms, outcome, total_score, risk_tier
FROM silver
WHERE age >= 65 AND risk_tier IN ('HIGH', 'CRITICAL')
  AND (has_diabetes IS TRUE OR has_hypertension IS TRUE OR has_kidney_disease IS TRUE)
ORDER BY total_score DESC
""")

MONTHLY_CHANGE_SQL = with_silver(f"""
, trends AS ({MONTHLY_TRENDS_BODY}),
m AS (SELECT year_month, total_events, CAST(year_month || '-01' AS DATE) AS d
      FROM trends WHERE year_month IS NOT NULL)
SELECT c.year_month, c.total_events, p.total_events AS prev_events,
       CAST(100.0 AS DOUBLE) * (c.total_events - p.total_events) / p.total_events AS mom_pct
FROM m c LEFT JOIN m p ON p.d = CAST(c.d - INTERVAL 1 MONTH AS DATE)
ORDER BY c.year_month
""")

SYMPTOM_SET = ("list_distinct(list_filter(list_transform(string_split(symptoms, ','), "
               "lambda x: lower(trim(x, {WS}))), lambda x: x <> ''))")

TOP_SYMPTOMS_SQL = with_silver(f"""
SELECT symptom, events, CAST(row_number() OVER (ORDER BY events DESC, symptom) AS INTEGER) AS rank
FROM (SELECT symptom, count(*) AS events
      FROM (SELECT unnest({SYMPTOM_SET}) AS symptom FROM silver
            WHERE risk_tier IN ('HIGH', 'CRITICAL'))
      GROUP BY symptom)
ORDER BY rank
""")

COMORBIDITY_PROFILE_SQL = with_silver(f"""
SELECT has_diabetes, has_hypertension, has_kidney_disease,
       CAST((CASE WHEN has_diabetes THEN 1 ELSE 0 END) + (CASE WHEN has_hypertension THEN 1 ELSE 0 END)
            + (CASE WHEN has_kidney_disease THEN 1 ELSE 0 END) AS INTEGER) AS comorbidity_count,
       {MEASURES}, avg(total_score) AS avg_total_score, avg(severity_score) AS avg_severity_score
FROM silver GROUP BY has_diabetes, has_hypertension, has_kidney_disease
ORDER BY comorbidity_count DESC
""")

BLACK_BOX_OUTCOMES_SQL = with_silver("""
SELECT black_box_warning, total_events, deaths, hospitalized, high_risk_events, fda_reportable_count,
       avg_total_score, CAST(100.0 AS DOUBLE) * deaths / total_events AS death_rate_pct
FROM (SELECT black_box_warning, count(*) AS total_events,
             count(*) FILTER (WHERE outcome = 'death') AS deaths,
             count(*) FILTER (WHERE outcome = 'hospitalized') AS hospitalized,
             count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events,
             count(*) FILTER (WHERE fda_reportable) AS fda_reportable_count,
             avg(total_score) AS avg_total_score
      FROM silver GROUP BY black_box_warning)
""")

LAYER_COUNTS_SQL = with_silver("""
SELECT 'adverse_events' AS table_name, (SELECT count(*) FROM adverse_events) AS row_count
UNION ALL SELECT 'patients', (SELECT count(*) FROM patients)
UNION ALL SELECT 'drugs', (SELECT count(*) FROM drugs)
UNION ALL SELECT 'enriched_events', (SELECT count(*) FROM silver)
UNION ALL SELECT 'reportable_events', (SELECT count(*) FROM silver WHERE fda_reportable)
""")

VALIDATE_LAYERS_SQL = with_silver(f"""
, signals AS ({SIGNALS_BODY}),
trends AS ({MONTHLY_TRENDS_BODY}),
c AS (
  SELECT 'silver_matches_events' AS check_name, (SELECT count(*) FROM adverse_events) AS expected,
         (SELECT count(*) FROM silver) AS actual
  UNION ALL SELECT 'signals_total_matches_silver', (SELECT count(*) FROM silver),
         (SELECT CAST(sum(total_events) AS BIGINT) FROM signals)
  UNION ALL SELECT 'trends_total_matches_silver', (SELECT count(*) FROM silver),
         (SELECT CAST(sum(total_events) AS BIGINT) FROM trends)
  UNION ALL SELECT 'reportable_matches_flags', (SELECT count(*) FROM silver WHERE fda_reportable),
         (SELECT count(*) FROM silver WHERE fda_reportable))
SELECT check_name, expected, actual, expected = actual AS passed FROM c
""")

COMPLIANCE_CHECK_SQL = with_silver("""
SELECT count(*) AS reportable,
       count(*) FILTER (WHERE d < 0) AS overdue,
       count(*) FILTER (WHERE d BETWEEN 0 AND 7) AS due_within_7_days,
       count(*) FILTER (WHERE reporting_deadline IS NULL) AS missing_deadline
FROM (SELECT reporting_deadline, CAST(reporting_deadline AS DATE) - {AS_OF} AS d
      FROM silver WHERE fda_reportable)
""")


# Data quality -----------------------------------------------------------------

def _dup_keys(table: str, key: str, columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, k.{key} AS key_id, k.copies, k.versions,
       coalesce(e.n, 0) AS affected_events
FROM (SELECT {key}, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
      FROM (SELECT {columns}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key} HAVING sum(n) > 1) k
LEFT JOIN (SELECT {key}, count(*) AS n FROM adverse_events WHERE {key} IS NOT NULL GROUP BY {key}) e
  ON k.{key} = e.{key}"""


DIMENSION_KEY_DUPLICATES_SQL = (
    _dup_keys("patients", "patient_id",
              "patient_id, age, gender, weight_kg, has_diabetes, has_hypertension, has_kidney_disease")
    + "\nUNION ALL\n"
    + _dup_keys("drugs", "drug_id",
                "drug_id, drug_name, drug_class, manufacturer, approval_year, black_box_warning"))

ORPHAN_EVENTS_SQL = """
SELECT 'patient' AS kind, patient_id AS key_id, count(*) AS events,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM adverse_events
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'drug', drug_id, count(*), min(received_at), max(received_at)
FROM adverse_events
WHERE drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drugs WHERE drug_id IS NOT NULL)
GROUP BY drug_id
"""


def _shape(expr: str) -> str:
    head = f"substr({expr}, 1, 10)"
    return f"""CASE
      WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           AND try_strptime({expr}, '%Y-%m-%d') IS NOT NULL THEN 'iso_date'
      WHEN regexp_full_match({expr}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T.+')
           AND try_strptime({head}, '%Y-%m-%d') IS NOT NULL THEN 'timestamp'
      WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
           AND try_strptime({expr}, '%Y-%m-%d') IS NOT NULL THEN 'unpadded'
      WHEN regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'month_only' END"""


EVENT_DATE_QUALITY_SQL = _fill(f"""
SELECT category, count(*) AS events, count(deadline_date) AS with_deadline_date, count(ym) AS with_month
FROM (SELECT
  CASE WHEN event_date IS NULL THEN 'null'
       WHEN trim(event_date, {{WS}}) = '' THEN 'blank'
       WHEN ({_shape('event_date')}) IS NOT NULL THEN ({_shape('event_date')})
       WHEN ({_shape('trim(event_date, {WS})')}) IS NOT NULL THEN 'padded'
       WHEN regexp_full_match(event_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'impossible_date'
       ELSE 'other' END AS category,
  {strict_date('event_date')} AS deadline_date,
  {lenient_month('event_date')} AS ym
  FROM adverse_events)
GROUP BY category
""")

UNKNOWN_VOCABULARY_TERMS_SQL = _fill("""
SELECT 'symptoms' AS field, term, count(*) AS occurrences
FROM (SELECT lower(trim(unnest(string_split(symptoms, ',')), {WS})) AS term FROM adverse_events)
WHERE term <> '' AND term NOT IN ('cardiac arrest', 'stroke', 'death', 'anaphylaxis', 'respiratory failure',
  'liver failure', 'kidney failure', 'sepsis', 'seizure', 'breathing difficulty', 'bleeding', 'paralysis',
  'hospitalized', 'chest pain', 'jaundice', 'edema', 'bruising', 'rash', 'swelling', 'nausea', 'vomiting',
  'headache', 'fatigue', 'dizziness', 'insomnia', 'anxiety', 'itching')
GROUP BY term
UNION ALL
SELECT 'outcome', term, count(*)
FROM (SELECT lower(trim(outcome, {WS})) AS term FROM adverse_events)
WHERE term IS NOT NULL AND term NOT IN ('death', 'life-threatening', 'hospitalized', 'severe', 'moderate',
  'mild', 'recovered')
GROUP BY term
UNION ALL
SELECT 'drug_class', term, count(*)
FROM (SELECT lower(drug_class) AS term FROM drugs)
WHERE term IS NOT NULL AND term NOT IN ('chemotherapy', 'anticoagulant', 'immunosuppressant', 'antiplatelet',
  'ace_inhibitor', 'corticosteroid', 'ssri', 'antibiotic', 'antidiabetic')
GROUP BY term
""")

DUPLICATE_REPORTS_SQL = """
SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by,
       count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM adverse_events
GROUP BY patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by
HAVING count(*) > 1
"""

OUTCOME_VARIANT_AUDIT_SQL = _fill("""
SELECT outcome, count(*) AS events, CAST({OUTCOME_CASE} AS INTEGER) AS outcome_score,
       coalesce(outcome = 'death', false) AS counted_as_death,
       coalesce(lower(outcome) IN ('death', 'hospitalized'), false) AS sets_flag
FROM adverse_events GROUP BY outcome
""")

DRUG_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT regexp_replace(lower(regexp_replace(trim(drug_name, {WS}), '[' || {WS} || ']+', ' ', 'g')),
                        ' [0-9]+ mg$', '') AS name_key, drug_name, drug_id
  FROM drugs WHERE drug_name IS NOT NULL)
SELECT name_key, list_sort(list_distinct(list(drug_name))) AS spellings,
       coalesce(list_sort(list_distinct(list(drug_id) FILTER (WHERE drug_id IS NOT NULL))), []::BIGINT[]) AS drug_ids,
       count(*) AS rows
FROM n GROUP BY name_key
HAVING count(DISTINCT drug_name) >= 2 OR count(DISTINCT drug_id) >= 2
""".replace("{WS}", WS)


# Breakdowns -------------------------------------------------------------------

AGE_BAND_GENDER_PROFILE_SQL = with_silver("""
SELECT age_band, gender_code, count(*) AS events,
       count(*) FILTER (WHERE outcome = 'death') AS deaths,
       count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events,
       avg(total_score) AS avg_total_score
FROM (SELECT *,
        CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'unknown' WHEN age < 18 THEN '0-17'
             WHEN age < 50 THEN '18-49' WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
        CASE upper(trim(gender, {WS})) WHEN 'FEMALE' THEN 'F' WHEN 'MALE' THEN 'M'
             ELSE upper(trim(gender, {WS})) END AS gender_code
      FROM silver)
GROUP BY age_band, gender_code
""")

REPORTING_LAG_STATS_SQL = _fill(f"""
WITH l AS (
  SELECT lower(trim(reported_by, {{WS}})) AS reporter,
         CAST(timezone('UTC', received_at) AS DATE) - {strict_date('event_date')} AS lag
  FROM adverse_events),
r AS (SELECT reporter, lag, row_number() OVER (PARTITION BY reporter ORDER BY lag) AS pos,
             count(*) OVER (PARTITION BY reporter) AS n
      FROM l WHERE lag IS NOT NULL)
SELECT reporter, n AS reports,
       CAST(min(lag) FILTER (WHERE pos * 2 >= n) AS INTEGER) AS median_lag_days,
       CAST(min(lag) FILTER (WHERE pos * 10 >= n * 9) AS INTEGER) AS p90_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r GROUP BY reporter, n
""")

SIGNALS_AS_OF_SQL = (f"WITH silver AS (SELECT * FROM ({ENRICHED_EVENTS_SQL}) "
                     "WHERE received_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')\n" + SIGNALS_BODY)

MANUFACTURER_SIGNAL_SUMMARY_SQL = with_silver("""
SELECT manufacturer, count(DISTINCT drug_id) AS drugs, count(*) AS total_events,
       count(*) FILTER (WHERE outcome = 'death') AS deaths,
       count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events,
       count(*) FILTER (WHERE fda_reportable) AS fda_reportable_count,
       avg(total_score) AS avg_total_score,
       count(DISTINCT drug_id) FILTER (WHERE outcome = 'death') AS drugs_with_death
FROM silver GROUP BY manufacturer
""")

REPORTER_TIER_MIX_SQL = with_silver("""
SELECT reporter, risk_tier, events, reportable,
       CAST(100.0 AS DOUBLE) * events / sum(events) OVER (PARTITION BY reporter) AS share_pct
FROM (SELECT lower(trim(reported_by, {WS})) AS reporter, risk_tier, count(*) AS events,
             count(*) FILTER (WHERE fda_reportable) AS reportable
      FROM silver GROUP BY ALL)
""")

MONTH_TIER_CLASS_CUBE_SQL = with_silver(f"""
SELECT year_month, risk_tier, drug_class,
       CAST(CASE grouping(year_month, risk_tier, drug_class) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS grouping_level,
       count(*) AS events, avg(total_score) AS avg_total_score
FROM (SELECT {lenient_month('event_date')} AS year_month, risk_tier, drug_class, total_score FROM silver)
GROUP BY ROLLUP (year_month, risk_tier, drug_class)
""")

TIER_MONTH_PIVOT_SQL = with_silver(f"""
SELECT year_month,
       count(*) FILTER (WHERE risk_tier = 'LOW') AS low_events,
       count(*) FILTER (WHERE risk_tier = 'MEDIUM') AS medium_events,
       count(*) FILTER (WHERE risk_tier = 'HIGH') AS high_events,
       count(*) FILTER (WHERE risk_tier = 'CRITICAL') AS critical_events
FROM (SELECT {lenient_month('event_date')} AS year_month, risk_tier FROM silver)
WHERE year_month IS NOT NULL GROUP BY year_month
""")

PATIENT_EVENT_HISTORY_SQL = with_silver(f"""
, ev AS (SELECT patient_id, count(*) AS reports, count(DISTINCT drug_id) AS drugs,
              min({strict_date('event_date')}) AS first_event_date,
              max({strict_date('event_date')}) AS last_event_date
       FROM adverse_events WHERE patient_id IS NOT NULL GROUP BY patient_id),
sv AS (SELECT patient_id, max(total_score) AS max_total_score,
              count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS high_risk_events
       FROM silver WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT ev.patient_id, reports, drugs, first_event_date, last_event_date, max_total_score,
       coalesce(high_risk_events, 0) AS high_risk_events,
       ev.patient_id IN (SELECT patient_id FROM patients) AS has_record
FROM ev LEFT JOIN sv ON ev.patient_id = sv.patient_id
""")

TOP_PATIENTS_BY_HIGH_RISK_SQL = with_silver("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY high_risk_events DESC, max_total_score DESC, patient_id) AS INTEGER)
           AS rank, patient_id, high_risk_events, max_total_score
  FROM (SELECT patient_id, count(*) AS high_risk_events, max(total_score) AS max_total_score
        FROM silver WHERE patient_id IS NOT NULL AND risk_tier IN ('HIGH', 'CRITICAL') GROUP BY patient_id))
WHERE rank <= 100 ORDER BY rank
""")

DRUG_RANK_WITHIN_CLASS_SQL = with_silver(f"""
, signals AS ({SIGNALS_BODY})
SELECT drug_class,
       CAST(row_number() OVER (PARTITION BY drug_class ORDER BY avg_severity_score DESC, total_events DESC,
                               drug_id, drug_name NULLS FIRST) AS INTEGER) AS class_rank,
       drug_id, drug_name, avg_severity_score, total_events
FROM signals WHERE drug_id IS NOT NULL AND drug_class IS NOT NULL
""")

LATE_ARRIVAL_BREACHES_SQL = with_silver("""
SELECT reported_by, arrival_month, count(*) FILTER (WHERE late > 0) AS breaches,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_days_late,
       count(*) AS reportable_received
FROM (SELECT reported_by, strftime(timezone('UTC', received_at), '%Y-%m') AS arrival_month,
             CAST(timezone('UTC', received_at) AS DATE) - CAST(reporting_deadline AS DATE) AS late
      FROM silver WHERE fda_reportable AND reporting_deadline IS NOT NULL)
GROUP BY reported_by, arrival_month
HAVING count(*) FILTER (WHERE late > 0) > 0
""")

_MORE = {
    "dimension_key_duplicates": DIMENSION_KEY_DUPLICATES_SQL,
    "orphan_events": ORPHAN_EVENTS_SQL,
    "event_date_quality": EVENT_DATE_QUALITY_SQL,
    "unknown_vocabulary_terms": UNKNOWN_VOCABULARY_TERMS_SQL,
    "duplicate_reports": DUPLICATE_REPORTS_SQL,
    "outcome_variant_audit": OUTCOME_VARIANT_AUDIT_SQL,
    "drug_name_variants": DRUG_NAME_VARIANTS_SQL,
    "reporting_lag_stats": REPORTING_LAG_STATS_SQL,
}


# Change feeds -------------------------------------------------------------------

def _cdc_apply(table: str, feed: str, key: str, columns: str) -> str:
    return f"""
WITH ch AS (SELECT DISTINCT ON (change_seq) * FROM {feed} ORDER BY change_seq),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY change_seq DESC) AS r
                          FROM ch) WHERE r = 1)
SELECT DISTINCT {columns} FROM {table} WHERE {key} NOT IN (SELECT {key} FROM latest)
UNION ALL
SELECT {columns} FROM latest WHERE op <> 'D'
"""


_P_COLS = "patient_id, age, gender, weight_kg, has_diabetes, has_hypertension, has_kidney_disease"
_D_COLS = "drug_id, drug_name, drug_class, manufacturer, approval_year, black_box_warning"

PATIENT_CDC_APPLY_SQL = _cdc_apply("patients", "patient_updates", "patient_id", _P_COLS)
DRUG_CDC_APPLY_SQL = _cdc_apply("drugs", "drug_updates", "drug_id", _D_COLS)


def _history(table: str, feed: str, key: str, columns: str) -> str:
    return f"""
WITH ch AS (SELECT DISTINCT ON (change_seq) * FROM {feed} ORDER BY change_seq),
nx AS (SELECT *, lead(changed_at) OVER (PARTITION BY {key} ORDER BY change_seq) AS valid_to FROM ch),
first_change AS (SELECT {key}, arg_min(changed_at, change_seq) AS valid_to FROM ch GROUP BY {key}),
v AS (
  SELECT s.*, CAST(NULL AS BIGINT) AS change_seq, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.valid_to
  FROM (SELECT DISTINCT {columns} FROM {table}) s LEFT JOIN first_change f ON s.{key} = f.{key}
  UNION ALL
  SELECT {columns}, change_seq, changed_at AS valid_from, valid_to FROM nx WHERE op IN ('I', 'U'))
SELECT *, valid_to IS NULL AS is_current FROM v
"""


PATIENT_HISTORY_VERSIONS_SQL = _history("patients", "patient_updates", "patient_id", _P_COLS)
DRUG_HISTORY_VERSIONS_SQL = _history("drugs", "drug_updates", "drug_id", _D_COLS)


def _anomalies(table: str, feed: str, key: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, change_seq, {key} AS key_id, op, kind FROM (
  SELECT *, CASE WHEN op = 'I' AND present THEN 'insert_existing'
                 WHEN op = 'U' AND NOT present THEN 'update_missing'
                 WHEN op = 'D' AND NOT present THEN 'delete_missing' END AS kind
  FROM (SELECT *, CASE WHEN prev_op IS NULL THEN {key} IN (SELECT {key} FROM {table})
                       ELSE prev_op IN ('I', 'U') END AS present
        FROM (SELECT {key}, op, change_seq,
                     lag(op) OVER (PARTITION BY {key} ORDER BY change_seq) AS prev_op
              FROM (SELECT DISTINCT ON (change_seq) * FROM {feed} ORDER BY change_seq))))
WHERE kind IS NOT NULL
UNION ALL
SELECT '{source}', change_seq, any_value({key}), any_value(op), 'redelivered'
FROM {feed} GROUP BY change_seq HAVING count(*) > 1
"""


CDC_ANOMALIES_SQL = (_anomalies("patients", "patient_updates", "patient_id", "patients") + "UNION ALL\n"
                     + _anomalies("drugs", "drug_updates", "drug_id", "drugs"))

# Silver rebuilt on the current dimensions: what the merge must arrive at.
SILVER_UPSERT_FROM_CHANGES_SQL = (
    ENRICHED_EVENTS_SQL
    .replace("\nFROM patients\n", f"\nFROM ({PATIENT_CDC_APPLY_SQL})\n", 1)
    .replace("\nFROM drugs\n", f"\nFROM ({DRUG_CDC_APPLY_SQL})\n", 1))

SIGNALS_AFTER_CHANGES_SQL = f"WITH silver AS ({SILVER_UPSERT_FROM_CHANGES_SQL})\n" + SIGNALS_BODY

_MORE.update({
    "patient_cdc_apply": PATIENT_CDC_APPLY_SQL,
    "drug_cdc_apply": DRUG_CDC_APPLY_SQL,
    "patient_history_versions": PATIENT_HISTORY_VERSIONS_SQL,
    "drug_history_versions": DRUG_HISTORY_VERSIONS_SQL,
    "cdc_anomalies": CDC_ANOMALIES_SQL,
    "silver_upsert_from_changes": SILVER_UPSERT_FROM_CHANGES_SQL,
    "signals_after_changes": SIGNALS_AFTER_CHANGES_SQL,
})


# Time series and alerts -----------------------------------------------------------

ROLLING_THREE_MONTH_DRUG_EVENTS_SQL = f"""
WITH per AS (
  SELECT drug_id, CAST(ym || '-01' AS DATE) AS m, count(*) AS events
  FROM (SELECT drug_id, {lenient_month('event_date')} AS ym FROM adverse_events)
  WHERE drug_id IS NOT NULL AND ym IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT drug_id, CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM per GROUP BY drug_id),
filled AS (SELECT g.drug_id, g.m, coalesce(p.events, 0) AS events
           FROM grid g LEFT JOIN per p ON g.drug_id = p.drug_id AND g.m = p.m)
SELECT drug_id, strftime(m, '%Y-%m') AS year_month, CAST(events AS BIGINT) AS events,
       CAST(sum(events) OVER (PARTITION BY drug_id ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_3m
FROM filled
"""

WEEKLY_SPIKE_DETECTION_SQL = f"""
WITH per AS (
  SELECT drug_id, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS events
  FROM (SELECT drug_id, {strict_date('event_date')} AS d FROM adverse_events)
  WHERE drug_id IS NOT NULL AND d IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT drug_id, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE)
         AS week_start
  FROM per GROUP BY drug_id),
filled AS (SELECT g.drug_id, g.week_start, coalesce(p.events, 0) AS events
           FROM grid g LEFT JOIN per p ON g.drug_id = p.drug_id AND g.week_start = p.week_start),
s AS (SELECT *, count(*) OVER w AS prior_weeks, avg(events) OVER w AS baseline_mean,
             stddev_pop(events) OVER w AS baseline_sd
      FROM filled
      WINDOW w AS (PARTITION BY drug_id ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT drug_id, week_start, CAST(events AS BIGINT) AS events, baseline_mean, baseline_sd FROM s
WHERE prior_weeks = 12 AND events >= 5 AND events > baseline_mean + 3 * baseline_sd
"""

SIGNAL_STRENGTH_HISTORY_SQL = with_silver("""
, per AS (
  SELECT drug_id, date_trunc('month', CAST(timezone('UTC', received_at) AS DATE)) AS m, count(*) AS events,
         count(*) FILTER (WHERE outcome = 'death') AS deaths,
         count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) AS hr
  FROM silver WHERE drug_id IS NOT NULL GROUP BY ALL),
last AS (SELECT date_trunc('month', CAST(timezone('UTC', max(received_at)) AS DATE)) AS hi FROM silver),
grid AS (SELECT drug_id, unnest(generate_series(min(m), (SELECT hi FROM last), INTERVAL 1 MONTH)) AS m
         FROM per GROUP BY drug_id),
cum AS (
  SELECT g.drug_id, g.m,
         sum(coalesce(p.events, 0)) OVER w AS e, sum(coalesce(p.deaths, 0)) OVER w AS d,
         sum(coalesce(p.hr, 0)) OVER w AS h
  FROM grid g LEFT JOIN per p ON g.drug_id = p.drug_id AND g.m = p.m
  WINDOW w AS (PARTITION BY g.drug_id ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT drug_id, strftime(m, '%Y-%m') AS arrival_month, CAST(e AS BIGINT) AS events_so_far,
       CASE WHEN d > 0 THEN 'STRONG' WHEN h >= 2 THEN 'MODERATE' WHEN e >= 2 THEN 'WEAK' ELSE 'MINIMAL' END
         AS signal_strength
FROM cum
""")

NEW_SIGNAL_ALERTS_SQL = with_silver("""
, r AS (SELECT drug_id, received_at, outcome = 'death' AS fatal,
               risk_tier IN ('HIGH', 'CRITICAL') AS hr FROM silver WHERE drug_id IS NOT NULL),
nth AS (
  SELECT drug_id,
         min(received_at) FILTER (WHERE fatal) AS strong_at,
         (SELECT received_at FROM r r2 WHERE r2.drug_id = r1.drug_id ORDER BY received_at LIMIT 1 OFFSET 1)
           AS second_at,
         (SELECT received_at FROM r r2 WHERE r2.drug_id = r1.drug_id AND hr ORDER BY received_at LIMIT 1 OFFSET 1)
           AS second_hr_at
  FROM r r1 GROUP BY drug_id),
lv AS (
  SELECT drug_id, 'STRONG' AS signal_strength, strong_at AS reached_at FROM nth
  UNION ALL SELECT drug_id, 'MODERATE', least(second_hr_at, strong_at) FROM nth
  UNION ALL SELECT drug_id, 'WEAK', least(second_at, second_hr_at, strong_at) FROM nth)
SELECT * FROM lv WHERE reached_at IS NOT NULL
""")

CRITICAL_CLUSTER_ALERTS_SQL = with_silver("""
, c AS (SELECT drug_id, received_at, row_number() OVER () AS rid
        FROM silver WHERE risk_tier = 'CRITICAL' AND drug_id IS NOT NULL)
SELECT a.drug_id, a.received_at, count(*) AS critical_in_window
FROM c a JOIN c b ON a.drug_id = b.drug_id AND b.received_at <= a.received_at
                 AND b.received_at > a.received_at - INTERVAL 7 DAY
GROUP BY a.drug_id, a.received_at, a.rid
HAVING count(*) >= 3
""")

DUPLICATE_REPORT_CLUSTERS_SQL = f"""
WITH b AS (SELECT patient_id, drug_id, {strict_date('event_date')} AS d, outcome FROM adverse_events
           WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL),
days AS (SELECT patient_id, drug_id, d FROM b WHERE d IS NOT NULL GROUP BY ALL),
lab AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 3 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY patient_id, drug_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS cluster
        FROM (SELECT *, d - lag(d) OVER (PARTITION BY patient_id, drug_id ORDER BY d) AS gap FROM days))
SELECT b.patient_id, b.drug_id, min(b.d) AS first_date, max(b.d) AS last_date, count(*) AS reports,
       count(DISTINCT b.outcome) AS distinct_outcomes
FROM b JOIN lab ON b.patient_id = lab.patient_id AND b.drug_id = lab.drug_id AND b.d = lab.d
GROUP BY b.patient_id, b.drug_id, lab.cluster
HAVING count(*) >= 2
"""

_MORE.update({
    "rolling_three_month_drug_events": ROLLING_THREE_MONTH_DRUG_EVENTS_SQL,
    "weekly_spike_detection": WEEKLY_SPIKE_DETECTION_SQL,
    "duplicate_report_clusters": DUPLICATE_REPORT_CLUSTERS_SQL,
})


# Disproportionality and co-occurrence -----------------------------------------------

_SETS = f"""
rows AS (SELECT drug_id, {SYMPTOM_SET} AS s FROM adverse_events WHERE drug_id IS NOT NULL),
mentions AS (SELECT drug_id, unnest(s) AS term FROM rows),
tab AS (
  SELECT p.drug_id, p.term, p.a, nd.n - p.a AS b, nt.n - p.a AS c,
         (SELECT count(*) FROM rows) - nd.n - nt.n + p.a AS d, (SELECT count(*) FROM rows) AS n
  FROM (SELECT drug_id, term, count(*) AS a FROM mentions GROUP BY ALL) p
  JOIN (SELECT drug_id, count(*) AS n FROM rows GROUP BY drug_id) nd ON p.drug_id = nd.drug_id
  JOIN (SELECT term, count(*) AS n FROM mentions GROUP BY term) nt ON p.term = nt.term)
""".replace("{WS}", WS)

DRUG_SYMPTOM_PRR_SQL = f"""
WITH {_SETS},
s AS (
  SELECT drug_id, term, a, b, c, d,
         CASE WHEN c * 1.0 / (c + d) <> 0 AND c + d <> 0 THEN (a * 1.0 / (a + b)) / (c * 1.0 / (c + d)) END AS prr,
         CASE WHEN b * c <> 0 THEN (a * 1.0 * d) / (b * 1.0 * c) END AS ror,
         CASE WHEN (a + b) * 1.0 * (c + d) * (a + c) * (b + d) <> 0
              THEN n * 1.0 * (a * 1.0 * d - b * 1.0 * c) * (a * 1.0 * d - b * 1.0 * c)
                   / ((a + b) * 1.0 * (c + d) * (a + c) * (b + d)) END AS chi_square
  FROM tab WHERE a >= 3)
SELECT drug_id, term, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b, CAST(c AS BIGINT) AS c,
       CAST(d AS BIGINT) AS d, CAST(prr AS DOUBLE) AS prr, CAST(ror AS DOUBLE) AS ror,
       CAST(chi_square AS DOUBLE) AS chi_square, coalesce(prr >= 2 AND chi_square >= 4, false) AS signal
FROM s
"""

DRUG_DEATH_ROR_SQL = """
WITH r AS (SELECT drug_id, coalesce(outcome = 'death', false) AS fatal FROM adverse_events
           WHERE drug_id IS NOT NULL),
t AS (SELECT drug_id, count(*) FILTER (WHERE fatal) AS a, count(*) FILTER (WHERE NOT fatal) AS b FROM r
      GROUP BY drug_id),
x AS (SELECT drug_id, a, b, (SELECT count(*) FILTER (WHERE fatal) FROM r) - a AS c,
             (SELECT count(*) FILTER (WHERE NOT fatal) FROM r) - b AS d FROM t),
y AS (SELECT *, CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0
                     THEN (a * 1.0 * d) / (b * 1.0 * c) END AS ror,
             sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d) AS s FROM x)
SELECT drug_id, a, b, CAST(c AS BIGINT) AS c, CAST(d AS BIGINT) AS d, CAST(ror AS DOUBLE) AS ror,
       CAST(CASE WHEN ror IS NOT NULL THEN exp(ln(ror) - 1.96 * s) END AS DOUBLE) AS ror_lower,
       CAST(CASE WHEN ror IS NOT NULL THEN exp(ln(ror) + 1.96 * s) END AS DOUBLE) AS ror_upper
FROM y
"""

DRUG_SYMPTOM_IC_SQL = f"""
WITH {_SETS},
e AS (SELECT drug_id, term, a, (a + b) * 1.0 * (a + c) / n AS expected FROM tab),
i AS (SELECT *, log2((a + 0.5) / (expected + 0.5)) AS ic FROM e)
SELECT drug_id, term, CAST(a AS BIGINT) AS a, CAST(expected AS DOUBLE) AS expected, CAST(ic AS DOUBLE) AS ic,
       CAST(ic - 3.3 * pow(a + 0.5, -0.5) - 2 * pow(a + 0.5, -1.5) AS DOUBLE) AS ic025,
       ic - 3.3 * pow(a + 0.5, -0.5) - 2 * pow(a + 0.5, -1.5) > 0 AS signal
FROM i
"""

SYMPTOM_COOCCURRENCE_SQL = f"""
WITH sets AS (SELECT list_sort({SYMPTOM_SET}) AS s FROM adverse_events),
singles AS (SELECT term, count(*) AS n FROM (SELECT unnest(s) AS term FROM sets) GROUP BY term),
pairs AS (
  SELECT x.t AS term_a, y.t AS term_b, count(*) AS events
  FROM (SELECT s, row_number() OVER () AS rid FROM sets) r,
       LATERAL (SELECT unnest(r.s) AS t) x, LATERAL (SELECT unnest(r.s) AS t) y
  WHERE x.t < y.t GROUP BY ALL)
SELECT term_a, term_b, events, sa.n AS term_a_events, sb.n AS term_b_events
FROM pairs JOIN singles sa ON sa.term = term_a JOIN singles sb ON sb.term = term_b
""".replace("{WS}", WS)

POLYPHARMACY_PAIRS_SQL = """
WITH pd AS (SELECT patient_id, drug_id, bool_or(coalesce(outcome = 'death', false)) AS fatal
            FROM adverse_events WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL GROUP BY ALL)
SELECT a.drug_id AS drug_a, b.drug_id AS drug_b, count(*) AS patients,
       count(*) FILTER (WHERE a.fatal OR b.fatal) AS death_patients
FROM pd a JOIN pd b ON a.patient_id = b.patient_id AND a.drug_id < b.drug_id
GROUP BY ALL HAVING count(*) >= 3
"""

_MORE.update({
    "drug_symptom_prr": DRUG_SYMPTOM_PRR_SQL,
    "drug_death_ror": DRUG_DEATH_ROR_SQL,
    "drug_symptom_ic": DRUG_SYMPTOM_IC_SQL,
    "symptom_cooccurrence": SYMPTOM_COOCCURRENCE_SQL,
    "polypharmacy_pairs": POLYPHARMACY_PAIRS_SQL,
})


REPORTABLE_WORKLOAD_BY_DRUG_SQL = with_silver("""
SELECT drug_id, drug_name, count(*) AS reportable,
       count(*) FILTER (WHERE d < 0) AS overdue,
       count(*) FILTER (WHERE d BETWEEN 0 AND 7) AS due_within_7_days,
       count(*) FILTER (WHERE d > 7) AS due_later,
       count(*) FILTER (WHERE reporting_deadline IS NULL) AS missing_deadline
FROM (SELECT drug_id, drug_name, reporting_deadline, CAST(reporting_deadline AS DATE) - {AS_OF} AS d
      FROM silver WHERE fda_reportable)
GROUP BY drug_id, drug_name
""")


OUTCOME_MIX_BY_DRUG_CLASS_SQL = with_silver("""
SELECT drug_class, outcome, events,
       CAST(100.0 AS DOUBLE) * events / sum(events) OVER (PARTITION BY drug_class) AS share_pct
FROM (SELECT drug_class, lower(trim(outcome, {WS})) AS outcome, count(*) AS events FROM silver GROUP BY ALL)
""")

SIGNAL_STRENGTH_BY_CLASS_SQL = with_silver(f"""
, signals AS ({SIGNALS_BODY})
SELECT drug_class, count(*) AS signals,
       count(*) FILTER (WHERE signal_strength = 'STRONG') AS strong_signals,
       count(*) FILTER (WHERE signal_strength = 'MODERATE') AS moderate_signals,
       count(*) FILTER (WHERE signal_strength = 'WEAK') AS weak_signals,
       count(*) FILTER (WHERE signal_strength = 'MINIMAL') AS minimal_signals,
       count(*) FILTER (WHERE requires_investigation) AS requiring_investigation
FROM signals GROUP BY drug_class
""")

# Follow-up of submissions and changed records -------------------------------------------

SUBMISSION_RECONCILIATION_SQL = with_silver("""
, ev AS (SELECT patient_id, drug_id, event_date, count(*) AS reports FROM adverse_events GROUP BY ALL),
fl AS (SELECT patient_id, drug_id, event_date, max(reporting_deadline) AS reporting_deadline
       FROM silver WHERE fda_reportable GROUP BY patient_id, drug_id, event_date),
su AS (SELECT patient_id, drug_id, event_date, min(submitted_at) AS first_submitted
       FROM regulator_submissions WHERE submitted_at IS NOT NULL GROUP BY patient_id, drug_id, event_date),
cases AS (SELECT patient_id, drug_id, event_date FROM fl UNION SELECT patient_id, drug_id, event_date FROM su)
SELECT c.patient_id, c.drug_id, c.event_date, coalesce(ev.reports, 0) AS reports, fl.reporting_deadline,
       su.first_submitted,
       CASE WHEN ev.reports IS NULL THEN 'NO_REPORT'
            WHEN NOT EXISTS (SELECT 1 FROM fl f WHERE f.patient_id IS NOT DISTINCT FROM c.patient_id
                             AND f.drug_id IS NOT DISTINCT FROM c.drug_id
                             AND f.event_date IS NOT DISTINCT FROM c.event_date) THEN 'NOT_REQUIRED'
            WHEN su.first_submitted IS NULL THEN 'MISSING'
            WHEN fl.reporting_deadline IS NULL THEN 'NO_DEADLINE'
            WHEN CAST(timezone('UTC', su.first_submitted) AS DATE) <= CAST(fl.reporting_deadline AS DATE) THEN 'ON_TIME'
            ELSE 'LATE' END AS status
FROM cases c
LEFT JOIN ev ON c.patient_id IS NOT DISTINCT FROM ev.patient_id AND c.drug_id IS NOT DISTINCT FROM ev.drug_id
            AND c.event_date IS NOT DISTINCT FROM ev.event_date
LEFT JOIN fl ON c.patient_id IS NOT DISTINCT FROM fl.patient_id AND c.drug_id IS NOT DISTINCT FROM fl.drug_id
            AND c.event_date IS NOT DISTINCT FROM fl.event_date
LEFT JOIN su ON c.patient_id IS NOT DISTINCT FROM su.patient_id AND c.drug_id IS NOT DISTINCT FROM su.drug_id
            AND c.event_date IS NOT DISTINCT FROM su.event_date
""")

REPORTABLE_BACKLOG_TREND_SQL = with_silver("""
, su AS (SELECT patient_id, drug_id, event_date, min(submitted_at) AS sent
         FROM regulator_submissions GROUP BY patient_id, drug_id, event_date),
r AS (SELECT timezone('UTC', s.received_at) AS received, CAST(s.reporting_deadline AS DATE) AS deadline,
             timezone('UTC', su.sent) AS sent
      FROM silver s LEFT JOIN su ON s.patient_id IS NOT DISTINCT FROM su.patient_id
        AND s.drug_id IS NOT DISTINCT FROM su.drug_id AND s.event_date IS NOT DISTINCT FROM su.event_date
      WHERE s.fda_reportable),
w AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(timezone('UTC', received_at))),
                                         date_trunc('week', max(timezone('UTC', received_at))), INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM adverse_events),
t AS (SELECT week_start,
        count(*) FILTER (WHERE received >= week_start) AS received,
        count(*) FILTER (WHERE received >= week_start AND deadline IS NULL) AS received_without_deadline,
        count(*) FILTER (WHERE (sent IS NULL OR sent >= week_start + 7) AND deadline IS NULL) AS open_without_deadline,
        count(*) FILTER (WHERE (sent IS NULL OR sent >= week_start + 7) AND deadline < week_start + 7) AS overdue_backlog
      FROM w LEFT JOIN r ON received < week_start + 7 GROUP BY week_start)
SELECT *, overdue_backlog - coalesce(lag(overdue_backlog) OVER (ORDER BY week_start), 0) AS backlog_change FROM t
""")

_STRENGTH = """CASE WHEN count(*) FILTER (WHERE outcome = 'death') > 0 THEN 'STRONG'
    WHEN count(*) FILTER (WHERE risk_tier IN ('HIGH', 'CRITICAL')) >= 2 THEN 'MODERATE'
    WHEN count(*) >= 2 THEN 'WEAK' ELSE 'MINIMAL' END"""

SIGNAL_BY_MANUFACTURER_CLASS_SQL = with_silver(f"""
, g AS (SELECT manufacturer, drug_class, {_STRENGTH} AS signal_strength FROM silver GROUP BY manufacturer, drug_class),
d AS (SELECT manufacturer, drug_class, drug_id, {_STRENGTH} AS s FROM silver WHERE drug_id IS NOT NULL
      GROUP BY manufacturer, drug_class, drug_id)
SELECT g.manufacturer, g.drug_class, g.signal_strength, count(d.drug_id) AS drugs,
       count(*) FILTER (WHERE s = 'STRONG') / nullif(count(d.drug_id), 0) AS strong_share,
       count(*) FILTER (WHERE s = 'MODERATE') / nullif(count(d.drug_id), 0) AS moderate_share,
       count(*) FILTER (WHERE s = 'WEAK') / nullif(count(d.drug_id), 0) AS weak_share,
       count(*) FILTER (WHERE s = 'MINIMAL') / nullif(count(d.drug_id), 0) AS minimal_share
FROM g LEFT JOIN d ON g.manufacturer IS NOT DISTINCT FROM d.manufacturer AND g.drug_class IS NOT DISTINCT FROM d.drug_class
GROUP BY g.manufacturer, g.drug_class, g.signal_strength
""")

PATIENT_POLYPHARMACY_RISK_SQL = with_silver(f"""
, r AS (SELECT patient_id, drug_id, {strict_date('event_date')} AS day, max(total_score) AS score FROM silver
        WHERE patient_id IS NOT NULL AND drug_id IS NOT NULL GROUP BY ALL),
c AS (SELECT a.patient_id, max(a.score) AS score FROM r a JOIN r b
      ON a.patient_id = b.patient_id AND a.drug_id <> b.drug_id AND abs(a.day - b.day) <= 30 GROUP BY a.patient_id)
SELECT e.patient_id, count(DISTINCT e.drug_id) AS drugs, max(c.score) AS max_concurrent_score
FROM adverse_events e LEFT JOIN c ON e.patient_id = c.patient_id WHERE e.patient_id IS NOT NULL GROUP BY e.patient_id
""")

BOXED_WARNING_EFFECT_SQL = f"""
WITH v AS ({DRUG_HISTORY_VERSIONS_SQL}),
o AS (SELECT drug_id, change_seq, valid_from, coalesce(black_box_warning, false) AS warned,
             row_number() OVER (PARTITION BY drug_id ORDER BY change_seq NULLS FIRST) AS place FROM v),
g AS (SELECT drug_id, arg_min(valid_from, change_seq) FILTER (WHERE warned) AS gained_at FROM o GROUP BY drug_id
      HAVING bool_or(warned) AND NOT bool_or(warned AND (place = 1 OR change_seq IS NULL)))
SELECT g.drug_id, g.gained_at,
       count(*) FILTER (WHERE received_at < gained_at) AS reports_before,
       count(*) FILTER (WHERE received_at >= gained_at) AS reports_after,
       count(*) FILTER (WHERE received_at < gained_at AND outcome = 'death') AS deaths_before,
       count(*) FILTER (WHERE received_at >= gained_at AND outcome = 'death') AS deaths_after,
       count(*) FILTER (WHERE received_at < gained_at AND outcome = 'hospitalized') AS hospitalized_before,
       count(*) FILTER (WHERE received_at >= gained_at AND outcome = 'hospitalized') AS hospitalized_after,
       (SELECT max(received_at) FROM adverse_events) >= gained_at + INTERVAL 8760 HOUR AS full_year_after
FROM g LEFT JOIN adverse_events e ON g.drug_id = e.drug_id AND received_at >= gained_at - INTERVAL 8760 HOUR
  AND received_at < gained_at + INTERVAL 8760 HOUR
GROUP BY g.drug_id, g.gained_at
"""


def _states(table: str, feed: str, key: str, columns: str) -> str:
    """For each report and record key, the records left by the changes committed up to its arrival."""
    return f"""
SELECT m.{key}, m.received_at, {", ".join("c." + name for name in columns.split(", ") if name != key)}
FROM (SELECT e.{key}, e.received_at, max(change_seq) AS change_seq
      FROM (SELECT DISTINCT {key}, received_at FROM adverse_events) e
      JOIN {feed} u ON e.{key} = u.{key} AND changed_at <= received_at GROUP BY ALL) m
JOIN (SELECT DISTINCT ON (change_seq) * FROM {feed}) c ON c.change_seq = m.change_seq WHERE c.op <> 'D'
UNION ALL
SELECT s.{key}, e.received_at, {", ".join("s." + name for name in columns.split(", ") if name != key)}
FROM (SELECT DISTINCT {columns} FROM {table}) s
JOIN (SELECT DISTINCT {key}, received_at FROM adverse_events) e ON s.{key} = e.{key}
WHERE NOT EXISTS (SELECT 1 FROM {feed} u WHERE u.{key} = s.{key} AND changed_at <= e.received_at)
"""


POINT_IN_TIME_SCORES_SQL = (
    "SELECT patient_id, drug_id, event_date, symptoms, severity, outcome, reported_by, received_at, source_file,\n"
    "       patient_risk_score, drug_risk_score, total_score, risk_tier, fda_reportable FROM ("
    + ENRICHED_EVENTS_SQL
    .replace("\nFROM patients\n", f"\nFROM ({_states('patients', 'patient_updates', 'patient_id', _P_COLS)})\n", 1)
    .replace("\nFROM drugs\n", f"\nFROM ({_states('drugs', 'drug_updates', 'drug_id', _D_COLS)})\n", 1)
    .replace("ON ev.patient_id = p.patient_id", "ON ev.patient_id = p.patient_id AND ev.received_at = p.received_at")
    .replace("ON ev.drug_id = d.drug_id", "ON ev.drug_id = d.drug_id AND ev.received_at = d.received_at") + ")")

DISPROPORTIONALITY_ONSET_SQL = f"""
WITH r AS (SELECT drug_id, {SYMPTOM_SET} AS s, date_trunc('quarter', timezone('UTC', received_at)) AS q
           FROM adverse_events WHERE drug_id IS NOT NULL),
m AS (SELECT drug_id, q, unnest(s) AS term FROM r),
qs AS (SELECT DISTINCT q AS upto FROM r),
p AS (SELECT upto, drug_id, term, count(*) AS a FROM qs JOIN m ON q <= upto GROUP BY ALL HAVING count(*) >= 3),
t AS (SELECT p.*, nd - a AS b, nt - a AS c, n - nd - nt + a AS d, n FROM p
      JOIN (SELECT upto, drug_id, count(*) AS nd FROM qs JOIN r ON q <= upto GROUP BY ALL) USING (upto, drug_id)
      JOIN (SELECT upto, term, count(*) AS nt FROM qs JOIN m ON q <= upto GROUP BY ALL) USING (upto, term)
      JOIN (SELECT upto, count(*) AS n FROM qs JOIN r ON q <= upto GROUP BY ALL) USING (upto)),
x AS (SELECT *, CASE WHEN c > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
             n * power(a::DOUBLE * d - b::DOUBLE * c, 2)
               / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square FROM t),
f AS (SELECT * FROM x WHERE prr >= 2 AND chi_square >= 4)
SELECT drug_id, term, year(min(upto)) || '-Q' || quarter(min(upto)) AS first_quarter, arg_min(a, upto) AS a,
       arg_min(prr, upto) AS prr, arg_min(chi_square, upto) AS chi_square, max(upto) = (SELECT max(upto) FROM qs) AS still_signal
FROM f GROUP BY drug_id, term
""".replace("{WS}", WS)

_MORE.update({
    "boxed_warning_effect": BOXED_WARNING_EFFECT_SQL,
    "disproportionality_onset": DISPROPORTIONALITY_ONSET_SQL,
})


PERIODIC_SAFETY_REPORT_SQL = with_silver(f"""
, terms AS (
  SELECT drug_id, fda_reportable AS serious, day >= DATE '2024-07-01' AS recent,
         unnest(CASE WHEN len(s) > 0 THEN s ELSE [NULL] END) AS term
  FROM (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS day, {SYMPTOM_SET} AS s FROM silver)
  WHERE day <= DATE '2024-12-31')
SELECT drug_id, term, count(*) FILTER (WHERE serious AND recent) AS serious_period,
       count(*) FILTER (WHERE NOT serious AND recent) AS other_period,
       count(*) FILTER (WHERE serious) AS serious_total, count(*) FILTER (WHERE NOT serious) AS other_total,
       min(recent) AS new_in_period
FROM terms GROUP BY drug_id, term
""")

# Silver knows the present total; the proposal adds its difference to it.
SCORING_CHANGE_IMPACT_SQL = with_silver("""
, changed AS (
  SELECT *, total_score + CAST(coalesce(list_sum(list_transform(string_split(symptoms, ','), lambda x:
           CASE lower(trim(x, {WS})) WHEN 'heart attack' THEN 10 WHEN 'bleeding' THEN -2 ELSE 0 END)), 0) AS INTEGER)
         + CASE WHEN lower(trim(outcome, {WS})) = 'fatal' THEN 20 ELSE 0 END
         + CASE WHEN lower(drug_class) = 'opioid' THEN 4 ELSE 0 END AS new_score
  FROM silver),
rated AS (
  SELECT *, CASE WHEN total_score >= 30 THEN 3 WHEN total_score >= 20 THEN 2 WHEN total_score >= 10 THEN 1 ELSE 0 END AS old_tier,
         CASE WHEN new_score >= 30 THEN 3 WHEN new_score >= 20 THEN 2 WHEN new_score >= 10 THEN 1 ELSE 0 END AS new_tier,
         coalesce(lower(severity) IN ('life-threatening', 'severe'), false)
           OR coalesce(lower(outcome) IN ('death', 'hospitalized'), false) OR new_score >= 20 AS new_flag
  FROM changed)
SELECT drug_id, count(*) AS events, count(*) FILTER (WHERE new_score <> total_score) AS rescored,
       count(*) FILTER (WHERE new_tier > old_tier) AS tier_raised, count(*) FILTER (WHERE new_tier < old_tier) AS tier_lowered,
       count(*) FILTER (WHERE new_flag AND NOT fda_reportable) AS flag_gained,
       count(*) FILTER (WHERE fda_reportable AND NOT new_flag) AS flag_lost,
       CASE WHEN count(*) FILTER (WHERE outcome = 'death') > 0 THEN 'STRONG' WHEN count(*) FILTER (WHERE old_tier >= 2) >= 2
            THEN 'MODERATE' WHEN count(*) >= 2 THEN 'WEAK' ELSE 'MINIMAL' END AS signal_before,
       CASE WHEN count(*) FILTER (WHERE outcome = 'death') > 0 THEN 'STRONG' WHEN count(*) FILTER (WHERE new_tier >= 2) >= 2
            THEN 'MODERATE' WHEN count(*) >= 2 THEN 'WEAK' ELSE 'MINIMAL' END AS signal_after
FROM rated GROUP BY drug_id HAVING rescored > 0
""")
_MORE["scoring_change_impact"] = SCORING_CHANGE_IMPACT_SQL


def all_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query whose result SQL states exactly."""
    return {
        **_MORE,
    }
