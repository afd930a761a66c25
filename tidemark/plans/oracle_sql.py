"""SQL statements of query results, by query name, for comparison in tests.

They run in DuckDB over the input tables registered as views under their names
(``churn_landing``, ``churn_source``, ``control_table``, ``dim_location``,
``dim_service``, ``dim_customer``, ``fact_churn``). Queries whose surrogate keys
are left open, approximate estimates and the trained model have no statement.
"""

from __future__ import annotations

from tidemark import schema as S

# Lenient conversion of landed text, as in the staging rules.
_INT_RE = r"^[+-]?[0-9]+(\.0*)?$"
_DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _parse(landed: str, staged: str) -> str:
    v = f'trim("{landed}")'
    if staged in S.BIGINT_COLUMNS:
        return (f"CASE WHEN regexp_matches({v}, '{_INT_RE}') THEN "
                f"TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")
    if staged in S.DOUBLE_COLUMNS:
        return f"CASE WHEN regexp_matches({v}, '{_DEC_RE}') THEN TRY_CAST({v} AS DOUBLE) END"
    if staged in S.TIMESTAMP_COLUMNS:
        return f"CASE WHEN regexp_matches({v}, '{_TS_RE}') THEN TRY_CAST({v} AS TIMESTAMP) END"
    return f'"{landed}"'


def _typed(staged: str) -> bool:
    return staged in S.BIGINT_COLUMNS or staged in S.DOUBLE_COLUMNS or staged in S.TIMESTAMP_COLUMNS


def _invalid_list() -> str:
    parts = []
    for landed, staged in S.LANDING_TO_STAGING:
        if _typed(staged):
            blank = f"(\"{landed}\" IS NULL OR trim(\"{landed}\") = '')"
            parts.append(f"CASE WHEN NOT {blank} AND ({_parse(landed, staged)}) IS NULL "
                         f"THEN '{staged}' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


CONFORMED_CTE = (
    "conformed AS (SELECT "
    + ", ".join(f"{_parse(landed, staged)} AS {staged}" for landed, staged in S.LANDING_TO_STAGING)
    + ", batch_id, " + _invalid_list() + " AS invalid_columns FROM churn_landing)"
)
STAGING_COLS = ", ".join(S.STAGING_COLUMNS)
WM_CTE = ("wm AS (SELECT COALESCE(MAX(last_load_timestamp), TIMESTAMP '1900-01-01') AS w "
          "FROM control_table WHERE table_name = 'dw.staging_churn')")
STAGED_CTE = (f"staged AS (SELECT DISTINCT {STAGING_COLS} FROM conformed, wm "
              "WHERE len(invalid_columns) = 0 AND record_modified > wm.w)")
STAGED_WITH = f"WITH {CONFORMED_CTE}, {WM_CTE}, {STAGED_CTE} "

RENAME_SQL = ("SELECT " + ", ".join(f'"{landed}" AS {staged}' for landed, staged in S.LANDING_TO_STAGING)
              + " FROM churn_landing")
CONFORM_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"
STAGE_SQL = STAGED_WITH + "SELECT * FROM staged"
QUARANTINE_SQL = (f"WITH {CONFORMED_CTE.replace('FROM churn_landing', ', customerid AS raw_id, record_modified AS raw_ts FROM churn_landing')} "
                  "SELECT batch_id, raw_id AS customerid, raw_ts AS record_modified, invalid_columns "
                  "FROM conformed WHERE len(invalid_columns) > 0")
FILTER_NEWER_SQL = (f"WITH {WM_CTE} SELECT l.* FROM churn_landing l, wm WHERE "
                    f"({_parse('record_modified', 'record_modified')}) > wm.w")
LANDED_COLS = ", ".join(f'"{c}"' for c in S.LANDING_COLUMNS)
DISTINCT_LANDING_SQL = f"SELECT {LANDED_COLS}, COUNT(*) AS n FROM churn_landing GROUP BY ALL"
CTAS_SQL = ("SELECT DISTINCT " + ", ".join(f'"{landed}" AS {staged}' for landed, staged in S.LANDING_TO_STAGING)
            + " FROM churn_landing")
COUNT_PER_BATCH_SQL = "SELECT batch_id, COUNT(*) AS rows FROM churn_landing GROUP BY batch_id"

_LATEST = ("latest AS (SELECT customerid, arg_max(struct_pack(gender := gender, seniorcitizen := seniorcitizen, "
           "partner := partner, dependents := dependents, record_modified := record_modified), "
           "struct_pack(t := record_modified, a := COALESCE(gender IS NOT NULL, false), g := gender, "
           "b := seniorcitizen IS NOT NULL, s := seniorcitizen, c := partner IS NOT NULL, p := partner, "
           "d := dependents IS NOT NULL, e := dependents)) AS r FROM staged "
           "WHERE customerid IS NOT NULL GROUP BY customerid)")
LATEST_SQL = (STAGED_WITH.rstrip() + ", " + _LATEST + " SELECT customerid, r.gender AS gender, "
              "r.seniorcitizen AS seniorcitizen, r.partner AS partner, r.dependents AS dependents, "
              "r.record_modified AS record_modified FROM latest")
_CHANGES = (_LATEST + ", changes AS (SELECT l.customerid, d.customer_key, d.gender AS old_gender, "
            "d.seniorcitizen AS old_seniorcitizen, d.partner AS old_partner, d.dependents AS old_dependents, "
            "l.r.gender AS new_gender, l.r.seniorcitizen AS new_seniorcitizen, l.r.partner AS new_partner, "
            "l.r.dependents AS new_dependents FROM latest l JOIN dim_customer d "
            "ON d.customerid = l.customerid AND d.iscurrent WHERE "
            "d.gender IS DISTINCT FROM l.r.gender OR d.seniorcitizen IS DISTINCT FROM l.r.seniorcitizen "
            "OR d.partner IS DISTINCT FROM l.r.partner OR d.dependents IS DISTINCT FROM l.r.dependents)")
CHANGES_SQL = STAGED_WITH.rstrip() + ", " + _CHANGES + " SELECT * FROM changes"
VERSIONS_OF_CHANGED_SQL = (STAGED_WITH.rstrip() + ", " + _CHANGES + " SELECT * FROM dim_customer "
                           "WHERE customerid IN (SELECT customerid FROM changes)")
EXPIRE_SQL = (STAGED_WITH.rstrip() + ", " + _CHANGES + " SELECT customer_key, customerid, gender, "
              "seniorcitizen, partner, dependents, effectivedate, CASE WHEN iscurrent AND customerid IN "
              "(SELECT customerid FROM changes) THEN DATE '2024-10-10' ELSE enddate END AS enddate, "
              "CASE WHEN iscurrent AND customerid IN (SELECT customerid FROM changes) THEN false "
              "ELSE iscurrent END AS iscurrent FROM dim_customer")
LOOKUP_LOCATION_SQL = (STAGED_WITH + "SELECT s.customerid, s.record_modified, s.zip_code, l.location_key "
                       "FROM staged s JOIN dim_location l ON s.zip_code = l.zip_code")
LOOKUP_CUSTOMER_SQL = (STAGED_WITH + "SELECT s.customerid, s.record_modified, d.customer_key FROM staged s "
                       "JOIN dim_customer d ON s.customerid = d.customerid AND d.iscurrent")
_LOC_ON = " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in S.LOCATION_COLUMNS)
_SVC_ON = " AND ".join(f"s.{c} IS NOT DISTINCT FROM v.{c}" for c in S.SERVICE_COLUMNS)
_INT = "CASE WHEN {c} BETWEEN -2147483648 AND 2147483647 THEN CAST({c} AS INTEGER) END"
STAR_JOIN_SQL = (STAGED_WITH + "SELECT s.customerid, s.churn_label, "
                 + ", ".join(_INT.format(c=f's.{c}') + f" AS {c}" for c in ["churn_value", "churn_score", "cltv"])
                 + ", s.churn_reason, d.customer_key, l.location_key, v.service_key FROM staged s "
                 "JOIN dim_customer d ON s.customerid = d.customerid AND d.iscurrent "
                 f"JOIN dim_location l ON {_LOC_ON} JOIN dim_service v ON {_SVC_ON}")
UNRESOLVED_SQL = (STAGED_WITH + ", x AS (SELECT s.customerid, s.record_modified, list_filter(["
                  "CASE WHEN s.customerid IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE "
                  "d.customerid = s.customerid AND d.iscurrent) THEN 'customer' END, "
                  f"CASE WHEN NOT EXISTS (SELECT 1 FROM dim_location l WHERE {_LOC_ON}) THEN 'location' END, "
                  f"CASE WHEN NOT EXISTS (SELECT 1 FROM dim_service v WHERE {_SVC_ON}) THEN 'service' END"
                  "], lambda x: x IS NOT NULL) AS missing FROM staged s) SELECT * FROM x WHERE len(missing) > 0")
UNRESOLVED_SQL = UNRESOLVED_SQL.replace(STAGED_WITH + ", x AS", STAGED_WITH.rstrip() + ", x AS")
CHURN_BY_CONTRACT_SQL = (STAGED_WITH + "SELECT contract, COUNT(*) AS observations, "
                         "COUNT(*) FILTER (WHERE churn_value = 1) AS churned, "
                         "(COUNT(*) FILTER (WHERE churn_value = 1))::DOUBLE / COUNT(*) AS churn_rate, "
                         "AVG(monthlycharges) AS avg_monthlycharges FROM staged GROUP BY contract")

SOURCE_COLS = ", ".join(f'"{c}"' for c in S.LANDING_COLUMNS)
EXTRACT_FULL_SQL = "SELECT * FROM churn_source"
EXTRACT_CHANGED_SQL = "SELECT * FROM churn_source WHERE record_modified > TIMESTAMP '2024-09-30 00:00:00'"
_PREVIEW_ORDER = ("record_modified ASC NULLS FIRST, customerid ASC NULLS FIRST, "
                  + ", ".join(f'"{c}" ASC NULLS FIRST' for c in S.LANDING_COLUMNS
                              if c not in ("customerid", "record_modified")))
PREVIEW_SQL = (f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS position, * "
               f"FROM churn_source ORDER BY {_PREVIEW_ORDER} LIMIT 10")
_NUMBERED = f"numbered AS (SELECT ROW_NUMBER() OVER (ORDER BY {_PREVIEW_ORDER}) - 1 AS position, * FROM churn_source)"
FRACTION_SLICE_SQL = (f"WITH {_NUMBERED}, n AS (SELECT COUNT(*) AS n FROM churn_source) "
                      "SELECT numbered.* FROM numbered, n WHERE position >= 0 AND position < floor(n.n * 0.05)")
APPEND_SLICE_SQL = (f"WITH {_NUMBERED}, n AS (SELECT COUNT(*) AS n FROM churn_source) "
                    f"SELECT * FROM churn_source UNION ALL SELECT {SOURCE_COLS.replace(', \"record_modified\"', '')}, "
                    "TIMESTAMP '2024-10-10 00:05:00' AS record_modified FROM numbered, n "
                    "WHERE position < floor(n.n * 0.05)")
FILL_DEFAULTS_SQL = ("SELECT DISTINCT customerid, gender, senior_citizen AS seniorcitizen, partner, dependents, "
                     "DATE '2024-10-10' AS effectivedate, DATE '9999-12-31' AS enddate, true AS iscurrent "
                     "FROM churn_source")
REPEATED_SOURCE_SQL = (f"SELECT customerid, record_modified, copies FROM (SELECT {SOURCE_COLS}, "
                       "COUNT(*) AS copies FROM churn_source GROUP BY ALL) WHERE copies > 1")

_WM_NAMES = [*S.LOAD_TARGETS, S.EXTRACT_CURSOR, "dw.unknown"]
LOOKUP_WATERMARK_SQL = ("SELECT n.table_name, COALESCE(MAX(c.last_load_timestamp), TIMESTAMP '1900-01-01') "
                        "AS watermark FROM (VALUES " + ", ".join(f"('{n}')" for n in _WM_NAMES)
                        + ") n(table_name) LEFT JOIN control_table c ON c.table_name = n.table_name "
                        "GROUP BY n.table_name")
UPSERT_WATERMARK_SQL = ("SELECT * FROM control_table WHERE table_name IS DISTINCT FROM 'dw.dim_location' "
                        "UNION ALL SELECT 'dw.dim_location', TIMESTAMP '2024-10-09 23:59:59.999999'")
DELETE_CONTROL_SQL = ("SELECT * FROM control_table WHERE NOT COALESCE(table_name = 'dw.dim_location', false)")
WATERMARK_LAG_SQL = (f"WITH {CONFORMED_CTE}, newest AS (SELECT MAX(record_modified) AS m FROM conformed), "
                     "marks AS (SELECT n.table_name, COALESCE(MAX(c.last_load_timestamp), "
                     "TIMESTAMP '1900-01-01') AS watermark FROM (VALUES "
                     + ", ".join(f"('{n}')" for n in S.LOAD_TARGETS)
                     + ") n(table_name) LEFT JOIN control_table c ON c.table_name = n.table_name "
                     "GROUP BY n.table_name) SELECT table_name, watermark, m AS newest_landed, "
                     "GREATEST(CAST(floor((epoch_us(m) - epoch_us(watermark)) / 1000000) AS BIGINT), 0) "
                     "AS lag_seconds FROM marks, newest")
LATE_ROW_SQL = (f"WITH {CONFORMED_CTE}, s AS (SELECT batch_id, "
                f"{_parse('record_modified', 'record_modified')} AS ts, customerid FROM churn_landing), "
                "per AS (SELECT batch_id, MAX(ts) AS m FROM s WHERE ts IS NOT NULL GROUP BY batch_id), "
                "prior AS (SELECT batch_id, MAX(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING "
                "AND 1 PRECEDING) AS prior_max FROM per) "
                "SELECT s.batch_id, s.customerid, s.ts AS record_modified, p.prior_max FROM s JOIN prior p "
                "ON s.batch_id = p.batch_id WHERE s.ts IS NOT NULL AND s.ts <= p.prior_max")

CHURN_BY_STATE_SQL = ("SELECT l.state, COUNT(*) AS observations, CAST(SUM(COALESCE(f.churn_value, 0)) AS BIGINT) "
                      "AS churn_events, CAST(COALESCE(SUM(f.cltv), 0) AS BIGINT) AS total_cltv FROM fact_churn f "
                      "LEFT JOIN dim_location l ON f.location_key = l.location_key GROUP BY l.state")
CHURN_BY_INTERNET_SQL = ("SELECT s.internetservice, COUNT(*) AS observations, COUNT(*) FILTER (WHERE "
                         "f.churn_value = 1) AS churn_events, (COUNT(*) FILTER (WHERE f.churn_value = 1))::DOUBLE "
                         "/ COUNT(*) AS churn_rate FROM fact_churn f LEFT JOIN dim_service s "
                         "ON f.service_key = s.service_key GROUP BY s.internetservice")
CHURN_BY_SEGMENT_SQL = ("SELECT d.seniorcitizen, d.partner, d.dependents, COUNT(*) AS observations, "
                        "COUNT(*) FILTER (WHERE f.churn_value = 1) AS churn_events, (COUNT(*) FILTER (WHERE "
                        "f.churn_value = 1))::DOUBLE / COUNT(*) AS churn_rate FROM fact_churn f LEFT JOIN "
                        "dim_customer d ON f.customer_key = d.customer_key GROUP BY ALL")
TOP_REASONS_SQL = ("SELECT * FROM (SELECT churn_reason, COUNT(*) AS facts, CAST(RANK() OVER (ORDER BY COUNT(*) "
                   "DESC) AS INTEGER) AS rank FROM fact_churn WHERE churn_value = 1 AND churn_reason IS NOT NULL "
                   "GROUP BY churn_reason) WHERE rank <= 10")
CURRENT_VERSIONS_SQL = "SELECT * FROM dim_customer WHERE iscurrent"
AS_OF_SQL = ("SELECT * FROM dim_customer WHERE effectivedate <= DATE '2024-05-01' "
             "AND enddate > DATE '2024-05-01'")
PROFILE_SQL = ("SELECT cur.customerid, cur.customer_key, cur.gender, cur.seniorcitizen, cur.partner, "
               "cur.dependents, v.versions, COALESCE(b.bundles, 0) AS bundles, COALESCE(f.facts, 0) AS facts "
               "FROM (SELECT customerid, arg_max(customer_key, customer_key) AS customer_key, "
               "arg_max_null(gender, customer_key) AS gender, arg_max_null(seniorcitizen, customer_key) AS seniorcitizen, "
               "arg_max_null(partner, customer_key) AS partner, arg_max_null(dependents, customer_key) AS dependents "
               "FROM dim_customer WHERE iscurrent AND customerid IS NOT NULL GROUP BY customerid) cur "
               "JOIN (SELECT customerid, COUNT(*) AS versions FROM dim_customer GROUP BY customerid) v "
               "USING (customerid) LEFT JOIN (SELECT customerid, COUNT(*) AS bundles FROM dim_service "
               "GROUP BY customerid) b USING (customerid) LEFT JOIN (SELECT d.customerid, COUNT(*) AS facts "
               "FROM fact_churn f JOIN dim_customer d ON f.customer_key = d.customer_key "
               "GROUP BY d.customerid) f USING (customerid)")
HISTORY_CHECK_SQL = (
    "WITH d AS (SELECT * FROM dim_customer WHERE customerid IS NOT NULL), "
    "agg AS (SELECT customerid, COUNT(*) AS versions, COUNT(*) FILTER (WHERE iscurrent) AS cur, "
    "bool_or((iscurrent AND enddate <> DATE '9999-12-31') OR (NOT iscurrent AND enddate = DATE '9999-12-31')) "
    "AS mismatch FROM d GROUP BY customerid), "
    "ov AS (SELECT DISTINCT a.customerid FROM d a JOIN d b ON a.customerid = b.customerid "
    "AND a.customer_key < b.customer_key WHERE a.effectivedate < a.enddate AND b.effectivedate < b.enddate "
    "AND a.effectivedate < b.enddate AND b.effectivedate < a.enddate) "
    "SELECT customerid, 'no_current' AS problem, versions FROM agg WHERE cur = 0 "
    "UNION ALL SELECT customerid, 'several_current', versions FROM agg WHERE cur > 1 "
    "UNION ALL SELECT customerid, 'overlap', versions FROM agg WHERE customerid IN (SELECT customerid FROM ov) "
    "UNION ALL SELECT customerid, 'flag_mismatch', versions FROM agg WHERE mismatch")


def _pk(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS column_name, 'duplicate_key' AS problem, "
            f"CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS rows FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING COUNT(*) > 1 UNION ALL SELECT '{table}', '{key}', 'null_key', NULL, "
            f"COUNT(*) FROM {table} WHERE {key} IS NULL HAVING COUNT(*) > 0")


def _fk(column: str, dim: str) -> str:
    return (f"SELECT 'fact_churn' AS table_name, '{column}' AS column_name, 'orphan' AS problem, "
            f"CAST(f.{column} AS VARCHAR) AS key_value, COUNT(*) AS rows FROM fact_churn f WHERE f.{column} "
            f"IS NOT NULL AND f.{column} NOT IN (SELECT {column} FROM {dim} WHERE {column} IS NOT NULL) "
            f"GROUP BY f.{column} UNION ALL SELECT 'fact_churn', '{column}', 'null_reference', NULL, COUNT(*) "
            f"FROM fact_churn WHERE {column} IS NULL HAVING COUNT(*) > 0")


KEY_INTEGRITY_SQL = " UNION ALL ".join([
    _pk("dim_location", "location_key"), _pk("dim_service", "service_key"),
    _pk("dim_customer", "customer_key"), _pk("fact_churn", "churn_key"),
    _pk("control_table", "table_name"), _fk("customer_key", "dim_customer"),
    _fk("location_key", "dim_location"), _fk("service_key", "dim_service")])

_LOC_GROUP = ", ".join(S.LOCATION_COLUMNS)
MERGE_LOCATIONS_SQL = ("WITH m AS (SELECT location_key AS old_location_key, MIN(location_key) OVER (PARTITION BY "
                       f"{_LOC_GROUP}) AS new_location_key FROM dim_location) SELECT f.churn_key, "
                       "m.old_location_key, m.new_location_key FROM fact_churn f JOIN m ON "
                       "f.location_key = m.old_location_key WHERE m.old_location_key <> m.new_location_key")

PROFILE_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(\"{c}\") AS non_null, COUNT(*) - COUNT(\"{c}\") AS nulls, "
    f"COUNT(DISTINCT \"{c}\") AS distinct_values, CAST(MIN(length(\"{c}\")) AS INTEGER) AS min_length, "
    f"CAST(MAX(length(\"{c}\")) AS INTEGER) AS max_length FROM churn_landing"
    for c in [*S.LANDING_COLUMNS, S.BATCH_ID])

# Per-batch staging when batches load in ascending order: the watermark before a
# batch is the greatest of the stored one and every valid stamp of earlier batches.
_STAGED_BY_BATCH = (
    f"WITH {CONFORMED_CTE}, {WM_CTE}, valid AS (SELECT * FROM conformed WHERE len(invalid_columns) = 0), "
    "b AS (SELECT DISTINCT batch_id FROM churn_landing), "
    "per AS (SELECT b.batch_id, MAX(v.record_modified) AS m FROM b LEFT JOIN valid v USING (batch_id) "
    "GROUP BY b.batch_id), "
    "before AS (SELECT batch_id, GREATEST((SELECT w FROM wm), COALESCE(MAX(m) OVER (ORDER BY batch_id ROWS "
    "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1900-01-01')) AS w_before, "
    "GREATEST((SELECT w FROM wm), COALESCE(MAX(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW), TIMESTAMP '1900-01-01')) AS w_after FROM per), "
    f"staged AS (SELECT DISTINCT {STAGING_COLS}, v.batch_id FROM valid v JOIN before USING (batch_id) "
    "WHERE v.record_modified > before.w_before)")
_PER_BATCH = (
    _STAGED_BY_BATCH + ", "
    "counts AS (SELECT b.batch_id, COUNT(s.batch_id) AS staged FROM b LEFT JOIN staged s USING (batch_id) "
    "GROUP BY b.batch_id) ")
BACKFILL_SQL = (_STAGED_BY_BATCH + f" SELECT {STAGING_COLS} FROM valid WHERE record_modified > TIMESTAMP '1900-01-01' "
                f"EXCEPT SELECT {STAGING_COLS} FROM staged")
RELEASE_SQL = (_STAGED_BY_BATCH + f" SELECT {STAGING_COLS} FROM conformed WHERE len(invalid_columns) > 0 "
               f"AND record_modified > TIMESTAMP '1900-01-01' EXCEPT SELECT {STAGING_COLS} FROM staged")
_ATTRS = ", ".join(S.CUSTOMER_ATTRIBUTES)


def _versions(unit: str) -> str:
    """CTEs of all customer versions in ``staged``, where ``unit`` starts with a date."""
    changed = " OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in S.CUSTOMER_ATTRIBUTES)
    latest = ", ".join(f"{c} DESC NULLS LAST" for c in [S.STAMP, *S.CUSTOMER_ATTRIBUTES])
    return (f"states AS (SELECT customerid, {unit} AS unit, {_ATTRS} FROM staged WHERE customerid IS NOT NULL "
            f"QUALIFY ROW_NUMBER() OVER (PARTITION BY customerid, {unit} ORDER BY {latest}) = 1), "
            "opened AS (SELECT *, CAST(strptime(left(unit, 8), '%Y%m%d') AS DATE) AS effectivedate FROM states "
            f"WINDOW w AS (PARTITION BY customerid ORDER BY unit) QUALIFY LAG(unit) OVER w IS NULL OR {changed}), "
            f"versions AS (SELECT ROW_NUMBER() OVER (ORDER BY unit, customerid) AS customer_key, customerid, {_ATTRS}, "
            "effectivedate, COALESCE(LEAD(effectivedate) OVER w, DATE '9999-12-31') AS enddate, "
            "LEAD(unit) OVER w IS NULL AS iscurrent FROM opened WINDOW w AS (PARTITION BY customerid ORDER BY unit))")


_FROM_THE_START = "wm AS (SELECT TIMESTAMP '1900-01-01' AS w)"
CUSTOMER_HISTORY_SQL = (_STAGED_BY_BATCH.replace(WM_CTE, _FROM_THE_START) + f", {_versions('batch_id')} SELECT * FROM versions")
BY_STAMP_SQL = (
    STAGED_WITH.replace(WM_CTE, _FROM_THE_START).rstrip() + f", {_versions("strftime(record_modified, '%Y%m%d')")} "
    f"SELECT s.customerid, s.record_modified, {', '.join(f'v.{c}' for c in S.CUSTOMER_ATTRIBUTES)}, v.effectivedate, "
    "v.enddate, s.churn_label, "
    + ", ".join(_INT.format(c=f"s.{c}") for c in ["churn_value", "churn_score", "cltv"])
    + ", s.churn_reason FROM staged s JOIN versions v ON s.customerid = v.customerid "
    "AND CAST(s.record_modified AS DATE) >= v.effectivedate AND CAST(s.record_modified AS DATE) < v.enddate")
CATCH_UP_SQL = (_PER_BATCH + "SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.batch_id) AS INTEGER) AS iteration, "
                "c.batch_id, c.staged, bf.w_after AS watermark FROM counts c JOIN before bf USING (batch_id)")
RECONCILE_SQL = (_PER_BATCH + ", landed AS (SELECT batch_id, COUNT(*) AS landed, COUNT(*) FILTER (WHERE "
                 "len(invalid_columns) > 0) AS invalid FROM conformed GROUP BY batch_id) "
                 "SELECT l.batch_id, l.landed, l.invalid, c.staged, l.landed - l.invalid - c.staged AS skipped "
                 "FROM landed l JOIN counts c USING (batch_id)")
INCREMENTAL_CONTROL_SQL = (
    _PER_BATCH + ", top AS (SELECT MAX(record_modified) AS m FROM staged) "
    "SELECT * FROM control_table WHERE table_name NOT IN ("
    + ", ".join(f"'{n}'" for n in S.LOAD_TARGETS) + ") UNION ALL "
    + " UNION ALL ".join(
        f"SELECT '{n}', GREATEST(COALESCE((SELECT MAX(last_load_timestamp) FROM control_table WHERE "
        f"table_name = '{n}'), TIMESTAMP '1900-01-01'), (SELECT m FROM top))" for n in S.LOAD_TARGETS))

ORACLE_SQL: dict[str, str] = {
    "rename_landing_columns": RENAME_SQL,
    "conform_staging_types": CONFORM_SQL,
    "stage_new_landing_rows": STAGE_SQL,
    "quarantine_invalid_rows": QUARANTINE_SQL,
    "filter_newer_than_watermark": FILTER_NEWER_SQL,
    "distinct_landing_rows": DISTINCT_LANDING_SQL,
    "create_staging_as_select": CTAS_SQL,
    "count_rows_per_batch": COUNT_PER_BATCH_SQL,
    "latest_row_per_customer": LATEST_SQL,
    "detect_attribute_changes": CHANGES_SQL,
    "versions_of_changed_customers": VERSIONS_OF_CHANGED_SQL,
    "expire_changed_versions": EXPIRE_SQL,
    "lookup_location_key": LOOKUP_LOCATION_SQL,
    "lookup_current_customer_key": LOOKUP_CUSTOMER_SQL,
    "star_join_staging": STAR_JOIN_SQL,
    "unresolved_staged_rows": UNRESOLVED_SQL,
    "churn_rate_by_contract": CHURN_BY_CONTRACT_SQL,
    "extract_full_source": EXTRACT_FULL_SQL,
    "preview_rows": PREVIEW_SQL,
    "fraction_slice": FRACTION_SLICE_SQL,
    "append_stamped_slice_to_source": APPEND_SLICE_SQL,
    "fill_column_defaults": FILL_DEFAULTS_SQL,
    "repeated_source_appends": REPEATED_SOURCE_SQL,
    "lookup_watermark": LOOKUP_WATERMARK_SQL,
    "upsert_watermark": UPSERT_WATERMARK_SQL,
    "delete_control_rows": DELETE_CONTROL_SQL,
    "watermark_lag_report": WATERMARK_LAG_SQL,
    "late_row_report": LATE_ROW_SQL,
    "churn_by_state": CHURN_BY_STATE_SQL,
    "churn_by_internet_service": CHURN_BY_INTERNET_SQL,
    "churn_by_customer_segment": CHURN_BY_SEGMENT_SQL,
    "top_churn_reasons": TOP_REASONS_SQL,
    "current_customer_versions": CURRENT_VERSIONS_SQL,
    "customer_versions_as_of": AS_OF_SQL,
    "current_customer_profile": PROFILE_SQL,
    "scd2_history_check": HISTORY_CHECK_SQL,
    "check_key_integrity": KEY_INTEGRITY_SQL,
    "merge_duplicate_locations": MERGE_LOCATIONS_SQL,
    "profile_landing_columns": PROFILE_LANDING_SQL,
    "catch_up_backlog": CATCH_UP_SQL,
    "backfill_late_rows": BACKFILL_SQL,
    "release_quarantined_rows": RELEASE_SQL,
    "rebuild_customer_history": CUSTOMER_HISTORY_SQL,
    "rebuild_warehouse_by_stamp": BY_STAMP_SQL,
    "reconcile_batch_counts": RECONCILE_SQL,
    "run_incremental_batches": INCREMENTAL_CONTROL_SQL,
}
