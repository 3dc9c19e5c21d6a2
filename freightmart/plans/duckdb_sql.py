"""DuckDB SQL stating what the model and report jobs return.

These statements are an independent restatement of the jobs over the same
tables (registered as views named ``raw_headers``, ``raw_lines``, ...); the
tests run both and compare.  They are test material, not used by the jobs.
"""

from __future__ import annotations

import string

_TITLE_DELIMS = "".join(c for c in string.punctuation if c != "'")


def _clean(col: str) -> str:
    """The label cleaner in DuckDB: '_' to space, capitalise every piece
    between single spaces."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(replace({col}, '_', ' '), ' '), lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), ' ') END"
    )


def _title(col: str) -> str:
    """Title case in DuckDB: upper-case a character at the start or after
    whitespace or ASCII punctuation other than the apostrophe."""
    low = f"lower({col})"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({low}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR strpos('{_TITLE_DELIMS}', substr({low}, i - 1, 1)) > 0 "
        f"OR regexp_matches(substr({low}, i - 1, 1), '^\\s$') "
        f"THEN upper(substr({low}, i, 1)) ELSE substr({low}, i, 1) END), '') END"
    )


# Staging, details and the fact with its details columns, as CTEs.
STAR_CTES = f"""
WITH stg_h AS (
  SELECT shipment_batch_ID, dispatch_date, dispatch_time, completion_date, completion_time,
         {_clean('origin_facility_ID')} AS origin_facility,
         {_clean('shipment_category')} AS shipment_category,
         {_title('handling_class')} AS handling_class, remarks
  FROM (SELECT DISTINCT shipment_batch_ID, dispatch_date, dispatch_time, completion_date, completion_time,
               origin_facility_ID, shipment_category, handling_class, remarks FROM raw_headers)
),
stg_l AS (
  SELECT shipment_batch_ID, {_clean('package_class')} AS package_class, total_weight_kg, load_percentage_bp,
         package_count, {_clean('routing_rules')} AS routing_rules,
         CAST(CASE WHEN destination_hubs IS NULL OR destination_hubs = '' THEN 0
              ELSE len(string_split(destination_hubs, '|')) END AS BIGINT) AS number_destination_hubs
  FROM (SELECT DISTINCT * FROM raw_lines)
),
details AS (
  SELECT DISTINCT shipment_batch_ID, origin_facility, shipment_category, handling_class FROM stg_h
),
fact_d AS (
  SELECT md5(coalesce(h.shipment_batch_ID, '_dbt_utils_surrogate_key_null_')) AS id_shipment_details,
         CASE WHEN l.package_class IS NOT NULL THEN md5(l.package_class) END AS id_package_class,
         h.shipment_batch_ID, h.dispatch_date, h.dispatch_time, h.completion_date, h.completion_time, h.remarks,
         l.total_weight_kg, l.load_percentage_bp, l.package_count, l.number_destination_hubs,
         d.origin_facility, d.shipment_category, d.handling_class, l.package_class
  FROM stg_h h
  LEFT JOIN stg_l l ON h.shipment_batch_ID = l.shipment_batch_ID
  LEFT JOIN details d ON h.shipment_batch_ID = d.shipment_batch_ID
)
"""


def _per_batch(by: str, source: str = "fact_d") -> str:
    """Per (group, batch) weight, packages and same-day / overload flags."""
    return f"""
  SELECT {by}, shipment_batch_ID, sum(total_weight_kg) AS w, sum(package_count) AS p,
         bool_or(coalesce(CAST(dispatch_date AS DATE) = CAST(completion_date AS DATE), false)) AS same_day,
         bool_or(coalesce(load_percentage_bp > 100, false)) AS over
  FROM {source} GROUP BY {by}, shipment_batch_ID"""


STG_BATCH_SHIPMENT_SQL = STAR_CTES + "SELECT * FROM stg_h"
STG_BATCH_METRICS_SQL = STAR_CTES + "SELECT * FROM stg_l"

FACT_SHIPMENTS_SQL = STAR_CTES + """
SELECT id_shipment_details, id_package_class, shipment_batch_ID, dispatch_date, dispatch_time, completion_date,
       completion_time, remarks, total_weight_kg, load_percentage_bp, package_count, number_destination_hubs
FROM fact_d"""

DIM_SHIPMENT_DETAILS_SQL = STAR_CTES + """
SELECT md5(coalesce(shipment_batch_ID, '_dbt_utils_surrogate_key_null_')) AS id_shipment_details, * FROM details"""

DIM_PACKAGE_CLASS_SQL = STAR_CTES + """
SELECT DISTINCT md5(package_class) AS id_package_class, package_class FROM stg_l WHERE package_class IS NOT NULL"""

INT_ROUTING_RULES_SQL = STAR_CTES + f""",
tokens AS (
  SELECT package_class, generate_subscripts(t, 1) - 1 AS pos, unnest(t) AS token
  FROM (SELECT package_class, string_split(routing_rules, '|') AS t FROM stg_l WHERE routing_rules IS NOT NULL)
),
rules AS (
  SELECT package_class, CAST(pos // 4 AS BIGINT) AS rule_index,
         max(CASE WHEN pos % 4 = 0 THEN token END) AS m,
         max(CASE WHEN pos % 4 = 2 THEN token END) AS lo,
         max(CASE WHEN pos % 4 = 3 THEN token END) AS hi
  FROM tokens GROUP BY ALL
)
SELECT package_class, rule_index, {_title('m')} AS rule_metric,
       CASE WHEN regexp_full_match(trim(lo), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(lo) AS DOUBLE) END AS min_threshold,
       CASE WHEN regexp_full_match(trim(hi), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(hi) AS DOUBLE) END AS max_limit
FROM rules"""

FACILITY_KPIS_SQL = STAR_CTES + f""", per_batch AS ({_per_batch('origin_facility')})
SELECT origin_facility, count(shipment_batch_ID) AS batches, avg(w) AS avg_batch_weight_kg,
       nullif(count_if(over), 0) AS overload_shipments,
       coalesce(count_if(over) / nullif(count(shipment_batch_ID), 0), 0.0) AS overloaded_pct
FROM per_batch GROUP BY origin_facility"""

SAME_DAY_COMPLETION_PCT_SQL = STAR_CTES + f""", per_batch AS ({_per_batch('shipment_category')})
SELECT shipment_category, count(*) AS batches, count_if(same_day) AS same_day_batches,
       nullif(count_if(same_day), 0) / count(*) AS same_day_pct
FROM per_batch GROUP BY shipment_category"""

TOTAL_PACKAGES_SQL = STAR_CTES + """
SELECT handling_class, CAST(sum(package_count) AS BIGINT) AS total_packages FROM fact_d GROUP BY handling_class"""

KPI_SUMMARY_SQL = STAR_CTES + """,
b AS (SELECT shipment_batch_ID, sum(total_weight_kg) AS w, sum(package_count) AS p,
             bool_or(coalesce(CAST(dispatch_date AS DATE) = CAST(completion_date AS DATE), false)) AS same_day,
             bool_or(coalesce(load_percentage_bp > 100, false)) AS over
      FROM fact_d GROUP BY ALL)
SELECT count(*) AS batches, nullif(count_if(same_day), 0) / count(*) AS same_day_pct, avg(w) AS avg_batch_weight_kg,
       CAST(sum(p) AS BIGINT) AS total_packages, nullif(count_if(over), 0) AS overload_shipments,
       coalesce(count_if(over) / nullif(count(*), 0), 0.0) AS overloaded_pct
FROM b"""

BATCH_SUMMARY_SQL = STAR_CTES + """
SELECT shipment_batch_ID, count(*) AS fact_rows, count(total_weight_kg) AS line_rows, sum(total_weight_kg) AS total_weight_kg,
       CAST(sum(package_count) AS BIGINT) AS total_packages, max(load_percentage_bp) AS max_load_bp,
       coalesce(max(load_percentage_bp) > 100, false) AS overloaded
FROM (SELECT * FROM fact_d) GROUP BY shipment_batch_ID"""
