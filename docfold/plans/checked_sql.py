"""DuckDB SQL that states the record checks independently of Spark.

The tests run each query's reference SQL in DuckDB over the same tables and
compare results. ``CHECKED_CHANGES`` is the shared first step: every
change_log row with its check code, destination and delete flag.
"""

# Java white space as an RE2 character class (Character.isWhitespace).
JAVA_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

CHECKED_CHANGES = rf"""
checked AS (
  SELECT c.*,
    CASE
      WHEN value IS NULL THEN 'DROPPED'
      WHEN NOT json_valid(value) THEN 'MALFORMED_JSON'
      WHEN json_type(value) = 'NULL' THEN 'DROPPED'
      WHEN json_type(value) <> 'OBJECT' THEN 'NOT_OBJECT'
      WHEN json_type(value, '$.projectname') NOT IN ('VARCHAR', 'NULL') THEN 'NOT_STRING:projectname'
      WHEN json_type(value, '$.projectname') IS NULL OR json_type(value, '$.projectname') = 'NULL'
        OR regexp_full_match(json_extract_string(value, '$.projectname'), '{JAVA_WHITESPACE_CLASS}*')
        THEN 'MISSING:projectname'
      WHEN json_type(value, '$.resourcename') NOT IN ('VARCHAR', 'NULL') THEN 'NOT_STRING:resourcename'
      WHEN json_type(value, '$.resourcename') IS NULL OR json_type(value, '$.resourcename') = 'NULL'
        OR regexp_full_match(json_extract_string(value, '$.resourcename'), '{JAVA_WHITESPACE_CLASS}*')
        THEN 'MISSING:resourcename'
      WHEN json_type(value, '$.__deleted') NOT IN ('VARCHAR', 'NULL') THEN 'NOT_STRING:__deleted'
      ELSE 'OK'
    END AS check_code
  FROM change_log c
),
routed AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", headers,
    replace(json_extract_string(value, '$.projectname'), '.', '-') || '$'
      || replace(json_extract_string(value, '$.resourcename'), '.', '-') AS destination,
    coalesce(json_type(value, '$.__deleted') = 'VARCHAR'
      AND lower(json_extract_string(value, '$.__deleted')) = 'true', false) AS is_delete
  FROM checked WHERE check_code = 'OK'
)"""

# Latest routed change per (destination, key); null keys left out.
LATEST_CHANGES = CHECKED_CHANGES + """,
latest AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY destination, key ORDER BY "offset" DESC) AS rn
    FROM routed r WHERE key IS NOT NULL
  ) WHERE rn = 1
)"""
