-- Reading times typed into weather commands: M/d/yyyy or yyyy-MM-dd, optionally followed by H:mm or H:mm:ss.
WITH t AS (
  SELECT seq, trim(recorded_date, ' ') AS s FROM weather_edits),
f AS (
  SELECT seq, s,
         regexp_full_match(s, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?') AS us,
         regexp_full_match(s, '([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?') AS iso
  FROM t),
p AS (
  SELECT seq, us OR iso AS well_formed,
         TRY_CAST(CASE WHEN us THEN regexp_extract(s, '^[0-9]+/[0-9]+/([0-9]{4})', 1)
                   ELSE regexp_extract(s, '^([0-9]{4})', 1) END AS BIGINT) AS y,
         TRY_CAST(CASE WHEN us THEN regexp_extract(s, '^([0-9]+)/', 1)
                   ELSE regexp_extract(s, '^[0-9]{4}-([0-9]{2})', 1) END AS BIGINT) AS m,
         TRY_CAST(CASE WHEN us THEN regexp_extract(s, '^[0-9]+/([0-9]+)/', 1)
                   ELSE regexp_extract(s, '^[0-9]{4}-[0-9]{2}-([0-9]{2})', 1) END AS BIGINT) AS d,
         coalesce(TRY_CAST(nullif(regexp_extract(s, ' ([0-9]{1,2}):', 1), '') AS BIGINT), 0) AS hh,
         coalesce(TRY_CAST(nullif(regexp_extract(s, ' [0-9]{1,2}:([0-9]{2})', 1), '') AS BIGINT), 0) AS mi,
         coalesce(TRY_CAST(nullif(regexp_extract(s, ' [0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1), '') AS BIGINT), 0) AS ss
  FROM f),
v AS (
  SELECT seq, CASE WHEN coalesce(well_formed, false) AND hh <= 23 AND mi <= 59 AND ss <= 59
                   THEN try(make_timestamp(y, m, d, hh, mi, CAST(ss AS DOUBLE))) END AS parsed
  FROM p)
SELECT seq, parsed, parsed IS NOT NULL AS valid FROM v
