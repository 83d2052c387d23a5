"""The operational reports stated in plain DuckDB SQL, which the tests compare the queries with."""

from runsheet.mart.sql import trim_to_null, seconds

RESPONSE_SECONDS = seconds("unit_dispatch_time", "unit_arrival_time")
_SCENE_SECONDS = seconds("unit_arrival_time", "unit_left_scene_time")
_TRANSPORT_SECONDS = seconds("unit_left_scene_time", "unit_arrive_dest_time")

_STAR_JOIN = """
    fact_incident f LEFT JOIN dim_unit u USING (unit_key)
    LEFT JOIN dim_destination d USING (destination_key)
    LEFT JOIN dim_disposition t ON transport_disp_key = t.disposition_key
    LEFT JOIN dim_disposition x ON unit_disp_key = x.disposition_key"""

CALL_DURATIONS = f"""
    UNPIVOT (SELECT pcr_number, coalesce(u.unit_code, '_UNK') AS unit_code,
                    {seconds("unit_dispatch_time", "unit_enroute_time")} AS turnout,
                    {RESPONSE_SECONDS} AS response, {_SCENE_SECONDS} AS scene, {_TRANSPORT_SECONDS} AS transport,
                    {seconds("unit_dispatch_time", "unit_in_service_time")} AS total FROM {_STAR_JOIN})
    ON turnout, response, scene, transport, total INTO NAME interval_name VALUE duration_seconds"""

INCIDENT_STAR_SQL = f"""
    SELECT pcr_number, incident_number, unit_dispatch_time::DATE AS dispatch_date,
           primary_impression_code, u.unit_code, service_level, d.destination_code,
           d.destination_name, t.slug AS transport_slug, t.category AS transport_category,
           x.slug AS unit_slug, x.is_canceled, {RESPONSE_SECONDS} AS response_seconds,
           {_SCENE_SECONDS} AS scene_seconds, {_TRANSPORT_SECONDS} AS transport_seconds
    FROM {_STAR_JOIN}"""

TRANSPORT_OUTCOMES_SQL = f"""
    SELECT pcr_number, if(x.is_canceled, 'canceled', coalesce(t.category, 'other')) AS outcome,
           if(x.is_canceled, 'unit', if(t.category IS NULL, 'default', 'transport')) AS decided_by
    FROM {_STAR_JOIN}"""

RESPONSE_TIMES_SQL = f"""
    SELECT coalesce(service_level, 'UNKNOWN') AS service_level,
           coalesce(t.category, 'other') AS transport_category, count(*) AS reports,
           count({RESPONSE_SECONDS}) AS timed_reports, avg({RESPONSE_SECONDS}) AS mean_seconds,
           quantile_cont({RESPONSE_SECONDS}, 0.9) AS p90_seconds
    FROM {_STAR_JOIN} GROUP BY 1, 2"""

VOLUME_CUBE_SQL = f"""
    SELECT grouping(period, level, reason)::INT AS total_level,
           coalesce(period, 'ALL') AS dispatch_month, coalesce(level, 'ALL') AS service_level,
           coalesce(reason, 'ALL') AS dispatch_reason, count(*) AS reports,
           count(DISTINCT incident) AS incidents,
           count(*) FILTER (category = 'transport') AS transports
    FROM (SELECT coalesce(strftime(unit_dispatch_time, '%Y-%m'), 'unknown') AS period,
                 coalesce(service_level, 'UNKNOWN') AS level,
                 coalesce({trim_to_null("dispatch_reason")}, 'unknown') AS reason,
                 {trim_to_null("incident_number")} AS incident, t.category FROM {_STAR_JOIN})
    GROUP BY CUBE (period, level, reason) HAVING count(*) > 0"""

OFFLOAD_TIMES_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY arrival_month ORDER BY p90_seconds DESC)::INT
                  AS slowest_rank
    FROM (SELECT destination_code, arrival_month, count(*) AS handovers,
                 count(*) FILTER (wait > 1800) AS long_waits,
                 list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
                 list(wait ORDER BY wait)[(count(*) * 9 + 9) // 10] AS p90_seconds
          FROM (SELECT coalesce(d.destination_code, '_UNK') AS destination_code,
                       strftime(unit_arrive_dest_time, '%Y-%m') AS arrival_month,
                       {seconds("unit_arrive_dest_time", "unit_toc_time")} AS wait FROM {_STAR_JOIN})
          WHERE wait IS NOT NULL GROUP BY 1, 2)"""

RESPONSE_TREND_SQL = f"""
    WITH timed AS (
        SELECT coalesce(u.unit_code, '_UNK') AS unit_code, unit_dispatch_time::DATE AS called_on,
               {RESPONSE_SECONDS} AS response FROM {_STAR_JOIN} WHERE response IS NOT NULL)
    SELECT unit_code, dispatch_date, count(*) FILTER (called_on = dispatch_date) AS day_reports,
           count(*) AS window_reports, avg(response) AS window_mean_seconds,
           avg((response <= 540)::INT) AS window_on_time_share
    FROM (SELECT DISTINCT unit_code, called_on AS dispatch_date FROM timed)
    JOIN timed USING (unit_code) WHERE dispatch_date - called_on BETWEEN 0 AND 27 GROUP BY ALL"""

_BUSY_INTERVALS = f"""
    SELECT u.unit_code, unit_dispatch_time AS opens, unit_in_service_time AS closes FROM {_STAR_JOIN}
    WHERE closes > opens AND closes <= opens + INTERVAL 12 HOUR"""

UNIT_BUSY_TIME_SQL = f"""
    WITH pieces AS (
        SELECT unit_code, midnight::DATE AS busy_date, epoch_us(greatest(opens, midnight)) AS opens,
               epoch_us(least(closes, midnight + INTERVAL 1 DAY)) AS closes
        FROM (SELECT *, unnest(range(opens::DATE::TIMESTAMP, closes, INTERVAL 1 DAY)) AS midnight
              FROM ({_BUSY_INTERVALS})) WHERE unit_code != '_UNK')
    SELECT unit_code, busy_date, count(*) AS reports,
           (sum(greatest(closes - greatest(opens, covered), 0)) // 1000000)::BIGINT AS busy_seconds,
           busy_seconds / 86400 AS utilization
    FROM (SELECT *, max(closes) OVER (PARTITION BY unit_code, busy_date ORDER BY opens
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
          FROM pieces) GROUP BY 1, 2"""

HOURLY_PEAKS_SQL = f"""
    WITH pieces AS (
        SELECT *, unnest(range(date_trunc('hour', opens), closes, INTERVAL 1 HOUR)) AS hour_start
        FROM ({_BUSY_INTERVALS}))
    SELECT hour_start, count(*) FILTER (opens >= hour_start) AS started,
           count(*) FILTER (opens <= moment AND moment < closes) AS peak_open, moment AS peak_time
    FROM (SELECT DISTINCT hour_start, greatest(opens, hour_start) AS moment FROM pieces)
    JOIN pieces USING (hour_start) GROUP BY hour_start, moment
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_open DESC, moment) = 1"""

INCIDENT_ROLLUP_SQL = f"""
    SELECT trim(incident_number, ' ') AS incident_number, count(*) AS reports,
           count(DISTINCT upper({trim_to_null("unit_code")})) AS units,
           min(unit_dispatch_time) AS first_dispatch, min(unit_arrival_time) AS first_arrival,
           max(unit_in_service_time) AS last_in_service,
           first(upper({trim_to_null("unit_code")}) ORDER BY unit_arrival_time, pcr_number)
               FILTER (unit_arrival_time IS NOT NULL) AS first_unit
    FROM fact_incident WHERE trim(incident_number, ' ') != '' GROUP BY 1"""

LINKED_REPORTS_SQL = f"""
    WITH RECURSIVE carried AS (
        SELECT pcr_number, {trim_to_null("incident_number")} AS number FROM fact_incident
        UNION SELECT pcr_number, {trim_to_null("incident_number")} FROM incidents_stg
    ), reached AS (
        SELECT pcr_number, pcr_number AS other FROM carried
        UNION
        SELECT reached.pcr_number, far.pcr_number
        FROM reached JOIN carried near ON other = near.pcr_number JOIN carried far USING (number)
    ), labelled AS (SELECT pcr_number, min(other) AS group_id FROM reached GROUP BY 1)
    SELECT * FROM labelled JOIN (
        SELECT group_id, count(DISTINCT pcr_number) AS group_reports,
               count(DISTINCT number) AS group_numbers
        FROM labelled JOIN carried USING (pcr_number) GROUP BY 1) USING (group_id)"""

TOP_IMPRESSIONS_SQL = f"""
    SELECT postal_code,
           row_number() OVER (area ORDER BY count(*) DESC, impression_code)::INT AS impression_rank,
           impression_code, count(*) AS reports, count(*) / sum(count(*)) OVER area AS share
    FROM (SELECT coalesce({trim_to_null("scene_postal_code")}, '_UNK') AS postal_code,
                 upper({trim_to_null("primary_impression_code")}) AS impression_code FROM fact_incident)
    WHERE impression_code IS NOT NULL GROUP BY postal_code, impression_code
    WINDOW area AS (PARTITION BY postal_code) QUALIFY impression_rank <= 3"""
