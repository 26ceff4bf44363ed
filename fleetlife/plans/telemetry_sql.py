"""Reference SQL (DuckDB dialect) for the telemetry jobs, used to test them.

Each constant states what its job returns over views named after the
tables. The anchored-bucket chain is a recursive CTE that walks from anchor
to anchor: the next anchor is the first timestamp more than 60 s after the
current one, found with a RANGE window frame.
"""

CLASSIFIED_EVENTS_CTE = """
ce AS (
  SELECT split_part(ns, '.', 1) AS device,
         _time AS ts,
         CASE WHEN contains(_measurement, 'EV_FAULT_') THEN 'fault' ELSE 'meas' END AS kind,
         CASE WHEN contains(_measurement, 'EV_FAULT_') THEN replace(_measurement, 'EV_FAULT_', '')
              ELSE replace(_measurement, '_MEASUREMENT', '') END AS signal,
         CASE WHEN isnan(_value) THEN NULL ELSE _value END AS value
  FROM telemetry_points
  WHERE contains(_measurement, 'EV_FAULT') OR contains(_measurement, 'MEASUREMENT')
)"""

CLASSIFIED_EVENTS = f"WITH {CLASSIFIED_EVENTS_CTE} SELECT device, ts, kind, signal, value FROM ce"

SPLIT_MEAS_FAULT = f"""WITH {CLASSIFIED_EVENTS_CTE}
SELECT device, ts, kind, signal,
       CASE WHEN kind = 'fault' THEN 0.0 ELSE value END AS meas,
       CASE WHEN kind = 'fault' THEN value ELSE 0.0 END AS fault
FROM ce"""

COUNTED_FAULTS_CTE = """
cf AS (
  SELECT device, ts, signal, value,
         row_number() OVER (PARTITION BY device ORDER BY ts, signal, value NULLS LAST) AS episode
  FROM ce WHERE kind = 'fault' AND (value IS NULL OR value <> 0)
)"""

FAULT_EPISODES_BODY = """
SELECT f.device, f.episode, m.ts, 'meas' AS kind, m.signal, m.value AS meas, 0.0 AS fault
FROM cf f JOIN ce m ON m.device = f.device AND m.kind = 'meas' AND m.ts <= f.ts
UNION ALL
SELECT device, episode, ts, 'fault' AS kind, signal, 0.0 AS meas, value AS fault FROM cf"""

FAULT_EPISODES = f"WITH {CLASSIFIED_EVENTS_CTE}, {COUNTED_FAULTS_CTE} {FAULT_EPISODES_BODY}"

SCORING_VIEW = f"""WITH {CLASSIFIED_EVENTS_CTE}, {COUNTED_FAULTS_CTE}
{FAULT_EPISODES_BODY}
UNION ALL
SELECT device, 1 AS episode, ts, kind, signal,
       CASE WHEN kind = 'fault' THEN 0.0 ELSE value END AS meas,
       CASE WHEN kind = 'fault' THEN value ELSE 0.0 END AS fault
FROM ce WHERE device NOT IN (SELECT device FROM cf)"""

NUMBER_RUNS = f"""WITH {CLASSIFIED_EVENTS_CTE}
SELECT device, ts, kind, signal, value,
       1 + coalesce(sum(CASE WHEN kind = 'fault' AND (value IS NULL OR value <> 0) THEN 1 ELSE 0 END) OVER (
             PARTITION BY device ORDER BY ts, CASE WHEN kind = 'fault' THEN 1 ELSE 0 END, signal, value NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
FROM ce"""


def _channel_means(src: str, keys: str) -> str:
    parts = []
    for col, sig in (
        ("temperature", "TEMPERATURE"),
        ("humidity", "HUMIDITY"),
        ("battery", "BATTERY_PERCENTAGE"),
        ("battery_temperature", "BATTERY_TEMPERATURE"),
    ):
        hit = f"kind = 'meas' AND signal = '{sig}'"
        parts.append(
            f"CASE WHEN count(CASE WHEN {hit} THEN 1 END) > 0 AND count(CASE WHEN {hit} THEN 1 END) = count(CASE WHEN {hit} THEN value END) "
            f"THEN avg(CASE WHEN {hit} THEN value END) END AS {col}"
        )
    return f"SELECT {keys}, bucket_ts, " + ", ".join(parts) + f" FROM {src} GROUP BY {keys}, bucket_ts"


def _anchor_chain(rows: str, keys: list[str]) -> str:
    """CTEs ``pts``, ``nx``, ``chain`` and ``bucketed`` for the rows of CTE ``rows`` grouped by ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"n.{c} = c.{c}" for c in keys)
    on_b = " AND ".join(f"r.{c} = a.{c}" for c in keys)
    return f"""
pts AS (SELECT DISTINCT {k}, ts FROM {rows}),
nx AS (SELECT {k}, ts, min(ts) OVER (PARTITION BY {k} ORDER BY ts
         RANGE BETWEEN INTERVAL '60000001 microseconds' FOLLOWING AND UNBOUNDED FOLLOWING) AS nts FROM pts),
chain({k}, anchor) AS (
  SELECT {k}, min(ts) FROM pts GROUP BY {k}
  UNION ALL
  SELECT {", ".join(f"n.{c}" for c in keys)}, n.nts FROM chain c JOIN nx n ON {on} AND n.ts = c.anchor WHERE n.nts IS NOT NULL),
bucketed AS (
  SELECT r.*, a.anchor AS bucket_ts FROM {rows} r ASOF LEFT JOIN chain a ON {on_b} AND r.ts >= a.anchor)"""


DEVICE_BUCKET_MEANS = f"""WITH RECURSIVE {CLASSIFIED_EVENTS_CTE},
meas AS (SELECT * FROM ce WHERE kind = 'meas'),
{_anchor_chain("meas", ["device"])}
{_channel_means("bucketed", "device")}"""

LABELLED_BUCKETS = f"""WITH RECURSIVE {CLASSIFIED_EVENTS_CTE}, {COUNTED_FAULTS_CTE},
ep AS (
  SELECT f.device, f.episode, m.ts, m.kind, m.signal, m.value FROM cf f JOIN ce m ON m.device = f.device AND m.kind = 'meas' AND m.ts <= f.ts
  UNION ALL SELECT device, episode, ts, 'fault', signal, value FROM cf),
{_anchor_chain("ep", ["device", "episode"])},
means AS ({_channel_means("bucketed", "device, episode")}),
complete AS (SELECT * FROM means WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND battery IS NOT NULL AND battery_temperature IS NOT NULL)
SELECT device, episode, bucket_ts, temperature, humidity, battery, battery_temperature,
       CAST(floor((epoch_us(max(bucket_ts) OVER (PARTITION BY device, episode)) - epoch_us(bucket_ts)) / 1000000) AS BIGINT) AS rul_s
FROM complete"""

SCAN_TIME_RANGE = """SELECT table_id, _start, _stop, _time, _value, _field, _measurement, ns FROM telemetry_points
WHERE _time >= TIMESTAMPTZ '2026-02-05 00:00:00+00' AND _time < TIMESTAMPTZ '2026-02-09 00:00:00+00'"""

FILTER_DEVICES = f"""WITH {CLASSIFIED_EVENTS_CTE},
req AS (SELECT DISTINCT request_id, unnest(trolley_ids) AS device FROM job_requests WHERE route IN ('train', 'train_service'))
SELECT r.request_id, ce.device, ce.ts, ce.kind, ce.signal, ce.value FROM req r JOIN ce ON ce.device = r.device"""

TELEMETRY_QUALITY_REPORT = """WITH p AS (
  SELECT *, split_part(ns, '.', 1) AS device,
         contains(_measurement, 'EV_FAULT') OR contains(_measurement, 'MEASUREMENT') AS relevant,
         contains(_measurement, 'EV_FAULT_') AS is_fault
  FROM telemetry_points),
d AS (SELECT split_part(ns, '.', 1) AS device, count(*) AS n_distinct
      FROM (SELECT DISTINCT * FROM telemetry_points) t GROUP BY 1)
SELECT p.device,
       count(*) AS n_points,
       count(*) FILTER (WHERE relevant) AS n_relevant,
       count(*) FILTER (WHERE is_fault) AS n_faults,
       count(*) FILTER (WHERE is_fault AND (_value IS NULL OR _value <> 0)) AS n_counted,
       count(*) FILTER (WHERE relevant AND (_value IS NULL OR isnan(_value))) AS n_missing,
       count(*) - any_value(d.n_distinct) AS n_repeats,
       count(*) FILTER (WHERE _time < _start OR _time >= _stop) AS n_outside
FROM p JOIN d ON d.device = p.device GROUP BY p.device"""
