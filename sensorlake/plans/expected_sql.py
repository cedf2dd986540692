"""SQL statements (DuckDB dialect) stating exactly what some jobs return.

Each statement reads the tables as views named after them; tests compare
the Spark job with it.  ``EXPECTED_SQL`` maps a job name to its statement.
"""

_AN = ["AN3", "AN4", "AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]

#: Normalised labels, one per turbine id (ids with both labels are rejected by the job).
LABELS_CTE = """labels AS (
  SELECT id, min(s) AS status FROM (
    SELECT id, lower(trim(status)) AS s FROM turbine_status
  ) WHERE s IN ('damaged', 'healthy') GROUP BY id)"""

#: Gold: silver rows (parsed, with an id, TORQUE dropped) with their turbine label.
GOLD_CTE = LABELS_CTE + """,
gold AS (
  SELECT r.reading_id, r.ID, r."TIMESTAMP", r.AN3, r.AN4, r.AN5, r.AN6, r.AN7, r.AN8, r.AN9, r.AN10, r.SPEED,
         r._rescued_data, l.status
  FROM sensor_readings r LEFT JOIN labels l ON r.ID = l.id
  WHERE r._rescued_data IS NULL AND r.ID IS NOT NULL)"""

_SQ = " + ".join(f"coalesce({c} * {c}, 0)" for c in _AN)
_NN = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _AN)
_ALL_AN = " AND ".join(f"{c} IS NOT NULL" for c in _AN)

GOLD_BATCH_BUILD = f"WITH {GOLD_CTE} SELECT * FROM gold"

GOLD_FOR_ML_BUILD = f"WITH {GOLD_CTE} SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN}"

GOLD_REPORT_SELECT = f'WITH {GOLD_CTE} SELECT "TIMESTAMP", AN3, SPEED, status FROM gold'

GOLD_CUTOFF_DELETE = (f"WITH {GOLD_CTE} SELECT * FROM gold "
                      "WHERE \"TIMESTAMP\" IS NULL OR \"TIMESTAMP\" >= TIMESTAMP '2020-05-10 00:00:00'")

READING_DEDUP = "SELECT DISTINCT * FROM sensor_readings"

STATUS_NORMALIZE = """
SELECT id,
       CASE WHEN lo = hi THEN lo END AS status,
       CASE WHEN lo = hi THEN upper(substr(lo, 1, 1)) || substr(lo, 2) END AS display_status,
       coalesce(lo <> hi, false) AS conflict,
       files
FROM (
  SELECT id,
         min(CASE WHEN lower(trim(status)) IN ('damaged', 'healthy') THEN lower(trim(status)) END) AS lo,
         max(CASE WHEN lower(trim(status)) IN ('damaged', 'healthy') THEN lower(trim(status)) END) AS hi,
         CAST(count(DISTINCT source_file) AS BIGINT) AS files
  FROM turbine_status GROUP BY id)"""

FLEET_STATUS_KPIS = f"""
WITH {GOLD_CTE}, g AS (SELECT DISTINCT * FROM gold)
SELECT status, CAST(count(DISTINCT ID) AS BIGINT) AS turbines, CAST(count(*) AS BIGINT) AS readings,
       CASE WHEN sum({_NN}) > 0 THEN sqrt(sum({_SQ}) / sum({_NN})) END AS vibration_rms,
       avg(SPEED) AS mean_speed
FROM g GROUP BY status"""

TURBINE_DAILY_PROFILE = f"""
WITH s AS (SELECT DISTINCT * FROM sensor_readings
           WHERE _rescued_data IS NULL AND ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL)
SELECT ID, CAST("TIMESTAMP" AS DATE) AS day, CAST(count(*) AS BIGINT) AS readings,
       CASE WHEN sum({_NN}) > 0 THEN sqrt(sum({_SQ}) / sum({_NN})) END AS vibration_rms,
       max(greatest({", ".join(f"abs({c})" for c in _AN)})) AS max_abs_an,
       avg(SPEED) AS mean_speed
FROM s GROUP BY ID, CAST("TIMESTAMP" AS DATE)"""

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, (count(*) - count(\"{c}\")) / count(*) AS null_share "
    f"FROM sensor_readings"
    for c in ["reading_id", "ID", "TIMESTAMP"] + _AN + ["SPEED", "TORQUE", "_rescued_data"])

SENSOR_SUMMARY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS sensor, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"max({c}) AS max FROM (SELECT DISTINCT * FROM sensor_readings)"
    for c in _AN + ["SPEED"])

POWER_CLEAN_HOURLY = "SELECT id, ts, max(energy) AS energy FROM power_output WHERE energy IS NOT NULL GROUP BY id, ts"

_FORECAST_CTE = """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, day
            ORDER BY issued_at DESC, (expected_energy IS NOT NULL) DESC, expected_energy DESC) AS rn
  FROM power_forecast),
revs AS (SELECT id, day, CAST(count(*) AS BIGINT) AS revisions
         FROM (SELECT DISTINCT id, day, issued_at, expected_energy FROM power_forecast) GROUP BY id, day)"""

FORECAST_UPSERT = f"""
WITH {_FORECAST_CTE}
SELECT r.id, r.day, r.expected_energy, r.issued_at, v.revisions
FROM ranked r JOIN revs v ON r.id = v.id AND r.day = v.day WHERE r.rn = 1"""

_EFFICIENCY_CTE = f"""{_FORECAST_CTE},
produced AS (
  SELECT id, CAST(ts AS DATE) AS day, CAST(count(DISTINCT ts) AS BIGINT) AS hours, sum(energy) AS produced_energy
  FROM (SELECT DISTINCT id, ts, energy FROM power_output WHERE energy IS NOT NULL) GROUP BY id, CAST(ts AS DATE)),
eff AS (
  SELECT p.id, p.day, p.hours, p.produced_energy, r.expected_energy,
         CASE WHEN r.expected_energy <> 0 THEN p.produced_energy / r.expected_energy END AS efficiency
  FROM produced p JOIN ranked r ON p.id = r.id AND p.day = r.day
  WHERE r.rn = 1 AND r.expected_energy IS NOT NULL)"""

POWER_EFFICIENCY = f"WITH {_EFFICIENCY_CTE} SELECT * FROM eff"

MAINTENANCE_IMPACT = f"""
WITH {_EFFICIENCY_CTE}, status_by_id AS ({STATUS_NORMALIZE}),
per AS (
  SELECT e.id, CAST(count(*) AS BIGINT) AS days,
         sum(greatest(e.expected_energy - e.produced_energy, 0)) AS lost_energy
  FROM eff e JOIN status_by_id s ON e.id = s.id WHERE s.status = 'damaged' GROUP BY e.id)
SELECT CAST(row_number() OVER (ORDER BY lost_energy DESC, id) AS INTEGER) AS rank, id, days, lost_energy,
       lost_energy * 0.12 AS lost_value
FROM per ORDER BY lost_energy DESC, id LIMIT 10"""

FLEET_KPI_TILES = f"""
WITH {_EFFICIENCY_CTE}, status_by_id AS ({STATUS_NORMALIZE})
SELECT (SELECT CAST(count(DISTINCT ID) AS BIGINT) FROM sensor_readings) AS turbines,
       (SELECT CAST(count(*) AS BIGINT) FROM status_by_id WHERE status IS NOT NULL) AS labelled_turbines,
       (SELECT CAST(count(*) AS BIGINT) FROM status_by_id WHERE status = 'damaged') AS damaged_turbines,
       (SELECT CAST(count(DISTINCT reading_id) AS BIGINT) FROM sensor_readings) AS readings,
       (SELECT CASE WHEN sum(expected_energy) <> 0 THEN sum(produced_energy) / sum(expected_energy) END FROM eff)
         AS fleet_efficiency,
       CAST(35 AS INTEGER) AS turbine_par_efficiency"""

UPDATE_WHERE = """
SELECT reading_id, ID, "TIMESTAMP",
       CASE WHEN sw THEN AN4 ELSE AN3 END AS AN3, CASE WHEN sw THEN AN3 ELSE AN4 END AS AN4,
       AN5, AN6, AN7, AN8, AN9, AN10, SPEED, TORQUE, _rescued_data
FROM (SELECT *, coalesce(ID = 987654 AND "TIMESTAMP" < TIMESTAMP '2020-05-10 00:00:00', false) AS sw
      FROM sensor_readings)"""

_IMG = 'ID, "TIMESTAMP", AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED'


def _merge_sql(where: str = "") -> str:
    return f"""
WITH target AS (SELECT DISTINCT reading_id, {_IMG} FROM sensor_readings),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY change_id DESC) AS rn
    FROM sensor_corrections {where}) WHERE rn = 1)
SELECT reading_id, {_IMG} FROM target WHERE reading_id NOT IN (SELECT reading_id FROM latest)
UNION ALL
SELECT reading_id, {_IMG} FROM latest WHERE lower(trim(op)) <> 'delete'"""


MERGE_CORRECTIONS = _merge_sql()
SNAPSHOT_AS_OF = _merge_sql("WHERE changed_at < TIMESTAMP '2020-05-01 00:00:00'")

_IMG_COLS = [c.strip().strip('"') for c in _IMG.split(",")]
_SAME = " AND ".join(f'o."{c}" IS NOT DISTINCT FROM n."{c}"' for c in _IMG_COLS)
_O = ", ".join(f'o."{c}"' for c in _IMG_COLS)
_N = ", ".join(f'n."{c}"' for c in _IMG_COLS)

CHANGE_FEED = f"""
WITH o AS (SELECT DISTINCT reading_id, {_IMG} FROM sensor_readings),
n AS ({MERGE_CORRECTIONS})
SELECT n.reading_id, {_N}, 'insert' AS change_type, CAST(1 AS BIGINT) AS version
FROM n WHERE n.reading_id NOT IN (SELECT reading_id FROM o)
UNION ALL
SELECT o.reading_id, {_O}, 'delete', CAST(1 AS BIGINT) FROM o WHERE o.reading_id NOT IN (SELECT reading_id FROM n)
UNION ALL
SELECT o.reading_id, {_O}, 'update_before', CAST(1 AS BIGINT) FROM o JOIN n ON o.reading_id = n.reading_id
WHERE NOT ({_SAME})
UNION ALL
SELECT n.reading_id, {_N}, 'update_after', CAST(1 AS BIGINT) FROM o JOIN n ON o.reading_id = n.reading_id
WHERE NOT ({_SAME})"""

_RULES = [
    ("has_id", "drop", "ID IS NOT NULL"),
    ("parsed", "drop", "_rescued_data IS NULL"),
    ("valid_time", "warn", "\"TIMESTAMP\" IS NOT NULL AND \"TIMESTAMP\" >= TIMESTAMP '2020-01-01 00:00:00'"),
    ("an_in_range", "warn", " AND ".join(f"{c} IS NOT NULL AND {c} BETWEEN -16 AND 16" for c in _AN)),
]

EXPECTATIONS_METRICS = "\nUNION ALL\n".join(
    f"SELECT 'sensor_readings' AS dataset, CAST(\"TIMESTAMP\" AS DATE) AS period, '{name}' AS rule, "
    f"'{action}' AS action, CAST(count(*) FILTER (WHERE coalesce({pred}, false)) AS BIGINT) AS passed, "
    f"CAST(count(*) FILTER (WHERE NOT coalesce({pred}, false)) AS BIGINT) AS failed "
    f"FROM sensor_readings GROUP BY CAST(\"TIMESTAMP\" AS DATE)"
    for name, action, pred in _RULES)

EXPECTATIONS_ALERTS = f"""
WITH m AS ({EXPECTATIONS_METRICS}),
t AS (SELECT rule, CAST(threshold AS DOUBLE) AS threshold FROM (VALUES ('has_id', 0.02), ('parsed', 0.02), ('valid_time', 0.005), ('an_in_range', 0.02))
      AS t(rule, threshold))
SELECT m.period, m.rule, m.failed, m.failed / (m.passed + m.failed) AS failure_rate, t.threshold
FROM m JOIN t ON m.rule = t.rule WHERE m.failed / (m.passed + m.failed) > t.threshold"""

TRAIN_TEST_SPLIT = f"""
WITH {GOLD_CTE}
SELECT DISTINCT reading_id,
       CASE WHEN ('0x' || substr(md5('5:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.9
            THEN 'train' ELSE 'test' END AS split
FROM gold WHERE status IS NOT NULL AND {_ALL_AN}"""

TRAINING_ROW_CAP = f"""
WITH {GOLD_CTE}
SELECT reading_id, ID, status FROM (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN})
ORDER BY reading_id LIMIT 1000"""

ML_GROUP_KFOLD = f"""
WITH {GOLD_CTE}
SELECT ID, CAST(('0x' || substr(md5('5:' || CAST(ID AS VARCHAR)), 1, 8))::BIGINT % 2 AS INTEGER) AS fold,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN}) GROUP BY ID"""

ML_INDEX_LABEL = f"""
WITH {GOLD_CTE}
SELECT status, CAST(row_number() OVER (ORDER BY count(*) DESC, status) - 1 AS DOUBLE) AS label,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN}) GROUP BY status"""

_RULE_CTE = f"""{GOLD_CTE},
scored AS (
  SELECT status, CASE WHEN sqrt(({" + ".join(f"{c} * {c}" for c in _AN)}) / 8.0) > 1.0
                      THEN 'damaged' ELSE 'healthy' END AS predicted
  FROM (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN})),
cm AS (
  SELECT c.status,
         CAST(count(*) FILTER (WHERE s.status = c.status) AS BIGINT) AS support,
         CAST(count(*) FILTER (WHERE s.status = c.status AND s.predicted = c.status) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.status <> c.status AND s.predicted = c.status) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.status = c.status AND s.predicted <> c.status) AS BIGINT) AS fn
  FROM (VALUES ('damaged'), ('healthy')) AS c(status) CROSS JOIN scored s GROUP BY c.status),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM cm),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END
               AS f1 FROM pr)"""

ML_CLASS_METRICS = f"WITH {_RULE_CTE} SELECT status, support, tp, fp, fn, precision, recall, f1 FROM f"

ML_WEIGHTED_F1 = f"""WITH {_RULE_CTE}
SELECT CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS weighted_f1 FROM f"""

ML_BEST_RUN = """
SELECT run_id, metrics['f1'] AS f1, model_path FROM model_runs
WHERE status = 'FINISHED' AND tags['model'] = 'turbine_gbt' AND metrics['f1'] > 0
ORDER BY metrics['f1'] DESC, run_id LIMIT 1"""

LANDING_LINE_DEDUP = """
SELECT line_sha1, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       arg_min(file_name, (arrived_at, file_name, line_no)) AS first_file,
       arg_min(line_no, (arrived_at, file_name, line_no)) AS first_line_no
FROM (SELECT sha1(line) AS line_sha1, * FROM sensor_landing) GROUP BY line_sha1"""

FEATURE_CORRELATION = "\nUNION ALL\n".join(
    f"SELECT '{x}' AS sensor_x, '{y}' AS sensor_y, CAST(count(*) AS BIGINT) AS n, "
    f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN corr({x}, {y}) END "
    f"AS correlation FROM (SELECT DISTINCT * FROM sensor_readings) WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for i, x in enumerate(_AN) for y in _AN[i + 1:])

SILVER_CTE = """silver AS (
  SELECT reading_id, ID, "TIMESTAMP", AN3, AN4, AN5, AN6, AN7, AN8, AN9, AN10, SPEED, _rescued_data
  FROM sensor_readings WHERE _rescued_data IS NULL AND ID IS NOT NULL)"""

SILVER_REFINE_STREAM = f"WITH {SILVER_CTE} SELECT * FROM silver"

CLONE_TABLE = "SELECT * FROM sensor_readings"

_BINS = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS sensor, {c} AS v, lo, hi FROM (SELECT DISTINCT * FROM sensor_readings),
       (SELECT min({c}) AS lo, max({c}) AS hi FROM (SELECT DISTINCT * FROM sensor_readings)) WHERE {c} IS NOT NULL"""
    for c in _AN)

FEATURE_HISTOGRAM = f"""
WITH vals AS ({_BINS}),
b AS (SELECT sensor, lo, hi,
             CASE WHEN hi = lo THEN 1 ELSE CAST(least(20, floor((v - lo) / ((hi - lo) / 20)) + 1) AS INTEGER) END AS bin
      FROM vals)
SELECT sensor, bin, lo + (bin - 1) * ((hi - lo) / 20) AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 20) END AS upper, CAST(count(*) AS BIGINT) AS count
FROM b GROUP BY sensor, bin, lo, hi"""

_RULE_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce({pred}, false) THEN '{name}' END" for name, _, pred in _RULES) + "], lambda x: x IS NOT NULL)"

EXPECTATIONS_APPLY = f"""
SELECT reading_id, {_RULE_LIST} AS failed_rules,
       coalesce(ID IS NOT NULL, false) AND coalesce(_rescued_data IS NULL, false) AS kept
FROM sensor_readings"""

STREAM_QUALITY_METRICS = f"""
WITH m AS ({EXPECTATIONS_METRICS})
SELECT rule, action, CAST(sum(passed) AS BIGINT) AS passed, CAST(sum(failed) AS BIGINT) AS failed
FROM m GROUP BY rule, action"""

SAMPLE_ROWS = """
SELECT * FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE ('0x' || substr(md5('sample42:' || CAST(reading_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.01"""

ML_ASSEMBLE_SCALE = f"""
WITH {GOLD_CTE}, g AS (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in _AN)} FROM g)
SELECT reading_id, {", ".join(f"CASE WHEN s_{c} <> 0 THEN {c} / s_{c} ELSE 0 END AS f_{c}" for c in _AN)}
FROM g, s"""

ML_ONE_HOT = f"""
WITH idx AS ({ML_INDEX_LABEL})
SELECT status, label,
       list_transform(range(CAST((SELECT count(*) FROM idx) AS BIGINT)),
                      lambda i: CASE WHEN i = label THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM idx"""

ML_AUROC = f"""
WITH {GOLD_CTE}, g AS (SELECT DISTINCT * FROM gold WHERE status IS NOT NULL AND {_ALL_AN}),
s AS (SELECT sqrt(({" + ".join(f"{c} * {c}" for c in _AN)}) / 8.0) AS score, status = 'damaged' AS pos FROM g),
r AS (SELECT pos, avg(rn) OVER (PARTITION BY score) AS midrank
      FROM (SELECT *, row_number() OVER (ORDER BY score) AS rn FROM s)),
c AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n,
             sum(midrank) FILTER (WHERE pos) AS rp FROM r)
SELECT CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rp - p * (p + 1) / 2.0) / (p * n) END AS auroc FROM c"""

VECTORIZED_UDF_SCORING = f"""
SELECT reading_id, CASE WHEN {_ALL_AN} THEN sqrt(({" + ".join(f"{c} * {c}" for c in _AN)}) / 8.0) END AS score,
       CASE WHEN NOT ({_ALL_AN}) THEN NULL
            WHEN sqrt(({" + ".join(f"{c} * {c}" for c in _AN)}) / 8.0) > 1.0 THEN 'damaged' ELSE 'healthy' END
         AS status_forecast
FROM (SELECT DISTINCT * FROM sensor_readings)"""

TURBINE_VIBRATION_ANOMALIES = f"""
WITH d AS ({TURBINE_DAILY_PROFILE}), r AS (SELECT * FROM d WHERE vibration_rms IS NOT NULL),
b AS (SELECT ID, avg(vibration_rms) AS turbine_mean, stddev_samp(vibration_rms) AS turbine_std FROM r GROUP BY ID)
SELECT r.ID, r.day, r.readings, r.vibration_rms, b.turbine_mean, b.turbine_std,
       CASE WHEN b.turbine_std > 0 THEN (r.vibration_rms - b.turbine_mean) / b.turbine_std END AS z_score,
       coalesce(abs(CASE WHEN b.turbine_std > 0 THEN (r.vibration_rms - b.turbine_mean) / b.turbine_std END) > 3,
                false) AS anomaly
FROM r JOIN b ON r.ID = b.ID"""

DASHBOARD_TABLES_SETUP = "\nUNION ALL\n".join(
    f"SELECT 'demo_turbine' AS database, '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"'demo_turbine' AS current_database FROM {source}"
    for name, source in [("turbine_bronze", "sensor_readings"), ("turbine_status", "turbine_status"),
                         ("turbine_power_bronze", "power_output"), ("turbine_power_prediction", "power_forecast")])

ML_TFIDF = """
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '[^\\p{L}\\p{Nd}]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf FROM t WHERE term <> '' GROUP BY doc_id, term),
df AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM documents)
SELECT tf.doc_id, tf.term, tf.tf, df.df, ln((n.n + 1.0) / (df.df + 1.0)) AS idf,
       tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS tfidf
FROM tf JOIN df ON tf.term = df.term, n"""

_FORECASTS_CTE = f"""labelled AS ({STATUS_NORMALIZE}),
counted AS (
  SELECT DISTINCT reading_id, model_version, ID, CAST("TIMESTAMP" AS DATE) AS day,
         CAST(lower(trim(status_forecast)) = 'damaged' AS INTEGER) AS damaged
  FROM status_forecasts
  WHERE ID IS NOT NULL AND "TIMESTAMP" IS NOT NULL AND lower(trim(status_forecast)) IN ('damaged', 'healthy'))"""

MODEL_DRIFT_REPORT = f"""
WITH {_FORECASTS_CTE}
SELECT model_version, c.ID, day, any_value(l.status) AS status, CAST(count(*) AS BIGINT) AS forecasts,
       avg(damaged) AS damaged_share,
       avg(CASE WHEN l.status IS NOT NULL THEN CAST((damaged = 1) <> (l.status = 'damaged') AS INTEGER) END) AS wrong_share
FROM counted c LEFT JOIN labelled l ON c.ID = l.id GROUP BY model_version, c.ID, day"""

MAINTENANCE_WORKLIST = f"""
WITH {_EFFICIENCY_CTE}, {_FORECASTS_CTE},
newest AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY model_version DESC) = 1),
days AS (SELECT ID, day, avg(damaged) > 0.5 AS damaged FROM newest GROUP BY ID, day),
run AS (
  SELECT ID, min(day) AS since, count(*) AS n FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.ID = d.ID AND x.day >= d.day AND NOT x.damaged) GROUP BY ID),
cost AS (
  SELECT r.ID, coalesce(sum(greatest(e.expected_energy - e.produced_energy, 0)), 0) AS lost
  FROM run r LEFT JOIN eff e ON e.id = r.ID AND e.day >= r.since GROUP BY r.ID)
SELECT r.ID, l.status, r.since AS damaged_since, CAST(r.n AS BIGINT) AS damaged_days, c.lost AS lost_energy,
       c.lost * 0.12 AS lost_value
FROM run r JOIN cost c ON r.ID = c.ID LEFT JOIN labelled l ON r.ID = l.id"""

POWER_LOSS_BY_VIBRATION_BAND = f"""
WITH {_EFFICIENCY_CTE}, labelled AS ({STATUS_NORMALIZE}), profile AS ({TURBINE_DAILY_PROFILE})
SELECT floor(p.vibration_rms * 4) / 4 AS band_from, l.status, CAST(count(*) AS BIGINT) AS turbine_days,
       CAST(count(DISTINCT e.id) AS BIGINT) AS turbines, sum(expected_energy) AS expected_energy,
       sum(greatest(expected_energy - produced_energy, 0)) AS lost_energy,
       sum(greatest(expected_energy - produced_energy, 0)) * 0.12 AS lost_value
FROM eff e LEFT JOIN profile p ON e.id = p.ID AND e.day = p.day LEFT JOIN labelled l ON e.id = l.id
GROUP BY 1, 2"""

TURBINE_SILENCES = f"""
WITH r AS (SELECT DISTINCT ID, "TIMESTAMP" AS t FROM sensor_readings
           WHERE ID IS NOT NULL AND "TIMESTAMP" >= TIMESTAMP '2020-01-01'),
gaps AS (SELECT ID, t, lead(t) OVER (PARTITION BY ID ORDER BY t) AS t2, (SELECT max(t) FROM r) AS latest FROM r),
hourly AS ({POWER_CLEAN_HOURLY})
SELECT ID, t AS silent_from, t2 AS silent_to, date_diff('microsecond', t, coalesce(t2, latest)) / 3.6e9 AS hours,
       (SELECT sum(energy) FROM hourly h WHERE h.id = g.ID AND h.ts >= g.t AND h.ts < coalesce(g.t2, g.latest)) AS energy
FROM gaps g WHERE coalesce(t2, latest) > t + INTERVAL 24 HOUR"""

GOLD_CORRECTIONS_REFRESH = f"""
WITH {GOLD_CTE},
latest AS (SELECT * FROM sensor_corrections QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY change_id DESC) = 1)
SELECT DISTINCT * FROM gold WHERE reading_id NOT IN (SELECT reading_id FROM latest)
UNION ALL
SELECT c.reading_id, c.ID, c."TIMESTAMP", {", ".join("c." + a for a in _AN)}, c.SPEED, NULL, l.status
FROM latest c LEFT JOIN labels l ON c.ID = l.id WHERE lower(trim(c.op)) <> 'delete' AND c.ID IS NOT NULL"""

MODEL_PROMOTION_CHECK = f"""
WITH labelled AS ({STATUS_NORMALIZE}),
scored AS (
  SELECT DISTINCT f.reading_id, f.ID, model_version, lower(trim(status_forecast)) = l.status AS ok
  FROM status_forecasts f JOIN labelled l ON f.ID = l.id AND l.status IS NOT NULL
  WHERE "TIMESTAMP" IS NOT NULL AND lower(trim(status_forecast)) IN ('damaged', 'healthy')),
versions AS (
  SELECT model_version, lag(model_version) OVER (ORDER BY model_version) AS previous_version
  FROM (SELECT DISTINCT model_version FROM scored))
SELECT v.model_version, v.previous_version, CAST(count(b.ok) AS BIGINT) AS readings,
       CAST(count(DISTINCT CASE WHEN b.ok IS NOT NULL THEN a.ID END) AS BIGINT) AS turbines,
       CAST(count(*) FILTER (WHERE a.ok AND b.ok IS NOT NULL) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE b.ok) AS BIGINT) AS previous_correct,
       CAST(count(*) FILTER (WHERE a.ok AND NOT b.ok) AS BIGINT) AS fixed,
       CAST(count(*) FILTER (WHERE NOT a.ok AND b.ok) AS BIGINT) AS broken,
       count(*) FILTER (WHERE a.ok AND NOT b.ok) > count(*) FILTER (WHERE NOT a.ok AND b.ok) AS promote
FROM versions v LEFT JOIN scored a ON a.model_version = v.model_version
LEFT JOIN scored b ON b.model_version = v.previous_version AND b.reading_id = a.reading_id AND b.ID = a.ID
WHERE v.previous_version IS NOT NULL GROUP BY v.model_version, v.previous_version"""


EXPECTED_SQL: dict[str, str] = {
    "model_promotion_check": MODEL_PROMOTION_CHECK,
    "model_drift_report": MODEL_DRIFT_REPORT,
    "maintenance_worklist": MAINTENANCE_WORKLIST,
    "power_loss_by_vibration_band": POWER_LOSS_BY_VIBRATION_BAND,
    "turbine_silences": TURBINE_SILENCES,
    "gold_corrections_refresh": GOLD_CORRECTIONS_REFRESH,
    "gold_batch_build": GOLD_BATCH_BUILD,
    "gold_for_ml_build": GOLD_FOR_ML_BUILD,
    "gold_report_select": GOLD_REPORT_SELECT,
    "gold_cutoff_delete": GOLD_CUTOFF_DELETE,
    "reading_dedup": READING_DEDUP,
    "status_normalize": STATUS_NORMALIZE,
    "fleet_status_kpis": FLEET_STATUS_KPIS,
    "turbine_daily_profile": TURBINE_DAILY_PROFILE,
    "null_profile": NULL_PROFILE,
    "sensor_summary": SENSOR_SUMMARY,
    "power_clean_hourly": POWER_CLEAN_HOURLY,
    "forecast_upsert": FORECAST_UPSERT,
    "power_efficiency": POWER_EFFICIENCY,
    "maintenance_impact": MAINTENANCE_IMPACT,
    "fleet_kpi_tiles": FLEET_KPI_TILES,
    "update_where": UPDATE_WHERE,
    "merge_corrections": MERGE_CORRECTIONS,
    "snapshot_as_of": SNAPSHOT_AS_OF,
    "change_feed": CHANGE_FEED,
    "expectations_metrics": EXPECTATIONS_METRICS,
    "expectations_alerts": EXPECTATIONS_ALERTS,
    "train_test_split": TRAIN_TEST_SPLIT,
    "training_row_cap": TRAINING_ROW_CAP,
    "ml_group_kfold": ML_GROUP_KFOLD,
    "ml_index_label": ML_INDEX_LABEL,
    "ml_class_metrics": ML_CLASS_METRICS,
    "ml_weighted_f1": ML_WEIGHTED_F1,
    "ml_best_run": ML_BEST_RUN,
    "landing_line_dedup": LANDING_LINE_DEDUP,
    "feature_correlation": FEATURE_CORRELATION,
    "silver_refine_stream": SILVER_REFINE_STREAM,
    "gold_label_stream": GOLD_BATCH_BUILD,
    "sized_write": GOLD_BATCH_BUILD,
    "corrections_stream_apply": MERGE_CORRECTIONS,
    "clone_table": CLONE_TABLE,
    "feature_histogram": FEATURE_HISTOGRAM,
    "expectations_apply": EXPECTATIONS_APPLY,
    "stream_quality_metrics": STREAM_QUALITY_METRICS,
    "sample_rows": SAMPLE_ROWS,
    "ml_assemble_scale": ML_ASSEMBLE_SCALE,
    "ml_one_hot": ML_ONE_HOT,
    "ml_auroc": ML_AUROC,
    "vectorized_udf_scoring": VECTORIZED_UDF_SCORING,
    "turbine_vibration_anomalies": TURBINE_VIBRATION_ANOMALIES,
    "dashboard_tables_setup": DASHBOARD_TABLES_SETUP,
    "ml_tfidf": ML_TFIDF,
}
