"""DuckDB statements that state what the jobs return, used to test them.

Each constant is one SELECT over the input tables, registered as views under
their table names (``txn_rows``, ``prior_registry``, ``holdout_scores`` ...).
They restate the rules independently of the Spark code: same parsing,
cleaning and formulas, written as plain SQL.
"""

# ---------------------------------------------------------------- fragments


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _int(x: str) -> str:
    v = _num(x)
    return f"CASE WHEN ({v}) = floor({v}) THEN TRY_CAST({v} AS INTEGER) END"


_DOUBLES = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
_BUSINESS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
             "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]
_BIZ = ", ".join(_BUSINESS)


def _typed(trim_names: bool = True, flags_int: bool = True, extra: str = "") -> str:
    cols = []
    for c in _BUSINESS:
        if c in _DOUBLES:
            cols.append(f"{_num(c)} AS {c}")
        elif c in ("isFraud", "isFlaggedFraud"):
            cols.append(f"{_int(c) if flags_int else _num(c)} AS {c}")
        elif c == "type":
            cols.append(f"upper({_trim('coalesce(type, ' + chr(39) + 'NAN' + chr(39) + ')')}) AS type")
        else:
            cols.append(f"{_trim(c) if trim_names else c} AS {c}")
    return f"SELECT row_key{extra}, " + ", ".join(cols) + " FROM txn_rows"


_STRICT_KEEP = "amount >= 0 AND step BETWEEN 0 AND 744 AND isFraud IN (0, 1)"
_LENIENT_KEEP = ("(amount IS NULL OR amount >= 0) AND (step IS NULL OR step BETWEEN 0 AND 744) "
                 "AND coalesce(isFraud IN (0, 1), false)")

CLEAN_CTE = (f"clean AS (SELECT min(row_key) AS row_key, {_BIZ} FROM ({_typed()}) t "
             f"WHERE {_STRICT_KEEP} GROUP BY {_BIZ})")
LENIENT_CTE = (f"lenient AS (SELECT min(row_key) AS row_key, {_BIZ} FROM ({_typed(trim_names=False)}) t "
               f"WHERE {_LENIENT_KEEP} GROUP BY {_BIZ})")
IMPUTED_CTE = ("imputed AS (SELECT row_key, step, type, amount, nameOrig, "
               "coalesce(oldbalanceOrg, 0.0) AS oldbalanceOrg, coalesce(newbalanceOrig, 0.0) AS newbalanceOrig, "
               "nameDest, coalesce(oldbalanceDest, 0.0) AS oldbalanceDest, "
               "coalesce(newbalanceDest, 0.0) AS newbalanceDest, isFraud, isFlaggedFraud "
               "FROM lenient WHERE type IS NOT NULL AND isFraud IS NOT NULL)")


def _ind(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]


def _feature_cte(name: str, source: str) -> str:
    one_hot = ", ".join(f"{_ind(f'type = {chr(39)}{t}{chr(39)}')} AS type_{t}" for t in _TYPES)
    return f"""{name} AS (
  SELECT *, abs(orig_balance_error) AS abs_orig_balance_error,
         abs(dest_balance_error) AS abs_dest_balance_error,
         {_ind('abs(orig_balance_error) > 1.0')} AS has_orig_balance_error,
         {_ind('abs(dest_balance_error) > 1.0')} AS has_dest_balance_error,
         {_ind("type = 'TRANSFER' AND abs(orig_balance_error) > 1.0")} AS transfer_with_orig_error,
         {_ind("type = 'CASH_OUT' AND abs(orig_balance_error) > 1.0")} AS cashout_with_orig_error
  FROM (
    SELECT *, newbalanceOrig - oldbalanceOrg AS balance_change_orig,
           newbalanceDest - oldbalanceDest AS balance_change_dest,
           newbalanceOrig + amount - oldbalanceOrg AS orig_balance_error,
           oldbalanceDest + amount - newbalanceDest AS dest_balance_error,
           ln(1 + amount) AS amount_log,
           CASE WHEN oldbalanceOrg + 1.0 <> 0 THEN amount / (oldbalanceOrg + 1.0) END AS amount_ratio_orig,
           CASE WHEN oldbalanceDest + 1.0 <> 0 THEN amount / (oldbalanceDest + 1.0) END AS amount_ratio_dest,
           {_ind('oldbalanceOrg > 0 AND newbalanceOrig = 0')} AS orig_account_emptied,
           {_ind('oldbalanceDest > 0 AND newbalanceDest = 0')} AS dest_account_emptied,
           ((step % 24) + 24) % 24 AS hour_of_day,
           CAST(floor(step / 24) AS DOUBLE) AS day_of_simulation,
           {one_hot}
    FROM {source}) f0)"""


FEATURES_CTE = _feature_cte("feats", "clean")

BASE_FEATURES = (
    "step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, "
    "balance_change_orig, balance_change_dest, orig_balance_error, dest_balance_error, "
    "abs_orig_balance_error, abs_dest_balance_error, has_orig_balance_error, has_dest_balance_error, "
    "amount_log, amount_ratio_orig, amount_ratio_dest, orig_account_emptied, dest_account_emptied, "
    "hour_of_day, day_of_simulation, type_CASH_IN, type_CASH_OUT, type_DEBIT, type_PAYMENT, "
    "type_TRANSFER, isFlaggedFraud, transfer_with_orig_error, cashout_with_orig_error")

# ---------------------------------------------------------------- per line

COERCE_NUMERIC_SQL = (
    "SELECT row_key, " + ", ".join(f"{_num(c)} AS {c}" for c in
                                    _DOUBLES + ["isFraud", "isFlaggedFraud"]) + " FROM txn_rows")

NORMALIZE_TYPE_SQL = f"SELECT row_key, upper({_trim(chr(39).join(['coalesce(type, ', 'NAN', ')']))}) AS type FROM txn_rows"

NORMALIZE_ACCOUNTS_SQL = (f"SELECT row_key, {_trim('nameOrig')} AS nameOrig, "
                          f"{_trim('nameDest')} AS nameDest FROM txn_rows")

DEDUPE_ROWS_SQL = (f"SELECT min(row_key) AS row_key, count(*) AS copies "
                   f"FROM ({_typed(flags_int=False)}) t GROUP BY {_BIZ}")

DEDUPE_ROWS_PER_FILE_SQL = (f"SELECT min(row_key) AS row_key, source_file, count(*) AS copies "
                            f"FROM ({_typed(flags_int=False, extra=', source_file')}) t "
                            f"GROUP BY source_file, {_BIZ}")

CLEAN_STRICT_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_LENIENT_SQL = f"WITH {LENIENT_CTE} SELECT * FROM lenient"

IMPUTE_MISSING_SQL = f"WITH {LENIENT_CTE}, {IMPUTED_CTE} SELECT * FROM imputed"

CLEANING_REPORT_SQL = f"""
WITH g AS (SELECT {_BIZ}, count(*) AS n FROM ({_typed(trim_names=False)}) t GROUP BY ALL),
r AS (SELECT n, CASE WHEN amount < 0 THEN 'amount'
                     WHEN step < 0 OR step > 744 THEN 'step'
                     WHEN NOT coalesce(isFraud IN (0, 1), false) THEN 'label'
                     ELSE 'remaining' END AS reason FROM g)
SELECT 'initial' AS measure, CAST(sum(n) AS BIGINT) AS rows FROM r
UNION ALL SELECT 'duplicate', CAST(sum(n - 1) AS BIGINT) FROM r
UNION ALL SELECT m, CAST((SELECT count(*) FROM r WHERE reason = m) AS BIGINT)
FROM (VALUES ('amount'), ('step'), ('label'), ('remaining')) v(m)
"""


def _null_rows(stage: str, source: str, cols: list[str]) -> str:
    parts = [f"SELECT '{stage}' AS stage, '{c}' AS col, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {source}"
             for c in cols]
    total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    parts.append(f"SELECT '{stage}', '_total', CAST({total} AS BIGINT) FROM {source}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = (f"WITH {LENIENT_CTE}, {IMPUTED_CTE} "
                    + _null_rows("raw", "txn_rows", _BUSINESS) + " UNION ALL "
                    + _null_rows("lenient", "lenient", ["row_key"] + _BUSINESS) + " UNION ALL "
                    + _null_rows("imputed", "imputed", ["row_key"] + _BUSINESS))

FEATURES_BASE_SQL = f"WITH {CLEAN_CTE}, {FEATURES_CTE} SELECT row_key, isFraud, {BASE_FEATURES} FROM feats"

FEATURES_BASIC_SQL = (
    f"WITH {LENIENT_CTE}, {IMPUTED_CTE}, {_feature_cte('feats', 'imputed')} "
    "SELECT row_key, isFraud, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, "
    "balance_change_orig, balance_change_dest, orig_balance_error, dest_balance_error, amount_log, "
    "hour_of_day, day_of_simulation, type_CASH_IN, type_CASH_OUT, type_DEBIT, type_PAYMENT, type_TRANSFER, "
    "isFlaggedFraud, CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_label FROM feats")

# ---------------------------------------------------------------- registry

_REG_BUILD = ("SELECT DISTINCT 'orig' AS role, nameOrig AS name FROM clean WHERE isFraud = 0 AND nameOrig IS NOT NULL "
              "UNION SELECT DISTINCT 'dest', nameDest FROM clean WHERE isFraud = 0 AND nameDest IS NOT NULL")

REGISTRY_BUILD_SQL = f"WITH {CLEAN_CTE} {_REG_BUILD}"

REGISTRY_ENRICH_SQL = f"""WITH {CLEAN_CTE}
SELECT row_key,
  CASE WHEN nameOrig IN (SELECT name FROM prior_registry WHERE role = 'orig') THEN 1 ELSE 0 END AS orig_in_global_legit,
  CASE WHEN nameDest IN (SELECT name FROM prior_registry WHERE role = 'dest') THEN 1 ELSE 0 END AS dest_in_global_legit
FROM clean"""

REGISTRY_AUDIT_SQL = """
WITH roles AS (SELECT * FROM (VALUES ('orig'), ('dest')) v(role)),
c AS (SELECT r.role, CAST(count(p.role) AS BIGINT) AS entries,
             CAST(count(DISTINCT p.name) AS BIGINT) AS distinct_names,
             CAST(count(p.role) FILTER (WHERE p.name IS NULL) AS BIGINT) AS null_names
      FROM roles r LEFT JOIN prior_registry p ON p.role = r.role GROUP BY r.role),
d AS (SELECT *, entries - null_names - distinct_names AS repeated_names FROM c)
SELECT *, CAST(min(CASE WHEN entries >= 1 AND null_names = 0 AND repeated_names = 0 THEN 1 ELSE 0 END) OVER () AS INTEGER) AS ready
FROM d"""

TYPE_RISK_SLICE_SQL = f"""WITH {CLEAN_CTE}, {FEATURES_CTE}, reg AS ({_REG_BUILD}),
g AS (SELECT type, count(*) AS rows, CAST(sum(isFraud) AS BIGINT) AS fraud,
         count(*) FILTER (WHERE nameOrig IS NULL OR nameOrig NOT IN (SELECT name FROM reg WHERE role = 'orig')) AS sender_not_in_registry,
         count(*) FILTER (WHERE has_orig_balance_error = 1) AS sender_balance_error,
         count(*) FILTER (WHERE orig_account_emptied = 1) AS sender_emptied
      FROM feats GROUP BY type)
SELECT type, rows, fraud, fraud / rows AS fraud_rate, sender_not_in_registry, sender_balance_error, sender_emptied,
       CAST(row_number() OVER (ORDER BY fraud / rows DESC, type) AS INTEGER) AS rank FROM g"""

# ---------------------------------------------------------------- profiles

DATASET_OVERVIEW_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS rows, 12 AS columns, CAST(coalesce(sum(isFraud), 0) AS BIGINT) AS fraud_rows,
       coalesce(round(100.0 * sum(isFraud) / count(*), 4), 0.0) AS fraud_pct FROM clean"""

CLASS_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTE}
SELECT isFraud, CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_label, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY isFraud"""

TYPE_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTE}
SELECT type, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, type) AS INTEGER) AS rank
FROM clean GROUP BY type"""

FRAUD_BY_TYPE_SQL = f"""WITH {CLEAN_CTE}
SELECT type, count(*) AS rows, CAST(sum(isFraud) AS BIGINT) AS fraud, sum(isFraud) / count(*) AS fraud_rate,
       CAST(row_number() OVER (ORDER BY sum(isFraud) / count(*) DESC, type) AS INTEGER) AS rank
FROM clean GROUP BY type"""

FRAUD_BY_HOUR_SQL = f"""WITH {CLEAN_CTE}
SELECT ((step % 24) + 24) % 24 AS hour_of_day, count(*) AS rows, CAST(sum(isFraud) AS BIGINT) AS fraud,
       sum(isFraud) / count(*) AS fraud_rate FROM clean GROUP BY 1"""

FRAUD_BY_FLAG_SQL = f"""WITH {CLEAN_CTE}
SELECT isFlaggedFraud, count(*) AS rows, avg(isFraud) AS fraud_rate
FROM clean WHERE isFlaggedFraud IS NOT NULL GROUP BY isFlaggedFraud"""

LARGE_AMOUNT_COUNT_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) FILTER (WHERE amount > 200000) AS rows,
       count(*) FILTER (WHERE amount > 200000 AND isFraud = 1) AS fraud FROM clean"""

BALANCE_CONSISTENCY_SQL = f"""WITH {CLEAN_CTE}, {FEATURES_CTE}
SELECT isFraud, count(*) AS rows,
       avg(CASE WHEN abs_orig_balance_error < 0.01 THEN 1.0 ELSE 0.0 END) AS orig_consistent,
       avg(CASE WHEN abs_dest_balance_error < 0.01 THEN 1.0 ELSE 0.0 END) AS dest_consistent
FROM feats GROUP BY isFraud"""

DIAGNOSE_TRANSACTIONS_SQL = f"""WITH {CLEAN_CTE}, {FEATURES_CTE}
SELECT 'orig_consistent' AS measure, CAST(isFraud AS VARCHAR) AS grp,
       avg(CASE WHEN abs_orig_balance_error < 0.01 THEN 1.0 ELSE 0.0 END) AS value FROM feats GROUP BY isFraud
UNION ALL SELECT 'dest_consistent', CAST(isFraud AS VARCHAR),
       avg(CASE WHEN abs_dest_balance_error < 0.01 THEN 1.0 ELSE 0.0 END) FROM feats GROUP BY isFraud
UNION ALL SELECT 'fraud_rate', type, avg(isFraud) FROM feats GROUP BY type
UNION ALL SELECT 'flag_fraud_rate', CAST(isFlaggedFraud AS VARCHAR), avg(isFraud) FROM feats
          WHERE isFlaggedFraud IS NOT NULL GROUP BY isFlaggedFraud
UNION ALL SELECT 'large_amount_count', 'all', CAST(count(*) FILTER (WHERE amount > 200000) AS DOUBLE) FROM feats"""

_SUMMARY_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS col, count({c}) AS count, round_even(avg({c}), 2) AS mean, "
    f"round_even(stddev_samp({c}), 2) AS stddev, round_even(min({c}), 2) AS min, "
    f"round_even(quantile_cont({c}, 0.25), 2) AS q25, round_even(quantile_cont({c}, 0.5), 2) AS q50, "
    f"round_even(quantile_cont({c}, 0.75), 2) AS q75, round_even(max({c}), 2) AS max FROM clean"
    for c in _DOUBLES)
NUMERIC_SUMMARY_SQL = f"WITH {CLEAN_CTE} {_SUMMARY_PARTS}"

_CORR_COLS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
              "balance_change_orig", "balance_change_dest", "isFraud"]


def _corr(a: str, b: str) -> str:
    y, x = f"CAST({b} AS DOUBLE)", f"CAST({a} AS DOUBLE)"
    valid = f"regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0"
    if a == b:
        return f"CASE WHEN {valid} THEN 1.0 END"
    return (f"CASE WHEN {valid} THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / "
            f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END")


CORRELATION_MATRIX_SQL = f"WITH {CLEAN_CTE}, {FEATURES_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr(a, b)} AS r FROM feats"
    for a in _CORR_COLS for b in _CORR_COLS)

TARGET_CORRELATION_SQL = f"""WITH {CLEAN_CTE}, {FEATURES_CTE}, m AS (
  {" UNION ALL ".join(f"SELECT '{a}' AS col, {_corr(a, 'isFraud')} AS r FROM feats" for a in _CORR_COLS[:-1])})
SELECT col, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, col) AS INTEGER) AS rank FROM m"""

AMOUNT_BOX_STATS_SQL = f"""WITH {CLEAN_CTE},
l AS (SELECT CASE WHEN isFraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_label, amount FROM clean),
q AS (SELECT class_label, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM l GROUP BY class_label),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.class_label, q1, median, q3, iqr,
       min(amount) FILTER (WHERE amount >= lo) AS lower_whisker,
       max(amount) FILTER (WHERE amount <= hi) AS upper_whisker,
       count(*) FILTER (WHERE amount < lo OR amount > hi) AS outliers
FROM f JOIN l USING (class_label) GROUP BY ALL"""

ORACLE_SQL = {
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "normalize_type": NORMALIZE_TYPE_SQL,
    "normalize_accounts": NORMALIZE_ACCOUNTS_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "dedupe_rows_per_file": DEDUPE_ROWS_PER_FILE_SQL,
    "clean_strict": CLEAN_STRICT_SQL,
    "clean_lenient": CLEAN_LENIENT_SQL,
    "impute_missing": IMPUTE_MISSING_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "features_base": FEATURES_BASE_SQL,
    "features_basic": FEATURES_BASIC_SQL,
    "registry_build": REGISTRY_BUILD_SQL,
    "registry_enrich": REGISTRY_ENRICH_SQL,
    "registry_audit": REGISTRY_AUDIT_SQL,
    "type_risk_slice": TYPE_RISK_SLICE_SQL,
    "dataset_overview": DATASET_OVERVIEW_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "type_distribution": TYPE_DISTRIBUTION_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "fraud_by_type": FRAUD_BY_TYPE_SQL,
    "fraud_by_hour": FRAUD_BY_HOUR_SQL,
    "fraud_by_flag": FRAUD_BY_FLAG_SQL,
    "large_amount_count": LARGE_AMOUNT_COUNT_SQL,
    "balance_consistency": BALANCE_CONSISTENCY_SQL,
    "diagnose_transactions": DIAGNOSE_TRANSACTIONS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "target_correlation": TARGET_CORRELATION_SQL,
    "amount_box_stats": AMOUNT_BOX_STATS_SQL,
}

# ---------------------------------------------------------------- hold-out scores

_G = "model, candidate, split"

APPLY_THRESHOLD_SQL = ("SELECT row_key, model, candidate, CASE WHEN p >= 0.5 THEN 1 ELSE 0 END AS is_fraud "
                       "FROM holdout_scores")

RISK_LEVEL_SQL = ("SELECT row_key, model, candidate, round_even(p, 4) AS fraud_probability, "
                  "CASE WHEN p >= 0.75 THEN 'High' WHEN p >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level "
                  "FROM holdout_scores")


def _cm(source: str, groups: str, t: str) -> str:
    return (f"SELECT {groups}, count(*) FILTER (WHERE isFraud = 0 AND NOT p >= {t}) AS tn, "
            f"count(*) FILTER (WHERE isFraud = 0 AND p >= {t}) AS fp, "
            f"count(*) FILTER (WHERE isFraud = 1 AND NOT p >= {t}) AS fn, "
            f"count(*) FILTER (WHERE isFraud = 1 AND p >= {t}) AS tp FROM {source} GROUP BY {groups}")


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0.0)"


def _metrics(src: str, keep: str, r: bool = True) -> str:
    prec, rec = _div("tp", "tp + fp"), _div("tp", "tp + fn")
    f1 = _div(f"2.0 * {prec} * {rec}", f"{prec} + {rec}")

    def rd(x):
        return f"round_even({x}, 4)" if r else x
    return (f"SELECT {keep}, {rd(_div('tp + tn', 'tn + fp + fn + tp'))} AS accuracy, {rd(prec)} AS precision, "
            f"{rd(rec)} AS recall, {rd(f1)} AS f1_score FROM {src}")


CONFUSION_MATRIX_SQL = _cm("holdout_scores", _G, "0.5")

BINARY_METRICS_SQL = f"WITH cm AS ({_cm('holdout_scores', _G, '0.5')}) " + _metrics("cm", _G)

_P0, _R0 = _div("tn", "tn + fn"), _div("tn", "tn + fp")
_P1, _R1 = _div("tp", "tp + fp"), _div("tp", "tp + fn")
_F0, _F1 = _div(f"2.0 * {_P0} * {_R0}", f"{_P0} + {_R0}"), _div(f"2.0 * {_P1} * {_R1}", f"{_P1} + {_R1}")
_N0, _N1, _N = "(tn + fp)", "(fn + tp)", "(tn + fp + fn + tp)"
_ACC = _div("tp + tn", _N)

CLASSIFICATION_REPORT_SQL = f"""WITH cm AS ({_cm('holdout_scores', _G, '0.5')})
SELECT {_G}, '0' AS entry, {_P0} AS precision, {_R0} AS recall, {_F0} AS f1_score, CAST({_N0} AS BIGINT) AS support FROM cm
UNION ALL SELECT {_G}, '1', {_P1}, {_R1}, {_F1}, CAST({_N1} AS BIGINT) FROM cm
UNION ALL SELECT {_G}, 'accuracy', {_ACC}, {_ACC}, {_ACC}, CAST({_N} AS BIGINT) FROM cm
UNION ALL SELECT {_G}, 'macro avg', ({_P0} + {_P1}) / 2, ({_R0} + {_R1}) / 2, ({_F0} + {_F1}) / 2, CAST({_N} AS BIGINT) FROM cm
UNION ALL SELECT {_G}, 'weighted avg', {_div(f'{_P0} * {_N0} + {_P1} * {_N1}', _N)}, {_div(f'{_R0} * {_N0} + {_R1} * {_N1}', _N)},
  {_div(f'{_F0} * {_N0} + {_F1} * {_N1}', _N)}, CAST({_N} AS BIGINT) FROM cm"""


def _auc(source: str, groups: str) -> str:
    return f"""(WITH c AS (SELECT {groups}, p, count(*) FILTER (WHERE isFraud = 1) AS pos,
                      count(*) FILTER (WHERE isFraud = 0) AS neg FROM {source} GROUP BY {groups}, p),
       s AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY p
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
  SELECT {groups}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
  FROM s GROUP BY {groups})"""


ROC_AUC_SQL = "SELECT * FROM " + _auc("holdout_scores", _G)

ROC_CURVE_SQL = f"""WITH c AS (SELECT {_G}, p, count(*) FILTER (WHERE isFraud = 1) AS pos,
                  count(*) FILTER (WHERE isFraud = 0) AS neg FROM holdout_scores GROUP BY {_G}, p),
s AS (SELECT *, sum(pos) OVER (PARTITION BY {_G} ORDER BY p DESC) AS pos_at_or_above,
             sum(neg) OVER (PARTITION BY {_G} ORDER BY p DESC) AS neg_at_or_above,
             sum(pos) OVER (PARTITION BY {_G}) AS total_pos, sum(neg) OVER (PARTITION BY {_G}) AS total_neg
      FROM c)
SELECT {_G}, p AS threshold, CASE WHEN total_neg > 0 THEN neg_at_or_above / total_neg END AS fpr,
       CASE WHEN total_pos > 0 THEN pos_at_or_above / total_pos END AS tpr FROM s"""


def _grid(n: int, lo: float, hi: float) -> str:
    return (f"(SELECT CAST(i AS INTEGER) AS point, CAST({lo!r} AS DOUBLE) + CAST(i AS DOUBLE) * "
            f"((CAST({hi!r} AS DOUBLE) - CAST({lo!r} AS DOUBLE)) / CAST({n - 1} AS DOUBLE)) AS threshold "
            f"FROM range(0, {n}) r(i))")


def _sweep(source: str, n: int, lo: float, hi: float) -> str:
    return f"""(SELECT {_G}, point, threshold,
         count(*) FILTER (WHERE (p >= threshold AND isFraud = 1) OR (NOT p >= threshold AND isFraud = 0)) AS correct,
         count(*) AS rows,
         CAST(count(*) FILTER (WHERE (p >= threshold AND isFraud = 1) OR (NOT p >= threshold AND isFraud = 0)) AS DOUBLE)
           / count(*) AS accuracy
  FROM {source} JOIN {_grid(n, lo, hi)} g ON true GROUP BY {_G}, point, threshold)"""


THRESHOLD_SWEEP_SQL = "SELECT * FROM " + _sweep("holdout_scores", 181, 0.05, 0.95)

_VAL = "(SELECT * FROM holdout_scores WHERE split = 'validation')"


def _best_in_band(source: str) -> str:
    return f"""(SELECT model, candidate, threshold, accuracy, in_band FROM (
  SELECT *, CAST(accuracy BETWEEN 0.7 AND 0.9 AS INTEGER) AS in_band,
         row_number() OVER (PARTITION BY model, candidate
                            ORDER BY (accuracy BETWEEN 0.7 AND 0.9) DESC, accuracy DESC, threshold) AS rn
  FROM {_sweep(source, 181, 0.05, 0.95)} s) WHERE rn = 1)"""


def _near_target(source: str) -> str:
    return f"""(SELECT model, candidate, threshold, accuracy, in_band FROM (
  SELECT *, CAST(accuracy BETWEEN 0.7 AND 0.9 AS INTEGER) AS in_band,
         row_number() OVER (PARTITION BY model, candidate
                            ORDER BY (accuracy BETWEEN 0.7 AND 0.9) DESC,
                                     CASE WHEN accuracy BETWEEN 0.7 AND 0.9 THEN abs(accuracy - 0.8) ELSE -accuracy END,
                                     threshold) AS rn
  FROM {_sweep(source, 199, 0.01, 0.99)} s) WHERE rn = 1)"""


THRESHOLD_BEST_IN_BAND_SQL = "SELECT * FROM " + _best_in_band(_VAL)
THRESHOLD_NEAR_TARGET_SQL = "SELECT * FROM " + _near_target(_VAL)

_TEST = "(SELECT * FROM holdout_scores WHERE split = 'test')"


def _at_threshold(chosen: str, split: str) -> str:
    src = (f"(SELECT h.*, c.threshold AS t FROM holdout_scores h JOIN {chosen} c USING (model, candidate) "
           f"WHERE h.split = '{split}')")
    return _cm(src, "model, candidate", "t")


EVALUATE_MODELS_SQL = f"""WITH ch AS {_best_in_band(_VAL)},
cm AS ({_at_threshold('ch', 'test')}),
m AS ({_metrics('cm', 'model, candidate, tn, fp, fn, tp')}),
a AS (SELECT model, candidate, round_even(roc_auc, 4) AS roc_auc FROM {_auc(_TEST, 'model, candidate')})
SELECT model, candidate, ch.threshold, m.accuracy, precision, recall, f1_score, roc_auc, tn, fp, fn, tp
FROM ch LEFT JOIN m USING (model, candidate) LEFT JOIN a USING (model, candidate)"""

METRICS_LONG_SQL = f"""WITH e AS ({EVALUATE_MODELS_SQL})
SELECT model, candidate, metric, score FROM e
UNPIVOT (score FOR metric IN (accuracy, precision, recall, f1_score, roc_auc))"""

CHOOSE_CANDIDATE_SQL = f"""WITH nt AS {_near_target(_VAL)},
cm AS ({_at_threshold('nt', 'validation')}),
m AS ({_metrics('cm', 'model, candidate')}),
c AS (SELECT model, candidate, nt.threshold, m.accuracy, CAST(m.accuracy BETWEEN 0.7 AND 0.9 AS INTEGER) AS in_band,
             row_number() OVER (PARTITION BY model ORDER BY (m.accuracy BETWEEN 0.7 AND 0.9) DESC,
                                abs(m.accuracy - 0.8), candidate) AS rn
      FROM nt JOIN m USING (model, candidate))
SELECT model, candidate, threshold, accuracy, in_band FROM c WHERE rn = 1"""

MODEL_LEADERBOARD_SQL = f"""WITH ch AS ({CHOOSE_CANDIDATE_SQL}),
cm AS ({_at_threshold('ch', 'test')}),
m AS ({_metrics('cm', 'model, candidate')}),
a AS (SELECT model, candidate, round_even(roc_auc, 4) AS roc_auc FROM {_auc(_TEST, 'model, candidate')}),
b AS (SELECT model, candidate, m.accuracy, precision, recall, f1_score, roc_auc, ch.threshold
      FROM ch LEFT JOIN m USING (model, candidate) LEFT JOIN a USING (model, candidate))
SELECT *, CAST(row_number() OVER (ORDER BY accuracy DESC, model) AS INTEGER) AS rank,
       CAST(row_number() OVER (ORDER BY accuracy DESC, model) = 1 AS INTEGER) AS deployed FROM b"""

MODEL_STATUS_TABLE_SQL = f"""WITH b AS ({MODEL_LEADERBOARD_SQL})
SELECT model,
  array_to_string(list_transform(string_split(model, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS display_name,
  printf('%.2f%%', accuracy * 100.0) AS accuracy_text, printf('%.2f%%', precision * 100.0) AS precision_text,
  printf('%.2f%%', recall * 100.0) AS recall_text, printf('%.3f', f1_score) AS f1_text,
  printf('%.2f%%', roc_auc * 100.0) AS roc_auc_text,
  CASE WHEN deployed = 1 THEN 'Deployed' ELSE 'Benchmarked' END AS status FROM b"""

ORACLE_SQL.update({
    "apply_threshold": APPLY_THRESHOLD_SQL,
    "risk_level": RISK_LEVEL_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "binary_metrics": BINARY_METRICS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "roc_auc": ROC_AUC_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "threshold_best_in_band": THRESHOLD_BEST_IN_BAND_SQL,
    "threshold_near_target": THRESHOLD_NEAR_TARGET_SQL,
    "evaluate_models": EVALUATE_MODELS_SQL,
    "metrics_long": METRICS_LONG_SQL,
    "choose_candidate": CHOOSE_CANDIDATE_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "model_status_table": MODEL_STATUS_TABLE_SQL,
})

# ---------------------------------------------------------------- export files and datasets

_COMPLETE = ("(SELECT file_name FROM txn_files WHERE file_name LIKE '%.csv' AND contains(file_name, '-part-') "
             "AND size_bytes >= 125829120)")

DISCOVER_PARTS_SQL = """SELECT file_name, size_bytes,
  CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS part_order
FROM txn_files WHERE file_name LIKE '%.csv' AND contains(file_name, '-part-') AND size_bytes >= 125829120"""

_LINES = (_typed(extra=", source_file").replace(" FROM txn_rows", f" FROM txn_rows WHERE source_file IN {_COMPLETE}"))

INGEST_TXN_EXPORTS_SQL = f"""WITH t AS ({_LINES}),
f AS (SELECT min(row_key) AS row_key FROM t GROUP BY source_file, {_BIZ})
SELECT t.row_key, source_file, {_BIZ},
  CASE WHEN t.row_key NOT IN (SELECT row_key FROM f) THEN 'duplicate'
       WHEN NOT coalesce(amount >= 0, false) THEN 'amount'
       WHEN NOT coalesce(step BETWEEN 0 AND 744, false) THEN 'step'
       WHEN NOT coalesce(isFraud IN (0, 1), false) THEN 'label' END AS reject_reason
FROM t"""

REGISTRY_FROM_RAW_SQL = f"""WITH l AS (SELECT * FROM txn_rows WHERE source_file IN {_COMPLETE} AND ({_num('isFraud')}) = 0)
SELECT DISTINCT 'orig' AS role, nameOrig AS name FROM l WHERE nameOrig IS NOT NULL
UNION SELECT DISTINCT 'dest', nameDest FROM l WHERE nameDest IS NOT NULL"""

BALANCE_REPORT_SQL = f"""WITH k AS (SELECT * FROM ({INGEST_TXN_EXPORTS_SQL}) i WHERE reject_reason IS NULL),
c AS (SELECT count(*) FILTER (WHERE isFraud = 1) AS fraud_available,
             count(*) FILTER (WHERE isFraud = 0) AS legit_available FROM k),
files AS (SELECT file_name FROM {_COMPLETE} cf),
pf AS (SELECT file_name, (SELECT count(*) FROM k WHERE isFraud = 0 AND source_file = file_name) AS lf FROM files),
tgt AS (SELECT least(legit_available, fraud_available) AS t, legit_available AS l FROM c),
q AS (SELECT sum(least(lf, CAST(round_even(CAST(t AS DOUBLE) * lf / nullif(l, 0), 0) AS BIGINT))) AS qs FROM pf, tgt),
reg AS (SELECT count(DISTINCT nameOrig) FILTER (WHERE isFraud = 0) AS registry_orig,
               count(DISTINCT nameDest) FILTER (WHERE isFraud = 0) AS registry_dest FROM k)
SELECT fraud_available, legit_available, fraud_available AS fraud_selected,
  CAST(least(t, coalesce(qs, 0)) AS BIGINT) AS legit_selected,
  CAST(fraud_available + least(t, coalesce(qs, 0)) AS BIGINT) AS total_selected,
  '50/50' AS ratio_text, (SELECT list(file_name ORDER BY file_name) FROM files) AS files_used,
  registry_orig, registry_dest
FROM c, tgt, q, reg"""

HEAD_ROWS_SQL = """SELECT row_key, position, source_file, line_no FROM (
  SELECT row_key, row_number() OVER (ORDER BY source_file, line_no, row_key) AS position, source_file, line_no
  FROM txn_rows) WHERE position <= 200000"""

REGISTRY_STORE_SQL = "SELECT DISTINCT role, name FROM prior_registry WHERE name IS NOT NULL"

REFRESH_ACCOUNT_REGISTRY_SQL = f"""WITH {CLEAN_CTE}, n AS ({_REG_BUILD}),
p AS (SELECT DISTINCT role, name FROM prior_registry)
SELECT role, name, CASE WHEN p.role IS NULL THEN 1 ELSE 0 END AS is_new
FROM n FULL JOIN p USING (role, name)"""

_SCALED = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
           "balance_change_orig", "balance_change_dest", "orig_balance_error", "dest_balance_error",
           "abs_orig_balance_error", "abs_dest_balance_error", "amount_log", "amount_ratio_orig",
           "amount_ratio_dest", "hour_of_day", "day_of_simulation"]

STANDARD_SCALE_SQL = f"""WITH {CLEAN_CTE}, {FEATURES_CTE},
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1.0) AS s_{c}" for c in _SCALED)} FROM feats)
SELECT row_key, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in _SCALED)} FROM feats, s"""

ORACLE_SQL.update({
    "discover_parts": DISCOVER_PARTS_SQL,
    "ingest_txn_exports": INGEST_TXN_EXPORTS_SQL,
    "registry_from_raw": REGISTRY_FROM_RAW_SQL,
    "balance_report": BALANCE_REPORT_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "registry_store": REGISTRY_STORE_SQL,
    "refresh_account_registry": REFRESH_ACCOUNT_REGISTRY_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
})

REGISTRY_COVERAGE_SQL = f"""WITH {CLEAN_CTE}, f AS (
  SELECT type, coalesce(nameOrig IN (SELECT name FROM prior_registry WHERE role = 'orig'), false) AS o,
         coalesce(nameDest IN (SELECT name FROM prior_registry WHERE role = 'dest'), false) AS d FROM clean)
SELECT type, count(*) AS rows, count(*) FILTER (WHERE o) AS sender_known, count(*) FILTER (WHERE d) AS receiver_known,
  count(*) FILTER (WHERE o OR d) AS either_known, count(*) FILTER (WHERE o OR d) / count(*) AS coverage
FROM f GROUP BY type"""

FAIRNESS_BY_TYPE_SQL = f"""WITH ch AS ({CHOOSE_CANDIDATE_SQL}), t AS ({NORMALIZE_TYPE_SQL}),
r AS (SELECT s.model, t.type, s.isFraud, CAST(s.p >= ch.threshold AS INT) AS alarm
  FROM holdout_scores s JOIN ch USING (model, candidate) JOIN t USING (row_key) WHERE s.split = 'test'),
m AS (SELECT model, avg(alarm) FILTER (WHERE isFraud = 1) AS recall_all, avg(alarm) FILTER (WHERE isFraud = 0) AS false_all
  FROM r GROUP BY model),
g AS (SELECT model, type, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud,
  avg(alarm) FILTER (WHERE isFraud = 1) AS recall, avg(alarm) FILTER (WHERE isFraud = 0) AS false_positive_rate
  FROM r GROUP BY model, type)
SELECT model, type, rows, fraud, recall, false_positive_rate, recall - recall_all AS recall_gap,
  false_positive_rate - false_all AS false_positive_gap FROM g JOIN m USING (model)"""

ORACLE_SQL.update({"registry_coverage": REGISTRY_COVERAGE_SQL, "fairness_by_type": FAIRNESS_BY_TYPE_SQL})

# Earlier rows are joined one by one here; the job reads them from hourly sums.
ACCOUNT_HISTORY_SQL = f"""WITH {CLEAN_CTE},
o AS (SELECT c.row_key, count(*) AS n, c.step - max(e.step) AS since, count(*) FILTER (WHERE e.step >= c.step - 24) AS n24,
    sum(e.amount) FILTER (WHERE e.step >= c.step - 24) AS a24, count(*) FILTER (WHERE e.nameDest = c.nameDest) AS pair
  FROM clean c JOIN clean e ON e.nameOrig = c.nameOrig AND e.step < c.step GROUP BY c.row_key, c.step),
d AS (SELECT c.row_key, count(*) AS n, count(DISTINCT e.nameOrig) AS senders
  FROM clean c JOIN clean e ON e.nameDest = c.nameDest AND e.step < c.step GROUP BY c.row_key)
SELECT row_key, isFraud, coalesce(o.n, 0) AS orig_txns, o.since AS orig_hours_since, coalesce(n24, 0) AS orig_txns_24h,
  coalesce(a24, 0.0) AS orig_amount_24h, coalesce(d.n, 0) AS dest_txns, coalesce(senders, 0) AS dest_senders, coalesce(pair, 0) AS pair_txns
FROM clean LEFT JOIN o USING (row_key) LEFT JOIN d USING (row_key)"""

# The best fit that never falls: at each score, the highest, over all scores a up to it, of the
# lowest mean from a to any score b not below it.
CALIBRATE_SCORES_SQL = f"""WITH {CLEAN_CTE},
r AS (SELECT count(*) FILTER (WHERE isFraud = 1) AS tf, count(*) FILTER (WHERE isFraud = 0) AS tl FROM clean),
g AS (SELECT model, candidate, p, count(*) AS rows, count(*) FILTER (WHERE isFraud = 1) AS fraud
  FROM holdout_scores WHERE split = 'validation' GROUP BY model, candidate, p),
w AS (SELECT g.*, tl / tf * (sum(fraud) OVER c / sum(rows - fraud) OVER c) AS weight FROM g, r WHERE tf > 0 AND tl > 0
  WINDOW c AS (PARTITION BY model, candidate)),
s AS (SELECT *, sum(fraud) OVER o AS cf, sum(fraud + weight * (rows - fraud)) OVER o AS cw FROM w WHERE weight > 0
  WINDOW o AS (PARTITION BY model, candidate ORDER BY p)),
m AS (SELECT b.model, b.candidate, b.p, min((b.cf - a.cf + a.fraud) / (b.cw - a.cw + a.fraud + a.weight * (a.rows - a.fraud)))
    OVER (PARTITION BY b.model, b.candidate, a.p ORDER BY b.p DESC) AS low
  FROM s a JOIN s b ON a.model = b.model AND a.candidate = b.candidate AND a.p <= b.p)
SELECT model, candidate, p, any_value(rows) AS rows, any_value(fraud) AS fraud, max(low) AS calibrated_p
FROM m JOIN g USING (model, candidate, p) GROUP BY model, candidate, p"""

ORACLE_SQL.update({"account_history_features": ACCOUNT_HISTORY_SQL, "calibrate_scores": CALIBRATE_SCORES_SQL})
