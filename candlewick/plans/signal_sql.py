"""Expected-result SQL (DuckDB dialect) for the prediction-log evaluation jobs.

Each constant states what the matching job in ``signal_jobs`` returns, over
views named after the landed tables.  Exact AUC is written as the pairwise
definition (a positive outscoring a negative, ties counting half), which the
Spark job computes with prefix sums instead.
"""

from candlewick.plans.bar_sql import CLEAN_BARS_CTE

SCORED_CTE = f"""{CLEAN_BARS_CTE},
outcomes AS (
    SELECT * FROM (
        SELECT symbol, timeframe, open_time AS bar_time,
            lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) / close - 1.0 AS next_return
        FROM clean_bars
    ) WHERE next_return IS NOT NULL
),
preds AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY scored_at) AS rn FROM signal_log
    ) WHERE rn = 1
),
scored AS (
    SELECT p.prediction_id, p.symbol, p.timeframe, p.model_version, p.bar_time, p.threshold,
        p.p_random_forest, p.p_extra_trees, p.p_gradient_boost,
        0.40 * coalesce(p.p_random_forest, 0.0) + 0.35 * coalesce(p.p_extra_trees, 0.0)
            + 0.25 * coalesce(p.p_gradient_boost, 0.0) AS p,
        abs(0.40 * coalesce(p.p_random_forest, 0.0) + 0.35 * coalesce(p.p_extra_trees, 0.0)
            + 0.25 * coalesce(p.p_gradient_boost, 0.0) - 0.5) AS confidence,
        o.next_return,
        CAST(o.next_return > 0.005 AS INTEGER) AS label
    FROM preds p JOIN outcomes o USING (symbol, timeframe, bar_time)
),
grid AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(35, 66) t(k)),
sweep AS (
    SELECT s.symbol, s.model_version, g.threshold, count(*) AS n_rows,
        count(*) FILTER (WHERE CAST(s.p > g.threshold AS INTEGER) <> s.label) AS errors,
        count(*) FILTER (WHERE s.p > g.threshold) AS positives
    FROM scored s, grid g
    GROUP BY s.symbol, s.model_version, g.threshold
    HAVING count(*) FILTER (WHERE s.p > g.threshold) BETWEEN 1 AND count(*) - 1
),
sweep_scored AS (
    SELECT *,
        CAST(n_rows - errors AS DOUBLE) / n_rows AS accuracy,
        CAST(positives AS DOUBLE) / n_rows AS positive_rate,
        CASE WHEN errors > 0 THEN CAST(n_rows - errors AS DOUBLE) / n_rows - 0.0012 * n_rows / errors
            - abs(CAST(positives AS DOUBLE) / n_rows - 0.5) * 0.2 END AS score
    FROM sweep
),
best AS (
    SELECT g.symbol, g.model_version, coalesce(b.threshold, 0.5) AS threshold, b.score AS best_score
    FROM (SELECT DISTINCT symbol, model_version FROM scored) g
    LEFT JOIN (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY symbol, model_version ORDER BY score DESC, threshold ASC) AS r
            FROM sweep_scored WHERE score > 0
        ) WHERE r = 1
    ) b USING (symbol, model_version)
),
tuned AS (
    SELECT s.*, b.threshold AS tuned_threshold, CAST(s.p > b.threshold AS INTEGER) AS pred
    FROM scored s JOIN best b USING (symbol, model_version)
)"""


def _pairwise_auc_cte(name: str, table: str, group_cols: list[str], score: str) -> str:
    """CTEs ``name_counts``, ``name_pairs`` and ``name`` giving the pairwise AUC per group."""
    g = ", ".join(group_cols)
    ga = ", ".join(f"a.{c}" for c in group_cols)
    on = " AND ".join(f"a.{c} = b.{c}" for c in group_cols)
    return f"""{name}_counts AS (
    SELECT {g}, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn
    FROM {table} WHERE {score} IS NOT NULL GROUP BY {g}
),
{name}_pairs AS (
    SELECT {ga},
        sum(CASE WHEN a.{score} > b.{score} THEN 1.0 WHEN a.{score} = b.{score} THEN 0.5 ELSE 0.0 END) AS u
    FROM {table} a JOIN {table} b ON {on} AND a.label = 1 AND b.label = 0
    WHERE a.{score} IS NOT NULL AND b.{score} IS NOT NULL
    GROUP BY {ga}
),
{name} AS (
    SELECT {g}, CASE WHEN np = 0 OR nn = 0 THEN 0.5 ELSE u / (CAST(np AS DOUBLE) * nn) END AS auc
    FROM {name}_counts LEFT JOIN {name}_pairs USING ({g})
)"""


SIGNAL_OUTCOMES_SQL = f"""WITH {SCORED_CTE}
SELECT prediction_id, symbol, model_version, bar_time, p, confidence, next_return, label,
    CAST(p > threshold AS INTEGER) AS signal
FROM scored"""

THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_CTE}
SELECT symbol, model_version, threshold, n_rows, errors, accuracy, positive_rate, score FROM sweep_scored"""

BEST_THRESHOLD_SQL = f"WITH {SCORED_CTE} SELECT symbol, model_version, threshold, best_score FROM best"

EVALUATE_SIGNALS_SQL = f"""WITH {SCORED_CTE},
{_pairwise_auc_cte("auc_p", "scored", ["symbol", "model_version"], "p")}
SELECT t.symbol, t.model_version, count(*) AS n_rows, any_value(t.tuned_threshold) AS threshold,
    avg(CAST(t.pred = t.label AS DOUBLE)) AS accuracy,
    avg(CAST(t.pred = t.label AS DOUBLE)) - 0.0012 AS adjusted_accuracy,
    any_value(a.auc) AS auc
FROM tuned t JOIN auc_p a USING (symbol, model_version)
GROUP BY t.symbol, t.model_version"""

PREDICTION_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE}
SELECT symbol, model_version, c AS pred_class, count(*) FILTER (WHERE pred = c) AS n_rows,
    100.0 * count(*) FILTER (WHERE pred = c) / count(*) AS percent
FROM tuned, (SELECT CAST(range AS INTEGER) AS c FROM range(0, 2))
GROUP BY symbol, model_version, c"""

CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},
cm AS (
    SELECT symbol, model_version,
        count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
        count(*) AS n
    FROM tuned GROUP BY ALL
),
cls AS (
    SELECT symbol, model_version, '0' AS row_label, tn AS t, fn AS f_p, fp AS f_n, n FROM cm WHERE tn + fn + fp > 0
    UNION ALL
    SELECT symbol, model_version, '1', tp, fp, fn, n FROM cm WHERE tp + fp + fn > 0
),
cls_m AS (
    SELECT symbol, model_version, row_label, n,
        coalesce(CAST(t AS DOUBLE) / NULLIF(t + f_p, 0), 0.0) AS precision,
        coalesce(CAST(t AS DOUBLE) / NULLIF(t + f_n, 0), 0.0) AS recall,
        t + f_n AS support
    FROM cls
),
cls_f AS (
    SELECT *, coalesce(2.0 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1 FROM cls_m
)
SELECT symbol, model_version, row_label, precision, recall, f1, support FROM cls_f
UNION ALL
SELECT symbol, model_version, 'accuracy', NULL, NULL, CAST(tn + tp AS DOUBLE) / n, n FROM cm
UNION ALL
SELECT symbol, model_version, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(n) FROM cls_f GROUP BY ALL
UNION ALL
SELECT symbol, model_version, 'weighted avg', sum(precision * support) / any_value(n),
    sum(recall * support) / any_value(n), sum(f1 * support) / any_value(n), any_value(n)
FROM cls_f GROUP BY ALL"""

ACCURACY_BY_CONFIDENCE_SQL = f"""WITH {SCORED_CTE},
levels AS (SELECT unnest([0.05, 0.10, 0.15, 0.20, 0.25]) AS min_confidence),
totals AS (SELECT symbol, model_version, count(*) AS total FROM tuned GROUP BY ALL)
SELECT t.symbol, t.model_version, l.min_confidence, count(*) AS n_rows, count(*) / any_value(tt.total) AS share,
    avg(CAST(t.pred = t.label AS DOUBLE)) AS accuracy
FROM tuned t JOIN levels l ON t.confidence > l.min_confidence JOIN totals tt USING (symbol, model_version)
GROUP BY t.symbol, t.model_version, l.min_confidence
HAVING count(*) >= 10"""

HIGH_CONFIDENCE_SUMMARY_SQL = f"""WITH {SCORED_CTE},
totals AS (SELECT symbol, model_version, count(*) AS total FROM tuned GROUP BY ALL),
hi AS (
    SELECT symbol, model_version, count(*) AS n_rows, avg(CAST(pred = label AS DOUBLE)) AS accuracy,
        count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
        count(DISTINCT pred) AS classes
    FROM tuned WHERE confidence > 0.20 GROUP BY ALL
)
SELECT h.symbol, h.model_version, h.n_rows, h.n_rows / t.total AS share, h.accuracy,
    CASE WHEN classes = 2 THEN tn END AS tn, CASE WHEN classes = 2 THEN fp END AS fp,
    CASE WHEN classes = 2 THEN fn END AS fn, CASE WHEN classes = 2 THEN tp END AS tp
FROM hi h JOIN totals t USING (symbol, model_version)"""

MONTHLY_SIGNAL_PERFORMANCE_SQL = f"""WITH {SCORED_CTE},
monthly AS (SELECT *, date_trunc('month', bar_time) AS month, CAST(p > threshold AS INTEGER) AS signal FROM scored),
{_pairwise_auc_cte("auc_m", "monthly", ["symbol", "model_version", "month"], "p")}
SELECT m.symbol, m.model_version, m.month, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS positives,
    count(*) FILTER (WHERE signal = 1) AS signals, avg(CAST(signal = label AS DOUBLE)) AS accuracy,
    avg(CAST(signal = label AS DOUBLE)) - 0.0012 AS adjusted_accuracy, any_value(a.auc) AS auc
FROM monthly m JOIN auc_m a USING (symbol, model_version, month)
GROUP BY m.symbol, m.model_version, m.month"""

MODEL_VALIDATION_REPORT_SQL = f"""WITH {SCORED_CTE},
stacked AS (
    SELECT symbol, model_version, 'random_forest' AS model, p_random_forest AS q, label FROM scored WHERE p_random_forest IS NOT NULL
    UNION ALL SELECT symbol, model_version, 'extra_trees', p_extra_trees, label FROM scored WHERE p_extra_trees IS NOT NULL
    UNION ALL SELECT symbol, model_version, 'gradient_boost', p_gradient_boost, label FROM scored WHERE p_gradient_boost IS NOT NULL
),
{_pairwise_auc_cte("auc_q", "stacked", ["symbol", "model_version", "model"], "q")}
SELECT s.symbol, s.model_version, s.model, count(*) AS n_rows, avg(CAST(CAST(q > 0.5 AS INTEGER) = label AS DOUBLE)) AS accuracy,
    any_value(a.auc) AS auc
FROM stacked s JOIN auc_q a USING (symbol, model_version, model)
GROUP BY s.symbol, s.model_version, s.model"""

APPROX_SIGNAL_AUC_SQL = f"""WITH {SCORED_CTE},
{_pairwise_auc_cte("auc_p", "scored", ["symbol", "model_version"], "p")}
SELECT s.symbol, s.model_version, count(*) AS n_rows, any_value(a.auc) AS auc
FROM scored s JOIN auc_p a USING (symbol, model_version)
GROUP BY s.symbol, s.model_version"""

SIGNAL_BACKTEST_SQL = f"""
WITH {SCORED_CTE},
finite AS (SELECT * FROM scored WHERE isfinite(next_return)),
trades AS (SELECT f.symbol, f.model_version, g.threshold, f.bar_time, f.prediction_id, f.next_return - 0.0012 AS r FROM finite f, grid g WHERE f.p > g.threshold),
curve AS (SELECT *, product(1 + r) OVER (PARTITION BY symbol, model_version, threshold ORDER BY bar_time, prediction_id) AS equity FROM trades),
peaks AS (SELECT *, greatest(1, max(equity) OVER (PARTITION BY symbol, model_version, threshold ORDER BY bar_time, prediction_id)) AS peak FROM curve)
SELECT a.symbol, a.model_version, a.threshold, count(r) AS n_trades, count(*) FILTER (WHERE r > 0) AS n_wins, avg(r) AS mean_net_return,
    coalesce(last(equity ORDER BY bar_time, prediction_id), 1) AS final_equity, coalesce(max(1 - equity / peak), 0) AS max_drawdown
FROM (SELECT DISTINCT f.symbol, f.model_version, g.threshold FROM finite f, grid g) a LEFT JOIN peaks USING (symbol, model_version, threshold)
GROUP BY ALL
"""

VERSION_COMPARISON_SQL = f"""
WITH {SCORED_CTE},
last_scored AS (
    SELECT s.*, CAST(s.p > s.threshold AS INTEGER) = s.label AS is_right
    FROM scored s JOIN preds USING (prediction_id) WHERE isfinite(s.p) AND isfinite(next_return)
    QUALIFY row_number() OVER (PARTITION BY s.symbol, s.timeframe, s.bar_time, s.model_version ORDER BY preds.scored_at DESC, prediction_id DESC) = 1
),
shared AS (
    SELECT a.symbol, a.model_version AS version_a, b.model_version AS version_b, a.label, a.p AS p_a, b.p AS p_b, a.is_right AS right_a, b.is_right AS right_b
    FROM last_scored a JOIN last_scored b USING (symbol, timeframe, bar_time) WHERE a.model_version < b.model_version
),
{_pairwise_auc_cte("auc_a", "shared", ["symbol", "version_a", "version_b"], "p_a")},
{_pairwise_auc_cte("auc_b", "shared", ["symbol", "version_a", "version_b"], "p_b")},
counts AS (
    SELECT symbol, version_a, version_b, count(*) AS n_bars, avg(CAST(right_a AS DOUBLE)) AS accuracy_a, avg(CAST(right_b AS DOUBLE)) AS accuracy_b,
        count(*) FILTER (WHERE right_a AND NOT right_b) AS only_a_right, count(*) FILTER (WHERE right_b AND NOT right_a) AS only_b_right
    FROM shared GROUP BY ALL
),
tosses AS (SELECT *, only_a_right + only_b_right AS n, least(only_a_right, only_b_right) AS fewer FROM counts)
SELECT symbol, version_a, version_b, n_bars, accuracy_a, accuracy_b, auc_a.auc AS auc_a, auc_b.auc AS auc_b, only_a_right, only_b_right,
    CASE WHEN only_a_right = only_b_right THEN 1.0 ELSE least(1.0, 2 * list_sum(list_transform(range(0, fewer + 1),
        lambda k: exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))))) END AS p_value
FROM tosses JOIN auc_a USING (symbol, version_a, version_b) JOIN auc_b USING (symbol, version_a, version_b)
"""

# The fit at a score is the largest, over ranges starting at or before it, of the
# least positive share among ranges with that start ending at or after it.
PROBABILITY_CALIBRATION_SQL = f"""
WITH {SCORED_CTE},
per_score AS (
    SELECT symbol, model_version, p, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
    FROM scored WHERE isfinite(p) AND isfinite(next_return) GROUP BY ALL
),
running AS (
    SELECT *, row_number() OVER w AS i, sum(n) OVER w AS n_to, sum(pos) OVER w AS pos_to FROM per_score WINDOW w AS (PARTITION BY symbol, model_version ORDER BY p)
),
ranges AS (
    SELECT a.symbol, a.model_version, a.i AS first, b.i AS i, (b.pos_to - a.pos_to + a.pos) / (b.n_to - a.n_to + a.n) AS share
    FROM running a JOIN running b ON a.symbol = b.symbol AND a.model_version = b.model_version AND b.i >= a.i
),
least_shares AS (SELECT *, min(share) OVER (PARTITION BY symbol, model_version, first ORDER BY i DESC) AS least_share FROM ranges),
fitted AS (SELECT symbol, model_version, i, max(least_share) AS fit FROM least_shares GROUP BY ALL),
steps AS (
    SELECT symbol, model_version, fit, min(p) AS p_from, max(p) AS p_to, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS positives
    FROM running JOIN fitted USING (symbol, model_version, i) GROUP BY ALL
)
SELECT symbol, model_version, row_number() OVER (PARTITION BY symbol, model_version ORDER BY p_from) AS step, p_from, p_to, n_rows, positives,
    positives / n_rows AS calibrated
FROM steps
"""

MODEL_STORE_VERSIONS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, symbol, timeframe, committed_at, optimal_threshold, n_samples FROM model_runs WHERE committed_at IS NOT NULL)
SELECT a.run_id, a.symbol, a.timeframe, 1 + count(b.run_id) FILTER (WHERE (b.committed_at, b.run_id) < (a.committed_at, a.run_id)) AS version,
    a.optimal_threshold, a.n_samples, a.committed_at AS served_from,
    min(b.committed_at) FILTER (WHERE (b.committed_at, b.run_id) > (a.committed_at, a.run_id)) AS served_until
FROM runs a JOIN runs b USING (symbol, timeframe) GROUP BY ALL
"""
