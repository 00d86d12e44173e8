"""Expected-result SQL (DuckDB dialect) for the bar-feed jobs.

Each constant states, over views named after the landed tables, what the
matching job in ``bar_jobs`` returns.  The tests run both and compare.  The
SQL computes the adjusted EMA directly as a decayed sum over the last 700
rows (older weights are below 1e-20), independent of the blocked form the
Spark job uses.  NaN is tested through the value's text: DuckDB folds
``isnan`` on Parquet columns whose statistics claim no NaN.
"""

CLEAN_BARS_CTE = """
clean_bars AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY ingest_seq DESC) AS rn
        FROM bar_feed
    )
    WHERE rn = 1
      AND coalesce(open > 0 AND CAST(open AS VARCHAR) <> 'nan', false)
      AND coalesce(high > 0 AND CAST(high AS VARCHAR) <> 'nan', false)
      AND coalesce(low > 0 AND CAST(low AS VARCHAR) <> 'nan', false)
      AND coalesce(close > 0 AND CAST(close AS VARCHAR) <> 'nan', false)
      AND coalesce(volume > 0 AND CAST(volume AS VARCHAR) <> 'nan', false)
)"""


def _ema(col: str, span: int, order: str = "open_time") -> str:
    beta = 1.0 - 2.0 / (span + 1.0)
    return (
        f"list_reduce(list({col}) OVER (PARTITION BY symbol, timeframe ORDER BY {order} "
        f"ROWS BETWEEN 700 PRECEDING AND CURRENT ROW), lambda a, x: a * {beta!r} + x) "
        f"/ ((1.0 - pow({beta!r}, i + 1)) / {1.0 - beta!r})"
    )


def _full(agg: str, col: str, n: int) -> str:
    frame = f"(PARTITION BY symbol, timeframe ORDER BY open_time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) OVER {frame} = {n} THEN {agg}({col}) OVER {frame} END"


def _fin(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


INDICATOR_CTES = f"""
b0 AS (
    SELECT *,
        row_number() OVER w - 1 AS i,
        lag(close) OVER w AS pc,
        lag(high) OVER w AS ph,
        lag(low) OVER w AS pl,
        lag(close, 5) OVER w AS c5,
        lag(close, 20) OVER w AS c20
    FROM bars
    WINDOW w AS (PARTITION BY symbol, timeframe ORDER BY open_time)
),
b1 AS (
    SELECT *,
        CASE WHEN close - pc > 0 THEN close - pc ELSE 0.0 END AS gain,
        CASE WHEN close - pc < 0 THEN pc - close ELSE 0.0 END AS loss,
        CASE WHEN pc IS NULL THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
        CASE WHEN high - ph < 0 THEN 0.0 ELSE high - ph END AS dmp,
        CASE WHEN pl - low < 0 THEN 0.0 ELSE pl - low END AS dmm
    FROM b0
),
b2 AS (
    SELECT *,
        {_full("avg", "close", 5)} AS sma5,
        {_full("avg", "close", 20)} AS sma20,
        {_full("avg", "close", 50)} AS sma50,
        {_full("stddev_samp", "close", 20)} AS sd20,
        {_full("avg", "volume", 20)} AS vm20,
        {_full("avg", "gain", 14)} AS ag,
        {_full("avg", "loss", 14)} AS al,
        {_full("avg", "tr", 14)} AS atr14,
        {_full("avg", "dmp", 14)} AS mdp,
        {_full("avg", "dmm", 14)} AS mdm,
        {_ema("close", 12)} - {_ema("close", 26)} AS macd_raw
    FROM b1
),
b3 AS (
    SELECT *,
        {_fin("100.0 * abs(100.0 * mdp / NULLIF(atr14, 0) - 100.0 * mdm / NULLIF(atr14, 0)) / NULLIF(100.0 * mdp / NULLIF(atr14, 0) + 100.0 * mdm / NULLIF(atr14, 0), 0)")} AS dx,
        {_ema("macd_raw", 9)} AS signal_raw
    FROM b2
),
features AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume,
        {_fin("close / NULLIF(pc, 0) - 1.0")} AS returns,
        {_fin("ln(close / NULLIF(pc, 0))")} AS log_returns,
        {_fin("high / NULLIF(low, 0)")} AS hl_ratio,
        {_fin("sma5")} AS sma_5,
        {_fin("close / NULLIF(sma5, 0)")} AS close_to_sma_5,
        {_fin("sma20")} AS sma_20,
        {_fin("close / NULLIF(sma20, 0)")} AS close_to_sma_20,
        {_fin("sma50")} AS sma_50,
        {_fin("close / NULLIF(sma50, 0)")} AS close_to_sma_50,
        {_fin("100.0 * ag / NULLIF(ag + al, 0)")} AS rsi_14,
        {_fin("macd_raw")} AS macd,
        {_fin("signal_raw")} AS macd_signal,
        {_fin("(close - sma20 + 2.0 * sd20) / NULLIF(4.0 * sd20, 0)")} AS bb_position,
        {_fin("volume / NULLIF(vm20, 0)")} AS volume_ratio,
        {_fin("atr14")} AS atr,
        {_fin(_full("avg", "dx", 14))} AS adx,
        {_fin("(close / NULLIF(c5, 0) - 1.0) * 100.0")} AS roc_5,
        {_fin("(close / NULLIF(c20, 0) - 1.0) * 100.0")} AS roc_20
    FROM b3
)"""

LABEL_CTE = """
labelled AS (
    SELECT * FROM (
        SELECT *,
            CASE WHEN isfinite(lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) / close - 1.0)
                 THEN lead(close) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) / close - 1.0 END AS next_return
        FROM features
    ) x
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
      AND returns IS NOT NULL AND log_returns IS NOT NULL AND hl_ratio IS NOT NULL
      AND sma_5 IS NOT NULL AND close_to_sma_5 IS NOT NULL AND sma_20 IS NOT NULL AND close_to_sma_20 IS NOT NULL
      AND sma_50 IS NOT NULL AND close_to_sma_50 IS NOT NULL AND rsi_14 IS NOT NULL AND macd IS NOT NULL
      AND macd_signal IS NOT NULL AND bb_position IS NOT NULL AND volume_ratio IS NOT NULL AND atr IS NOT NULL
      AND adx IS NOT NULL AND roc_5 IS NOT NULL AND roc_20 IS NOT NULL AND next_return IS NOT NULL
),
labelled_rows AS (
    SELECT *, CAST(next_return > 0.005 AS INTEGER) AS label FROM labelled
)"""

TRAINABLE_CTE = """
trainable AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY symbol, timeframe) AS n FROM labelled_rows) WHERE n >= 500
),
blocked AS (
    SELECT *,
        CASE WHEN rn <= n - 5 * (n // 6) THEN 0 ELSE CAST(ceil((rn - (n - 5 * (n // 6))) / (n // 6)) AS INTEGER) END AS block
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS rn FROM trainable)
)"""

FEATURE_BASE = f"WITH {CLEAN_BARS_CTE}, bars AS (SELECT * FROM clean_bars), {INDICATOR_CTES}"
LABELLED_BASE = f"{FEATURE_BASE}, {LABEL_CTE}"

INDICATOR_LIST = (
    "returns, log_returns, hl_ratio, sma_5, close_to_sma_5, sma_20, close_to_sma_20, sma_50, close_to_sma_50, "
    "rsi_14, macd, macd_signal, bb_position, volume_ratio, atr, adx, roc_5, roc_20"
)

CLEAN_BARS_SQL = f"WITH {CLEAN_BARS_CTE} SELECT * FROM clean_bars"

SERIES_SUMMARY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, timeframe, count(*) AS n_bars, min(open_time) AS first_time, max(open_time) AS last_time
FROM clean_bars GROUP BY symbol, timeframe"""

CLEANING_LOSS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY ingest_seq DESC) AS rn FROM bar_feed
    ) WHERE rn = 1
),
per_time AS (
    SELECT symbol, timeframe, count(*) AS distinct_times,
        count(*) FILTER (WHERE NOT (
            coalesce(open > 0 AND CAST(open AS VARCHAR) <> 'nan', false) AND coalesce(high > 0 AND CAST(high AS VARCHAR) <> 'nan', false)
            AND coalesce(low > 0 AND CAST(low AS VARCHAR) <> 'nan', false) AND coalesce(close > 0 AND CAST(close AS VARCHAR) <> 'nan', false)
            AND coalesce(volume > 0 AND CAST(volume AS VARCHAR) <> 'nan', false))) AS invalid_last
    FROM latest GROUP BY symbol, timeframe
),
raw AS (
    SELECT symbol, timeframe, count(*) AS raw_rows, count(DISTINCT ingest_seq) AS distinct_messages
    FROM bar_feed GROUP BY symbol, timeframe
)
SELECT r.symbol, r.timeframe, raw_rows, distinct_messages, distinct_times,
    distinct_messages - distinct_times AS superseded, invalid_last, distinct_times - invalid_last AS kept_times
FROM raw r JOIN per_time p USING (symbol, timeframe)"""

LATEST_N_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, timeframe, open_time, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time DESC) AS r FROM clean_bars
) WHERE r <= 35040"""

FEATURE_TABLE_SQL = f"{FEATURE_BASE} SELECT * FROM features"

LABELLED_TABLE_SQL = f"{LABELLED_BASE} SELECT * FROM labelled_rows"

CLASS_BALANCE_SQL = f"""{LABELLED_BASE}
SELECT symbol, timeframe, label, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY symbol, timeframe) AS share
FROM labelled_rows GROUP BY symbol, timeframe, label"""

SAMPLE_GATE_SQL = f"""{LABELLED_BASE}
SELECT s.symbol, s.timeframe, coalesce(c.n, 0) AS n_samples, coalesce(c.n, 0) >= 500 AS kept
FROM (SELECT DISTINCT symbol, timeframe FROM clean_bars) s
LEFT JOIN (SELECT symbol, timeframe, count(*) AS n FROM labelled GROUP BY ALL) c USING (symbol, timeframe)"""

LABEL_BALANCE_SQL = f"""{LABELLED_BASE}
SELECT symbol, timeframe, CAST(k AS DOUBLE) / 1000 AS threshold, count(*) AS n_rows,
    count(*) FILTER (WHERE next_return > CAST(k AS DOUBLE) / 1000) AS n_positive,
    count(*) FILTER (WHERE next_return > CAST(k AS DOUBLE) / 1000) / count(*) AS positive_share
FROM labelled, range(0, 21) t(k)
GROUP BY symbol, timeframe, k"""

WALK_FORWARD_FOLDS_SQL = f"""{LABELLED_BASE}, {TRAINABLE_CTE}
SELECT f.symbol, f.timeframe, CAST(f.k AS INTEGER) AS fold,
    count(*) FILTER (WHERE b.block < f.k) AS train_rows,
    count(*) FILTER (WHERE b.block = f.k) AS val_rows,
    min(open_time) FILTER (WHERE b.block < f.k) AS train_start,
    max(open_time) FILTER (WHERE b.block < f.k) AS train_end,
    min(open_time) FILTER (WHERE b.block = f.k) AS val_start,
    max(open_time) FILTER (WHERE b.block = f.k) AS val_end
FROM blocked b JOIN (SELECT DISTINCT symbol, timeframe, k FROM blocked, range(1, 6) t(k)) f USING (symbol, timeframe)
GROUP BY f.symbol, f.timeframe, f.k"""

BALANCED_CLASS_WEIGHTS_SQL = f"""{LABELLED_BASE}, {TRAINABLE_CTE},
fold_rows AS (
    SELECT b.symbol, b.timeframe, CAST(f.k AS INTEGER) AS fold, b.label
    FROM blocked b JOIN range(0, 6) f(k) ON (f.k = 0 OR b.block < f.k)
),
counts AS (SELECT symbol, timeframe, fold, label, count(*) AS n_label FROM fold_rows GROUP BY ALL)
SELECT symbol, timeframe, fold, label, n_label,
    sum(n_label) OVER (PARTITION BY symbol, timeframe, fold)
        / (count(*) OVER (PARTITION BY symbol, timeframe, fold) * n_label) AS weight
FROM counts"""

LATEST_INDICATOR_SNAPSHOT_SQL = f"""{FEATURE_BASE}
SELECT f.symbol, f.timeframe, f.open_time, f.close, i.market, i.status, {", ".join("f." + c.strip() for c in INDICATOR_LIST.split(","))}
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time DESC) AS r FROM features) f
LEFT JOIN instruments i ON i.symbol = f.symbol
WHERE f.r = 1"""

FEATURE_DRIFT_SQL = f"""
WITH labelled AS ({LABELLED_TABLE_SQL}),
long AS (
    SELECT symbol, timeframe, date_trunc('month', open_time) AS own, feature, x
    FROM (UNPIVOT labelled ON {", ".join(("open", "high", "low", "close", "volume"))}, {INDICATOR_LIST} INTO NAME feature VALUE x)
),
pairs AS (
    SELECT l.symbol, l.timeframe, l.feature, m.month, l.x, l.own = m.month AS inside
    FROM long l JOIN (SELECT DISTINCT symbol, timeframe, own AS month FROM long) m ON l.symbol = m.symbol AND l.timeframe = m.timeframe AND l.own <= m.month
),
shares AS (
    SELECT symbol, timeframe, month, feature,
        count(*) FILTER (WHERE NOT inside) OVER (PARTITION BY symbol, timeframe, month, feature) AS n_before,
        count(*) FILTER (WHERE inside) OVER (PARTITION BY symbol, timeframe, month, feature) AS n_month,
        count(*) FILTER (WHERE NOT inside) OVER (PARTITION BY symbol, timeframe, month, feature ORDER BY x) AS before_up_to,
        count(*) FILTER (WHERE inside) OVER (PARTITION BY symbol, timeframe, month, feature ORDER BY x) AS month_up_to
    FROM pairs
)
SELECT symbol, timeframe, month, feature, n_before, n_month, max(abs(before_up_to / n_before - month_up_to / n_month)) AS distance
FROM shares WHERE n_before >= 500 GROUP BY ALL
"""

BACKFILL_PLAN_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
widths AS (SELECT timeframe, CAST(width AS BIGINT) AS width FROM (VALUES ('1h', 3600000), ('4h', 14400000), ('1d', 86400000)) w(timeframe, width)),
bars AS (SELECT symbol, timeframe, width, epoch_ms(open_time) AS ms FROM clean_bars JOIN widths USING (timeframe) WHERE epoch_us(open_time) % (width * 1000) = 0),
grid AS (SELECT symbol, timeframe, width, unnest(range(min(ms), max(ms), width)) AS ms FROM bars GROUP BY symbol, timeframe, width),
missing AS (
    SELECT g.*, NOT EXISTS (SELECT 1 FROM bar_feed f WHERE f.symbol = g.symbol AND f.timeframe = g.timeframe AND epoch_us(f.open_time) = g.ms * 1000) AS never
    FROM grid g ANTI JOIN bars b USING (symbol, timeframe, ms)
),
requests AS (
    SELECT symbol, timeframe, width, min(ms) AS since_ms FROM missing GROUP BY ALL
    UNION ALL
    SELECT * FROM (
        SELECT r.symbol, r.timeframe, r.width, (SELECT min(m.ms) FROM missing m WHERE m.symbol = r.symbol AND m.timeframe = r.timeframe AND m.ms >= r.since_ms + 1000 * r.width) AS since_ms
        FROM requests r
    ) WHERE since_ms IS NOT NULL
)
SELECT r.symbol, r.timeframe, r.since_ms, count(*) AS n_missing, count(*) FILTER (WHERE m.never) AS never_arrived
FROM requests r JOIN missing m ON m.symbol = r.symbol AND m.timeframe = r.timeframe AND m.ms >= r.since_ms AND m.ms < r.since_ms + 1000 * r.width
GROUP BY ALL
"""
