r"""Expected-result SQL (DuckDB dialect) for the trade, page, CSV and resampling jobs.

Each constant states what the matching job in ``source_jobs`` returns, over
views named after the landed tables.  Indicator and label steps reuse the
CTEs of ``bar_sql`` over a ``bars`` CTE defined here per source.
"""

from candlewick.plans.bar_sql import CLEAN_BARS_CTE, INDICATOR_CTES, LABEL_CTE
from candlewick.sources.csv_lines import HEADER_ALIASES


def _positive(c: str) -> str:
    return f"coalesce({c} > 0 AND CAST({c} AS VARCHAR) <> 'nan', false)"


ALL_POSITIVE = " AND ".join(_positive(c) for c in ("open", "high", "low", "close", "volume"))


def _trade_bars(seconds: int, label: str) -> str:
    return f"""trades_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingest_time) AS rn FROM trades) WHERE rn = 1
),
trades_valid AS (
    SELECT *, to_timestamp(floor(epoch(trade_time) / {seconds}) * {seconds}) AS bucket FROM trades_once
    WHERE price IS NOT NULL AND CAST(price AS VARCHAR) NOT IN ('nan', 'inf', '-inf') AND {_positive("qty")}
),
trade_bars AS (
    SELECT symbol, '{label}' AS timeframe, bucket AS open_time,
        first(price ORDER BY trade_time, trade_id) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY trade_time, trade_id) AS close, sum(qty) AS volume, count(*) AS trade_count
    FROM trades_valid GROUP BY symbol, bucket
)"""


TRADES_TO_BARS_SQL = f"WITH {_trade_bars(3600, '1h')} SELECT * FROM trade_bars"

TRADES_TO_LABELLED_SQL = f"""WITH {_trade_bars(3600, '1h')},
bars AS (SELECT symbol, timeframe, open_time, open, high, low, close, volume FROM trade_bars WHERE {ALL_POSITIVE}),
{INDICATOR_CTES}, {LABEL_CTE}
SELECT * FROM labelled_rows"""

RESAMPLED_CTE = f"""{CLEAN_BARS_CTE},
widths AS (SELECT * FROM (VALUES ('4h', 14400), ('1d', 86400)) t(tf, s)),
resampled AS (
    SELECT symbol, w.tf AS timeframe, to_timestamp(floor(epoch(open_time) / w.s) * w.s) AS bucket,
        first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY open_time) AS close, sum(volume) AS volume, CAST(count(*) AS INTEGER) AS bar_count
    FROM clean_bars, widths w WHERE timeframe = '1h'
    GROUP BY symbol, w.tf, bucket
)"""

BARS_RESAMPLE_SQL = f"""WITH {RESAMPLED_CTE}
SELECT symbol, timeframe, bucket AS open_time, open, high, low, close, volume, bar_count FROM resampled"""

MULTI_TIMEFRAME_FEATURES_SQL = f"""WITH {RESAMPLED_CTE},
bars AS (SELECT symbol, timeframe, bucket AS open_time, open, high, low, close, volume FROM resampled),
{INDICATOR_CTES}
SELECT * FROM features"""

MERGED_PAGES_CTE = f"""sizes AS (SELECT fetch_id, page_no, len(bars) AS n FROM bar_pages),
stops AS (SELECT fetch_id, min(page_no) AS stop FROM sizes WHERE n = 0 GROUP BY fetch_id),
live AS (
    SELECT p.* FROM bar_pages p LEFT JOIN stops s USING (fetch_id) WHERE s.stop IS NULL OR p.page_no < s.stop
),
elements AS (
    SELECT fetch_id, symbol, timeframe, page_no, unnest(bars) AS b, generate_subscripts(bars, 1) AS pos FROM live
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY fetch_id ORDER BY page_no ASC, pos DESC) AS from_end
    FROM elements
),
kept AS (
    SELECT fetch_id, symbol, timeframe, page_no, pos, b.epoch_ms AS epoch_ms, b.open AS open, b.high AS high,
        b.low AS low, b.close AS close, b.volume AS volume
    FROM ranked WHERE from_end <= 35040
),
merged AS (
    SELECT fetch_id, symbol, timeframe, make_timestamp(epoch_ms * 1000) AS open_time, open, high, low, close, volume
    FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id, epoch_ms ORDER BY page_no ASC, pos DESC) AS r FROM kept
    )
    WHERE r = 1 AND epoch_ms IS NOT NULL AND {ALL_POSITIVE}
)"""

BAR_PAGES_MERGE_SQL = f"WITH {MERGED_PAGES_CTE} SELECT * FROM merged"

PAGES_TO_LABELLED_SQL = f"""WITH {MERGED_PAGES_CTE},
fetched AS (SELECT fetch_id, max(fetched_at) AS f FROM bar_pages GROUP BY fetch_id),
bars AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume FROM (
        SELECT m.*, row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY f.f DESC, m.fetch_id DESC) AS r
        FROM merged m JOIN fetched f USING (fetch_id)
    ) WHERE r = 1
),
{INDICATOR_CTES}, {LABEL_CTE}
SELECT * FROM labelled_rows"""


def _mapped(x: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HEADER_ALIASES.items())
    return f"CASE {x} {cases} ELSE {x} END"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


# A field: trimmed, stripped of surrounding double quotes, trimmed again.
FIELD_CLEAN = r"""regexp_replace(regexp_replace(regexp_replace(f, '^\s+|\s+$', '', 'g'), '^"(.*)"$', '\1'), '^\s+|\s+$', '', 'g')"""

CSV_HEADERS_CTE = rf"""csv_lines AS (
    SELECT file_name, line_no, line, {_strip("line")} AS cl FROM bar_csv_lines
),
csv_fields AS (
    SELECT *, list_transform(string_split(cl, ','), lambda f: {FIELD_CLEAN}) AS fs
    FROM csv_lines
),
headers AS (
    SELECT file_name, list_transform(fs, lambda x: {_mapped("x")}) AS cols FROM csv_fields WHERE line_no = 1
),
collisions AS (
    SELECT file_name, list_sort(list(c)) AS colliding FROM (
        SELECT file_name, c FROM (SELECT file_name, unnest(cols) AS c FROM headers) GROUP BY file_name, c HAVING count(*) > 1
    ) GROUP BY file_name
),
data_counts AS (
    SELECT file_name, count(*) AS data_lines FROM csv_lines WHERE line_no > 1 AND cl <> '' GROUP BY file_name
),
validation AS (
    SELECT f.file_name, i.symbol,
        CASE WHEN len(string_split(f.file_name, '_')) >= 3 THEN string_split(f.file_name, '_')[2] END AS timeframe,
        coalesce(list_filter(['timestamp', 'open', 'high', 'low', 'close', 'volume'], lambda r: NOT list_contains(h.cols, r)),
            ['timestamp', 'open', 'high', 'low', 'close', 'volume']) AS missing_columns,
        coalesce(c.colliding, CAST([] AS VARCHAR[])) AS colliding_columns,
        coalesce(d.data_lines, 0) AS data_lines,
        h.cols
    FROM (SELECT DISTINCT file_name FROM bar_csv_lines) f
    LEFT JOIN headers h USING (file_name)
    LEFT JOIN collisions c USING (file_name)
    LEFT JOIN data_counts d USING (file_name)
    LEFT JOIN instruments i ON i.slug = split_part(f.file_name, '_', 1)
),
validated AS (
    SELECT *, CASE WHEN len(missing_columns) = 0 AND len(colliding_columns) = 0 AND symbol IS NOT NULL
        THEN 'accepted' ELSE 'rejected' END AS status
    FROM validation
)"""

CSV_FILE_VALIDATION_SQL = f"""WITH {CSV_HEADERS_CTE}
SELECT file_name, symbol, timeframe, status, missing_columns, colliding_columns, data_lines FROM validated"""


def _num(x: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST({x} AS DOUBLE)) THEN NULL ELSE TRY_CAST({x} AS DOUBLE) END"


CSV_BARS_CTE = rf"""{CSV_HEADERS_CTE},
parsed AS (
    SELECT v.symbol, v.timeframe, d.line_no,
        d.fs[list_position(v.cols, 'timestamp')] AS ts_text,
        d.fs[list_position(v.cols, 'open')] AS o, d.fs[list_position(v.cols, 'high')] AS h,
        d.fs[list_position(v.cols, 'low')] AS l, d.fs[list_position(v.cols, 'close')] AS c,
        d.fs[list_position(v.cols, 'volume')] AS vol
    FROM csv_fields d JOIN validated v USING (file_name)
    WHERE v.status = 'accepted' AND regexp_full_match(v.file_name, '[^_]+_[^_]+_data\.csv')
      AND d.line_no > 1 AND d.cl <> '' AND len(d.fs) = len(v.cols)
),
typed AS (
    SELECT symbol, timeframe, line_no,
        CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN make_timestamp(CAST(ts_text AS BIGINT) * 1000)
             ELSE CAST(TRY_CAST(ts_text AS TIMESTAMPTZ) AS TIMESTAMP) END AS open_time,
        {_num("o")} AS open, {_num("h")} AS high, {_num("l")} AS low, {_num("c")} AS close, {_num("vol")} AS volume
    FROM parsed
),
csv_bars AS (
    SELECT symbol, timeframe, open_time, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY line_no DESC) AS r
        FROM typed WHERE open_time IS NOT NULL
    ) WHERE r = 1 AND {ALL_POSITIVE}
)"""

CSV_BARS_INGEST_SQL = f"WITH {CSV_BARS_CTE} SELECT * FROM csv_bars"

CSV_TO_LABELLED_SQL = f"""WITH {CSV_BARS_CTE},
bars AS (SELECT * FROM csv_bars),
{INDICATOR_CTES}, {LABEL_CTE}
SELECT * FROM labelled_rows"""
