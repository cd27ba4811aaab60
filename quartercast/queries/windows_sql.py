"""DuckDB SQL equivalents of the window queries. Trailing sums are computed with plain range joins."""

from quartercast.queries.sales_sql import ACTIVE_COMPANIES, DAILY_SALES

CALENDAR = """
SELECT day::DATE - 91 AS window_start, day::DATE AS window_end
FROM generate_series(DATE '2010-09-01', DATE '2022-09-14', INTERVAL 7 DAY) days(day)
"""

PROJECT_SERIES = "SELECT company, window_start, window_end, amount FROM window_store WHERE amount IS NOT NULL"

DEDUPE_ROWS = f"SELECT DISTINCT * FROM ({PROJECT_SERIES})"

DISTINCT_COMPANIES = "SELECT DISTINCT company FROM window_store"

APPEND_WINDOWS = "SELECT company, window_start, window_end, amount FROM window_store"

WINDOW_CALENDAR = f"""
SELECT c.window_start, c.window_end, count(DISTINCT s.company) AS companies
FROM ({CALENDAR}) c LEFT JOIN ({PROJECT_SERIES}) s ON c.window_end = s.window_end
GROUP BY ALL
"""

WINDOW_GRID = f"SELECT company, window_start, window_end FROM ({ACTIVE_COMPANIES}) a, ({CALENDAR}) c"

PENDING_WINDOWS = f"""
SELECT g.company, g.window_start, g.window_end,
       CASE WHEN count(s.written_at) = 0 THEN 'missing' ELSE 'empty' END AS reason,
       count(*) OVER () > 10 AS will_run
FROM ({WINDOW_GRID}) g LEFT JOIN window_store s USING (company, window_start, window_end)
GROUP BY g.company, g.window_start, g.window_end
HAVING count(s.amount) = 0
"""

RELEASED_BACKLOG = f"""
SELECT company, count(*) AS windows, min(window_end) AS first_end FROM ({PENDING_WINDOWS}) WHERE will_run GROUP BY ALL
"""

_WINDOW_SUMS = f"""
SELECT w.company, w.window_start, w.window_end, coalesce(sum(d.amount), 0) AS amount
FROM wanted w
LEFT JOIN ({DAILY_SALES}) d ON d.company = w.company AND d.sale_date > w.window_start AND d.sale_date < w.window_end
GROUP BY ALL
"""

ROLLING_SALES = f"WITH wanted AS ({WINDOW_GRID}) {_WINDOW_SUMS}"

REFRESH_WINDOWS = f"WITH wanted AS (FROM ({PENDING_WINDOWS}) WHERE will_run) {_WINDOW_SUMS} UNION {DEDUPE_ROWS}"

REFRESH_FROM_LEDGER = REFRESH_WINDOWS

PARTITION_WINDOW_STORE = """
SELECT 'commit=1/end_year=' || year(window_end) AS folder,
       min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS stored_rows
FROM window_store GROUP BY ALL
"""

CONSOLIDATE_WINDOW_STORE = f"""
SELECT min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS stored_rows
FROM (SELECT window_end FROM window_store UNION ALL SELECT window_end FROM ({PENDING_WINDOWS}) WHERE will_run)
GROUP BY year(window_end)
"""

OUTDATED_WINDOWS = f"""
WITH wanted AS (SELECT DISTINCT company, window_start, window_end FROM window_store)
SELECT company, window_start, window_end,
       s.amount AS stored_amount, c.amount AS current_amount, c.amount - s.amount AS drift
FROM ({DEDUPE_ROWS}) s JOIN ({_WINDOW_SUMS}) c USING (company, window_start, window_end)
WHERE s.amount <> c.amount
"""

_QUARTER_CHANGES_SQL = """
SELECT c.company, c.window_start, c.window_end, c.amount, p.amount AS amount_lag,
       (c.amount - p.amount)::DOUBLE / nullif((c.amount + p.amount)::DOUBLE, 0) AS change_ratio
FROM quarters c JOIN quarters p ON c.company = p.company AND c.window_start = p.window_end
"""

QUARTER_OVER_QUARTER = f"WITH quarters AS ({ROLLING_SALES}) {_QUARTER_CHANGES_SQL}"

SYMMETRIC_CHANGE = f"WITH quarters AS ({DEDUPE_ROWS}) {_QUARTER_CHANGES_SQL}"

LATEST_QUARTER_CHANGES = f"""
SELECT * FROM ({SYMMETRIC_CHANGE}) WHERE window_end > DATE '2022-09-14' - 91 AND window_end <= DATE '2022-09-14'
"""

PRIOR_QUARTER = f"SELECT * EXCLUDE (change_ratio) FROM ({SYMMETRIC_CHANGE})"

PARSED_WINDOW_LINES = r"""
WITH files AS (
    SELECT file_key, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM window_files WHERE starts_with(file_key, 'windows/') AND ends_with(file_key, '.csv')
), lines AS (
    SELECT file_key, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
), fields AS (
    SELECT *, [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
    FROM lines WHERE line_text <> ''
), headed AS (
    SELECT *, first_value(fields) OVER in_file AS header FROM fields
    WINDOW in_file AS (PARTITION BY file_key ORDER BY line_no) QUALIFY row_number() OVER in_file > 1
), named AS (
    SELECT *, fields[list_position(header, 'company')] AS company,
           fields[list_position(header, 'rolling_quarter')] AS amount,
           [fields[list_position(header, 'START')], fields[list_position(header, 'END')]] AS days
    FROM headed
)
SELECT *, CASE
    WHEN NOT list_has_all(header, ['company', 'rolling_quarter', 'START', 'END']) THEN 'header'
    WHEN len(fields) <> len(header) THEN 'field_count'
    WHEN company = '' THEN 'company'
    WHEN len([day FOR day IN days
              IF regexp_full_match(day, '\d{4}-\d\d-\d\d( 00:00:00)?')
                 AND year(try_cast(day AS DATE)) > 0]) < 2 THEN 'date'
    WHEN NOT regexp_full_match(amount, '(-?\d{1,16}(\.\d+)?)?') THEN 'amount'
END AS reason
FROM named
"""

WINDOW_FILE_REJECTS = f"""
SELECT file_key, line_no, reason, line_text FROM ({PARSED_WINDOW_LINES}) WHERE reason IS NOT NULL
"""

READ_WINDOWS = f"""
SELECT company, days[1]::DATE AS window_start, days[2]::DATE AS window_end, nullif(amount, '')::DECIMAL(38, 2) AS amount
FROM ({PARSED_WINDOW_LINES}) WHERE reason IS NULL
"""

UNION_WINDOWS = f"SELECT * FROM window_store UNION ALL BY NAME {READ_WINDOWS}"

WINDOW_STORE_AUDIT = """
WITH windows AS (SELECT company, window_end, count(DISTINCT amount) AS amounts FROM window_store GROUP BY ALL)
SELECT company, count(*) AS stored_rows, count(DISTINCT window_end) AS window_count,
       min(window_end) AS first_end, max(window_end) AS last_end,
       count(*) - count(DISTINCT (window_start, window_end, amount)) AS repeated_rows,
       count(DISTINCT window_end) FILTER (amounts > 1) AS conflicting_windows,
       count(DISTINCT window_end) FILTER (amounts = 0) AS empty_windows,
       (last_end - first_end) // 7 + 1 - window_count AS missing_windows
FROM window_store JOIN windows USING (company, window_end)
GROUP BY company
"""

LAPSED_COMPANY_SPELLS = f"""
WITH weeks AS (
    SELECT company, window_end, max(amount) AS amount FROM ({PROJECT_SERIES}) GROUP BY ALL
), firsts AS (
    SELECT w.company, w.window_end
    FROM weeks w JOIN weeks p ON p.company = w.company AND p.window_end = w.window_end - 7
    WHERE w.amount = 0 AND p.amount > 0
), lasts AS (
    SELECT w.company, w.window_end, coalesce(n.amount > 0, false) AS came_back
    FROM weeks w LEFT JOIN weeks n ON n.company = w.company AND n.window_end = w.window_end + 7
    WHERE w.amount = 0 AND n.amount IS DISTINCT FROM 0
)
SELECT f.company, f.window_end AS first_end, l.window_end AS last_end,
       (l.window_end - f.window_end) // 7 + 1 AS week_count, l.came_back
FROM firsts f ASOF JOIN lasts l ON f.company = l.company AND f.window_end <= l.window_end
"""

COMPACT_WINDOW_STORE = f"""
WITH candidates AS (
    SELECT *, 'store' AS origin FROM window_store WHERE amount IS NOT NULL
    UNION ALL BY NAME
    SELECT company, try_cast(days[1] AS DATE) AS window_start, try_cast(days[2] AS DATE) AS window_end,
           try_cast(amount AS DECIMAL(38, 2)) AS amount, 'file' AS origin, file_key, line_no
    FROM ({PARSED_WINDOW_LINES}) WHERE reason IS NULL AND amount <> ''
)
SELECT company, window_start, window_end, amount::DOUBLE AS amount, origin,
       count(*) OVER same AS merged_rows, count(DISTINCT amount) OVER same - 1 AS overruled_amounts
FROM candidates WINDOW same AS (PARTITION BY company, window_start, window_end)
QUALIFY row_number() OVER (same ORDER BY origin DESC, written_at DESC, file_key DESC, line_no DESC, amount DESC) = 1
"""
