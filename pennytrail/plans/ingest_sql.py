"""DuckDB reference queries for the jobs in `plans.ingest`."""

from pennytrail.plans import inputs_sql as sql

_ALL_RECORDS = r"""(
WITH files AS (
    SELECT file_id, account_id, list_filter(
        list_transform(
            regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"?|[^"\n])+'),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line <> '') AS lines
    FROM ledger_files),
records AS MATERIALIZED (
    SELECT file_id, account_id, record_no, line,
        (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS unclosed,
        list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT file_id, account_id, unnest(range(len(lines))) AS record_no, unnest(lines) AS line
          FROM files))
SELECT r.*, h.fields AS header,
    CASE WHEN r.unclosed THEN 'unclosed_quote'
         WHEN len(r.fields) > len(h.fields) THEN 'too_many_fields' END AS problem
FROM records r JOIN records h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0)"""

_RECORDS = f"(FROM {_ALL_RECORDS} WHERE problem IS NULL)"

MALFORMED_RECORDS = f"""
SELECT file_id, record_no, account_id, problem, line AS record
FROM {_ALL_RECORDS} WHERE problem IS NOT NULL"""


def _place(*names: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"list_position(header, '{name}')" for name in names)
        + ")"
    )


def _field(*names: str) -> str:
    field_expr = f"fields[{_place(*names)}]"
    null_markers = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'"
    return f"CASE WHEN {field_expr} NOT IN ({null_markers}) THEN {field_expr} END"


SCAN_CSV = f"""
SELECT file_id, record_no, account_id, {_field("id")} AS expense_id,
    {_field("nombre")} AS expense_name, {_field("monto")} AS amount, {_field("fecha")} AS txn_date,
    {_field("hora")} AS txn_time, {_field("frecuencia")} AS frequency,
    {_field("horaDecimal")} AS hour_decimal
FROM {_RECORDS}"""

IMPORT_LEDGER_FILES = f"""
SELECT file_id, record_no, account_id, {sql.LEDGER_COLUMNS}
FROM {sql.recount(sql.conform(f"({SCAN_CSV})"), "file_id")}"""

_SCANNED = f"(SELECT * RENAME (hour_decimal AS given_hour) FROM ({SCAN_CSV}))"

PREPARE_CSV_JOB = f"""
SELECT file_id, record_no, expense_name, amount, txn_date, txn_time,
    coalesce({sql.number("given_hour")}, hour_decimal) AS hour_decimal, frequency
FROM {sql.prepare(_SCANNED, "file_id")}"""

_AMOUNT = ("monto", "Monto")
_HOUR = ("horaDecimal", "hora_decimal", "hora", "Hora")
_FREQUENCY = ("frecuencia", "Frecuencia")

RESOLVE_FEATURES = f"""
SELECT file_id, record_no,
    CASE WHEN has_all THEN {sql.number("raw_amount")} END AS amount,
    CASE WHEN has_all THEN {sql.decimal_hour("raw_hour")} END AS hour_decimal,
    CASE WHEN has_all THEN {sql.number("raw_frequency")} END AS frequency,
    CASE WHEN NOT has_all THEN 'missing_column'
         WHEN amount + hour_decimal + frequency IS NULL THEN 'incomplete'
         ELSE 'complete' END AS status
FROM (SELECT file_id, record_no, {_field(*_AMOUNT)} AS raw_amount, {_field(*_HOUR)} AS raw_hour,
        {_field(*_FREQUENCY)} AS raw_frequency,
        {_place(*_AMOUNT)} + {_place(*_HOUR)} + {_place(*_FREQUENCY)} IS NOT NULL AS has_all
      FROM {_RECORDS})"""
