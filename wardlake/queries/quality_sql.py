"""DuckDB reference queries for :mod:`wardlake.queries.quality`."""

from wardlake.queries.cleaning_sql import (
    CLEAN_DISCHARGES_WITH_REPORTED,
    CLEAN_FACILITIES,
)
from wardlake.queries.sql_forms import (
    STAY_KEY_SQL,
    build_select_list,
    parse_date_key,
    number,
    percent_half_even,
    strip,
)


def _union_all(*statements: str) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _check_label_columns(table: str, check_name: str) -> str:
    return f"'{table}' AS table_name, '{check_name}' AS check_name"


def _zero_count_check(
    table: str, check_name: str, count_sql: str, metric_column: str = "n_bad"
) -> str:
    return f"""SELECT {_check_label_columns(table, check_name)}, if(n > 0, 'FAIL', 'OK') AS status, n AS {metric_column}
    FROM ({count_sql}) AS counted(n)"""


def _primary_key_check(table: str, key_columns: str) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns.split(", "))
    duplicates_sql = (
        f"SELECT 1 FROM {table} QUALIFY count(*) OVER (PARTITION BY {key_columns}) > 1"
    )
    return _union_all(
        _zero_count_check(
            table, "pk_sin_nulos", f"SELECT count(*) FROM {table} WHERE {has_null}"
        ),
        _zero_count_check(
            table, "pk_unicidad", f"SELECT count(*) FROM ({duplicates_sql})"
        ),
    )


def _null_stats(table: str, column: str) -> str:
    return f"""SELECT count(*) - count({column}) AS n_bad,
        coalesce({percent_half_even("n_bad", "count(*)")}, 0) AS null_pct FROM {table}"""


def _foreign_key_check(
    foreign_key: str, parent_key: str, max_orphans: int = 0, info_null_pct: float = 50
) -> str:
    (table, column), (parent_table, parent_column) = foreign_key.split(
        "."
    ), parent_key.split(".")
    return f"""
    SELECT {_check_label_columns(table, f"fk_{column}->{parent_column}")},
           CASE WHEN count(*) = 0 THEN 'OK' WHEN count(*) <= {max_orphans} THEN 'WARN'
                ELSE 'FAIL' END AS status,
           count(*) AS n_bad, array_to_string(list(v ORDER BY v)[:5], '|') AS sample,
           NULL::DOUBLE AS null_pct
    FROM (SELECT {column} AS v FROM {table} EXCEPT SELECT {parent_column} FROM {parent_table})
    WHERE v IS NOT NULL
    UNION ALL
    SELECT {_check_label_columns(table, f"fk_{column}_nulos")}, if(null_pct >= {info_null_pct}, 'INFO', 'WARN'),
           n_bad, NULL, null_pct
    FROM ({_null_stats(table, column)}) WHERE null_pct > 0"""


def _critical_null_check(table: str, column: str, max_null_pct: float = 5) -> str:
    return f"""
    SELECT {_check_label_columns(table, f"nulos_{column}")},
           CASE WHEN n_bad = 0 THEN 'OK' WHEN null_pct <= {max_null_pct} THEN 'WARN'
                ELSE 'FAIL' END AS status, *
    FROM ({_null_stats(table, column)})"""


def _numeric_range_check(
    table: str, column: str, min_value: float | str, max_value: float | str
) -> str:
    return f"""
    SELECT {_check_label_columns(table, f"rango_{column}")}, if(n_below + n_above > 0, 'WARN', 'OK') AS status, *
    FROM (
        SELECT count(v) AS n_numbers, count(*) FILTER (v < {min_value}) AS n_below,
               count(*) FILTER (v > {max_value}) AS n_above
        FROM (SELECT {number(f"{column}::TEXT")} AS v FROM {table})
    ) WHERE n_numbers > 0"""


def _table_shape_check(table: str, expected_column_count: int) -> str:
    business_columns = (
        "COLUMNS(lambda c: c NOT IN ('row_id', 'batch_id', 'received_at'))"
    )
    empty_row_count_sql = (
        f"SELECT count(*) FROM {table} WHERE {business_columns} IS NULL"
    )
    return _union_all(
        _zero_count_check(table, "filas_vacias", empty_row_count_sql, "n_found"),
        f"""SELECT {_check_label_columns(table, "conteo_columnas")}, if(count(*) > {expected_column_count} + 3, 'WARN', 'OK'),
            count(*) FROM (DESCRIBE {table})""",
    )


PRIMARY_KEY_FINDINGS = _union_all(
    _primary_key_check(
        "raw_discharges", "clues, diagnostico, fecha_ingreso, edad, sexo"
    ),
    _primary_key_check("raw_facilities", "clues_id"),
    _primary_key_check("raw_resources", "clues, anio"),
    _primary_key_check("fact_egresos", "id_egreso"),
    "SELECT 'reported_facilities', 'pk_columnas_existen', 'FAIL', NULL",
)

FOREIGN_KEY_FINDINGS = _union_all(
    _foreign_key_check("fact_egresos.clues_establecimiento_id", "dim_clues.clues_id"),
    _foreign_key_check(
        "fact_egresos.diagnostico_principal_cie10", "dim_cie10.codigo_cie10"
    ),
    _foreign_key_check("raw_discharges.clues", "raw_facilities.clues_id"),
    _foreign_key_check(
        "reported_facilities.entidad_id", "dim_geografia.entidad_id", 100, 0.5
    ),
    "SELECT 'raw_resources', 'fk_clues_id->clues_id', 'FAIL', NULL, NULL, NULL",
)

CRITICAL_NULL_FINDINGS = _union_all(
    _critical_null_check("raw_discharges", "clues"),
    _critical_null_check("raw_discharges", "fecha_egreso"),
    _critical_null_check("raw_discharges", "diagnostico", 0),
    _critical_null_check("raw_discharges", "horas_estancia"),
    _critical_null_check("fact_egresos", "dias_estancia"),
    _critical_null_check("fact_egresos", "horas_estancia", 10),
    _critical_null_check("fact_egresos", "costo_estimado"),
    "SELECT 'raw_discharges', 'nulos_entidad_id', 'WARN', NULL, NULL",
)

NUMERIC_RANGE_FINDINGS = _union_all(
    _numeric_range_check("raw_discharges", "edad", 0, 120),
    _numeric_range_check("raw_discharges", "dias_estancia", 0, "NULL"),
    _numeric_range_check("raw_discharges", "horas_estancia", "NULL", 8760),
    _numeric_range_check("raw_facilities", "latitud", -90, 90),
    _numeric_range_check("raw_facilities", "institucion", 0, "NULL"),
    _numeric_range_check("fact_egresos", "edad_anios", 0, 120),
)

TABLE_SHAPE_FINDINGS = _union_all(
    _table_shape_check("raw_discharges", 13),
    _table_shape_check("raw_facilities", 15),
    _table_shape_check("raw_resources", 4),
    _table_shape_check("fact_egresos", 16),
)

CODE_LENGTH_FINDINGS = _union_all(
    *(
        _zero_count_check(
            table,
            f"longitud_{column}",
            f"SELECT count(*) FROM ({source_sql}) WHERE length({column}) < {min_length}",
        )
        for table, source_sql in (
            (
                "raw_facilities",
                f"SELECT {build_select_list('entidad_id municipio_id', strip)} FROM raw_facilities",
            ),
            ("stg_clues", CLEAN_FACILITIES),
        )
        for column, min_length in (("entidad_id", 2), ("municipio_id", 3))
    )
)

_SECTIONS = (
    PRIMARY_KEY_FINDINGS,
    FOREIGN_KEY_FINDINGS,
    CRITICAL_NULL_FINDINGS,
    NUMERIC_RANGE_FINDINGS,
    TABLE_SHAPE_FINDINGS,
    CODE_LENGTH_FINDINGS,
)
_ALL_FINDINGS = _union_all(
    *(
        f"SELECT {section} AS section, table_name, check_name, status FROM ({findings_sql})"
        for section, findings_sql in enumerate(_SECTIONS)
    )
)

# The validation log, excluding free-text messages and timestamps.
NUMBERED_FINDINGS = f"""
SELECT (row_number() OVER (ORDER BY section, table_name, check_name))::INTEGER AS seq,
       table_name, check_name, status
FROM ({_ALL_FINDINGS})
"""

FINDINGS_BY_STATUS = f"""
SELECT status, status_order, count(check_name) AS n_checks,
       bool_or(status = 'FAIL' AND count(check_name) > 0) OVER () AS has_failures
FROM (VALUES ('FAIL', 1), ('WARN', 2), ('INFO', 3), ('OK', 4)) AS statuses(status, status_order)
LEFT JOIN ({_ALL_FINDINGS}) USING (status) GROUP BY status, status_order
"""

NULL_PROFILE = """
SELECT unnest(['total', 'clues_null', 'dx_null', 'sexo_null', 'edad_null', 'dias_null',
               'horas_null']) AS metric,
       count(*) - unnest([0, count(clues_establecimiento_id), count(diagnostico_principal_cie10),
                          count(sexo_id), count(edad_anios), count(dias_estancia),
                          count(horas_estancia)]) AS conteo
FROM fact_egresos
"""

ORPHAN_COUNTS = f"""
SELECT 'fact→dim_clues' AS relacion, count(*) AS huerfanos
FROM fact_egresos ANTI JOIN dim_clues ON clues_id = clues_establecimiento_id
UNION ALL SELECT 'fact→dim_cie10', count(*)
FROM fact_egresos ANTI JOIN dim_cie10 ON codigo_cie10 = diagnostico_principal_cie10
UNION ALL SELECT 'fact→dim_fecha', count(*)
FROM fact_egresos WHERE {parse_date_key("fecha_ingreso_id")} IS NULL
UNION ALL SELECT 'fact→dim_sexo', count(*) FROM fact_egresos WHERE sexo_id NOT IN (1, 2, 9)
"""

DUPLICATE_GROUPS = f"""
SELECT {STAY_KEY_SQL}, count(*) AS n_duplicados FROM fact_egresos
GROUP BY ALL HAVING count(*) > 1 ORDER BY n_duplicados DESC
"""

COVERAGE_BY_STATE_YEAR = f"""
SELECT coalesce(entidad_id, 'Desconocido') AS entidad_id, year(fecha_egreso)::INTEGER AS anio,
       count(*) AS n_records,
       count(*) FILTER (fecha_ingreso IS NOT NULL AND diagnostico_principal_cie10 <> ''
           AND sexo_id <> 9 AND reported_age IS NOT NULL AND reported_days IS NOT NULL) AS n_complete,
       100 * n_complete / n_records AS pct_complete, pct_complete < 40 AS low_coverage
FROM ({CLEAN_DISCHARGES_WITH_REPORTED}) LEFT JOIN dim_clues ON clues_id = clues_establecimiento_id
GROUP BY 1, 2
"""

_TEXT_COLUMNS = """
clues fecha_ingreso fecha_egreso diagnostico edad sexo procedencia tipo_ingreso tipo_egreso
motivo_egreso dias_estancia horas_estancia complicacion
""".split()
_CELLS = f"""
SELECT row_id, batch_id, unnest({_TEXT_COLUMNS}) AS column_name,
       unnest([{", ".join(_TEXT_COLUMNS)}]) AS value
FROM raw_discharges
"""

TOP_VALUES = f"""
SELECT column_name, value, count(*) AS n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INTEGER AS rank
FROM ({_CELLS}) WHERE value IS NOT NULL GROUP BY column_name, value QUALIFY rank <= 10
"""

COLUMN_PROFILE = f"""
WITH cells AS (SELECT *, {number("value")} AS v FROM ({_CELLS}))
SELECT column_name, count(row_id) - count(cells.value) AS n_null,
       count(*) FILTER (cells.value IN ('NULL', '-1', '8888', '88', '9', '99', 'NE', '')) AS n_sentinel,
       count(DISTINCT cells.value) AS n_distinct, min(best.value) AS top_value,
       coalesce(min(best.n), 0) AS top_count, count(v) AS n_numbers, count(*) FILTER (v = 0) AS n_zeros,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, max(v) AS max_value
FROM (SELECT unnest({_TEXT_COLUMNS}) AS column_name)
LEFT JOIN cells USING (column_name)
LEFT JOIN (FROM ({TOP_VALUES}) WHERE rank = 1) AS best USING (column_name)
GROUP BY column_name
"""

DATE_FORMAT_SAMPLES = f"""
SELECT batch_id, column_name,
       (row_number() OVER (PARTITION BY batch_id, column_name ORDER BY row_id))::INTEGER AS sample_no,
       row_id, value
FROM ({_CELLS}) WHERE column_name LIKE 'fecha%' AND value IS NOT NULL QUALIFY sample_no <= 5
"""
