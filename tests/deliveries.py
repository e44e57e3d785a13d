"""Builders for small raw tables. The rows are adapted from FIXTURES.md and contain no real patient data."""

from datetime import datetime

from wardlake.sources.tables import create_literal_table
from wardlake.streaming.feeds import DISCHARGE_FEED_SCHEMA, FACILITY_FEED_SCHEMA

GENERAL, CLINIC = "AAGEN000154", "BBCLI000512"

_DEFAULT_DISCHARGE = {
    "batch_id": 1,
    "received_at": datetime(2024, 1, 5, 12),
    "clues": GENERAL,
    "fecha_ingreso": "2023-12-25",
    "fecha_egreso": "2023-12-30",
    "diagnostico": "A09X",
    "edad": "45",
    **dict.fromkeys(
        ["sexo", "procedencia", "tipo_ingreso", "tipo_egreso", "motivo_egreso"], "1"
    ),
    "dias_estancia": "5",
    "horas_estancia": "120",
    "complicacion": "0",
}
_DEFAULT_FACILITY = {
    "clues_id": GENERAL,
    "nombre_unidad": "Hospital General de Peñón",
    "entidad_id": "9",
    "municipio_id": "15.0",
    "localidad": "Peñón",
    "jurisdiccion": "Jurisdicción I",
    "institucion": "SSA",
    "tipologia": "Hospital General",
    "estado_operacion": "ACTIVO",
    "camas_sensibles": "120",
    "camas_no_sensibles": "40",
    "consultorios": "30",
    "quirofanos": "6",
    "total_medicos": "150",
    "total_enfermeras": "280",
}

# One record per outcome: loaded, loaded with a complication, dropped, and skipped.
SAMPLE_DISCHARGES = (
    {},
    {
        "clues": CLINIC,
        "fecha_egreso": "30/12/2023",
        "diagnostico": "J189",
        "edad": "72",
        "dias_estancia": "7",
        "complicacion": "1",
    },
    {"clues": "  /  /  ", "diagnostico": "U071", "edad": "NE"},
    {"fecha_ingreso": "  /  /    ", "dias_estancia": "3"},
)
SAMPLE_FACILITIES = (
    {},
    {
        "clues_id": CLINIC,
        "entidad_id": "15",
        "municipio_id": "1",
        "institucion": "IMSS-BIENESTAR",
    },
)


def discharges(spark, *overrides):
    """Build one discharge row per dict of overrides, using valid defaults and row ids starting at 1."""
    return _table(spark, _DEFAULT_DISCHARGE, overrides, DISCHARGE_FEED_SCHEMA)


def facilities(spark, *overrides):
    """Build one facility row per dict of overrides, using valid defaults and row ids starting at 1."""
    return _table(spark, _DEFAULT_FACILITY, overrides, FACILITY_FEED_SCHEMA)


def write_csv_delivery(
    folder, discharge_overrides=SAMPLE_DISCHARGES, facility_overrides=SAMPLE_FACILITIES
):
    """Write a delivery in the upstream format: Latin-1 CSV files without row ids."""
    discharge_defaults = {
        name: value
        for name, value in _DEFAULT_DISCHARGE.items()
        if isinstance(value, str)
    }
    for name, defaults, overrides in (
        ("raw_discharges", discharge_defaults, discharge_overrides),
        ("raw_facilities", _DEFAULT_FACILITY, facility_overrides),
    ):
        (folder / name).mkdir(parents=True)
        records = [
            defaults,
            *((defaults | override).values() for override in overrides),
        ]
        content = "".join(",".join(record) + "\r\n" for record in records)
        (folder / name / "part.csv").write_bytes(content.encode("latin-1"))
    return str(folder)


def _table(spark, defaults, overrides, schema):
    rows = [
        list(({"row_id": i} | defaults | override).values())
        for i, override in enumerate(overrides, 1)
    ]
    return create_literal_table(spark, rows, schema).coalesce(1)
