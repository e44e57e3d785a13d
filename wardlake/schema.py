"""Column definitions for the warehouse star schema and its raw inputs.

Column names follow the source system and are in Spanish: *clues* is a facility key, *cie10* a diagnosis
code, *ingreso* and *egreso* are admission and discharge, *estancia* is the stay, *entidad* and
*municipio* are state and municipality, and *camas* are beds.
"""

from __future__ import annotations

from dataclasses import dataclass

FACILITY_KEY = "clues_establecimiento_id"
DIAGNOSIS_KEY = "diagnostico_principal_cie10"

# Natural key of a hospital stay: discharges that match on these columns describe the same stay.
STAY_KEY = (FACILITY_KEY, DIAGNOSIS_KEY, "fecha_ingreso_id", "edad_anios", "sexo_id")

UNKNOWN = "Desconocido"
PLACEHOLDER_DIAGNOSIS = "Inferred/Desconocido"
NOT_SPECIFIED = 9


@dataclass(frozen=True)
class Category:
    """A categorical discharge attribute backed by a small, static dimension table."""

    name: str
    label_column: str
    labels: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def members(self) -> dict[int, str]:
        """Mapping of 1-based codes to labels, plus the 'not specified' member."""
        return {**dict(enumerate(self.labels, 1)), NOT_SPECIFIED: "NO ESPECIFICADO"}


# The official members of the five category dimensions, ordered by code.
_OUTCOMES = (
    "CURACION",
    "MEJORIA",
    "VOLUNTARIO",
    "PASE A OTRO HOSPITAL",
    "DEFUNCION",
    "OTRO",
)
SEX = Category("sexo", "descripcion_sexo", ("MASCULINO", "FEMENINO"))
CATEGORIES = (
    SEX,
    Category(
        "procedencia",
        "descripcion_procedencia",
        ("URGENCIAS", "CONSULTA EXTERNA", "OTRO HOSPITAL"),
    ),
    Category(
        "tipo_ingreso", "descripcion_tipo_ingreso", ("PROGRAMADO", "URGENCIA", "OTRO")
    ),
    Category("tipo_egreso", "descripcion_tipo_egreso", _OUTCOMES),
    Category("motivo_egreso", "descripcion_motivo", _OUTCOMES),
)

DATE_KEYS = ("fecha_ingreso_id", "fecha_egreso_id")
MEASURES = ("edad_anios", "dias_estancia", "horas_estancia")

FACT_COLUMNS = (
    "id_egreso",
    FACILITY_KEY,
    DIAGNOSIS_KEY,
    *DATE_KEYS,
    *(category.key for category in CATEGORIES),
    *MEASURES,
    "costo_estimado",
    "esta_complicado",
)

RESOURCE_COLUMNS = (
    "camas_sensibles",
    "camas_no_sensibles",
    "consultorios",
    "quirofanos",
    "total_medicos",
    "total_enfermeras",
)

# Maximum length, in characters, of each string column in the facility dimension.
FACILITY_TEXT_LIMITS = {
    "clues_id": 20,
    "nombre_unidad": 250,
    "entidad_id": 2,
    "municipio_id": 3,
    "localidad": 250,
    "jurisdiccion": 150,
    "institucion": 100,
    "tipologia": 150,
    "estado_operacion": 50,
}
FACILITY_COLUMNS = (*FACILITY_TEXT_LIMITS, *RESOURCE_COLUMNS)
FACILITY_REQUIRED = (
    "clues_id",
    "nombre_unidad",
    "entidad_id",
    "municipio_id",
    "institucion",
    "estado_operacion",
)

MUNICIPALITY_KEY = ("entidad_id", "municipio_id")

# The string columns of a raw discharge record.
RAW_DISCHARGE_COLUMNS = (
    "clues",
    "fecha_ingreso",
    "fecha_egreso",
    "diagnostico",
    "edad",
    *(category.name for category in CATEGORIES),
    "dias_estancia",
    "horas_estancia",
    "complicacion",
)
