"""Small census tables built in tests. All rows are made up for the tests."""

from __future__ import annotations

from hierloom import census
from hierloom.sources.tables import CensusTables


def _long_schema(columns):
    return ", ".join(f"{c} bigint" for c in columns)


def entity(spark, columns, rows):
    """Rows given as dicts; missing columns are NULL."""
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, _long_schema(columns))


# An invented land: labels, places and people below stand for nothing real.
CODEBOOK = [
    ("tipo_operativo", "1", "Persona en tránsito"),
    ("tipo_operativo", "2", "Hogar fijo"),
    ("tipo_operativo", "3", "Albergue"),
    ("p2_tipo_vivienda", "4", "Molino habitado"),
    ("p2_tipo_vivienda", "5", "Casa flotante"),
    ("p2_tipo_vivienda", "NA", "Sin tipo"),
    ("p3a_estado_ocupacion", "1", "En uso"),
    ("p6_fuente_agua", "2", "Pozo del pueblo"),
    ("p6_fuente_agua", "3", "Cisterna"),
    ("p10_basura", "6", "Barcaza semanal"),
    ("p12_tenencia_viv", "2", "Prestada por la cooperativa"),
    ("p12_tenencia_viv", "5", "Comprada en común"),
    ("p14_comb_calefaccion", "7", "Turba"),
    ("tipologia_hogar", "3", "Abuelos y nietos"),
    ("parentesco", "1", "Cabeza del hogar"),
    ("parentesco", "8", "Nieta o nieto"),
    ("sexo", "1", "Masculino"),
    ("sexo", "2", "Femenino"),
    ("edad", "-66", "Dato reservado"),
    ("p27_nacionalidad", "2", "De las islas"),
    ("p31_religion", "4", "Ninguna"),
    ("p37_alfabet", "1", "Lee y escribe"),
    ("p37_alfabet", "NA", ""),
]

TERRITORIES = [
    ("7", "Región", "Islas Lirio"),
    ("72", "Provincia", "Bahía Menor"),
    ("7205", "Comuna", "Puerto Añil"),
    ("15", "Región", "Sierra Honda"),
    ("15", "Provincia", "Llano Corto"),
    ("153", "Provincia", "Alto Cedro"),
    ("15301", "Comuna", "Tres Molinos"),
]

# A houseboat with a grandmother, her grandson and a lodger who keeps house alone; a mill with one resident.
BOAT, MILL = 820, 47
DWELLINGS = [
    dict(id_vivienda=BOAT, region=7, provincia=72, comuna=7205, tipo_operativo=2, p2_tipo_vivienda=5,
         p3a_estado_ocupacion=1, p6_fuente_agua=3, p10_basura=6, cant_per=3, cant_hog=2),
    dict(id_vivienda=MILL, region=15, provincia=153, comuna=15301, tipo_operativo=2, p2_tipo_vivienda=4,
         p3a_estado_ocupacion=1, p6_fuente_agua=2, cant_per=1, cant_hog=0),
]
HOUSEHOLDS = [
    dict(id_vivienda=BOAT, id_hogar=1, region=7, provincia=72, comuna=7205, tipo_operativo=2,
         p12_tenencia_viv=5, tipologia_hogar=3),
    dict(id_vivienda=BOAT, id_hogar=2, region=7, provincia=72, comuna=7205, tipo_operativo=2, p12_tenencia_viv=2),
    dict(id_vivienda=MILL, id_hogar=1, region=15, provincia=153, comuna=15301, tipo_operativo=2,
         p14_comb_calefaccion=7),
]
PERSONS = [
    dict(id_vivienda=BOAT, id_hogar=1, id_persona=1, region=7, provincia=72, comuna=7205, tipo_operativo=2,
         parentesco=1, sexo=2, edad=71, p27_nacionalidad=2, p37_alfabet=1),
    dict(id_vivienda=BOAT, id_hogar=1, id_persona=2, region=7, provincia=72, comuna=7205, tipo_operativo=2,
         parentesco=8, sexo=1, edad=3, p27_nacionalidad=2),
    dict(id_vivienda=BOAT, id_hogar=2, id_persona=1, region=7, provincia=72, comuna=7205, tipo_operativo=2,
         parentesco=1, sexo=1, edad=40, p31_religion=4),
    dict(id_vivienda=MILL, id_hogar=1, id_persona=1, region=15, provincia=153, comuna=15301, tipo_operativo=2,
         parentesco=1, sexo=2, edad=-66),
]


def tables(spark, dwellings=None, households=None, persons=None, codebook=None, territories=None):
    return CensusTables(
        dwellings=entity(spark, census.DWELLING_COLUMNS, DWELLINGS if dwellings is None else dwellings),
        households=entity(spark, census.HOUSEHOLD_COLUMNS, HOUSEHOLDS if households is None else households),
        persons=entity(spark, census.PERSON_COLUMNS, PERSONS if persons is None else persons),
        codebook=spark.createDataFrame(CODEBOOK if codebook is None else codebook,
                                       "campo string, codigo string, descripcion string"),
        territories=spark.createDataFrame(TERRITORIES if territories is None else territories,
                                          "codigo string, division string, territorio string"),
    )
