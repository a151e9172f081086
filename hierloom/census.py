"""The census configuration of the library: tables, keys, levels and sentinels.

Column lists are the ones the job reads from each entity table, in table
order. Every function of the library takes these as parameters; this module
only gathers the values for the census job.
"""

from __future__ import annotations

# Columns read from each entity table, in table order.
DWELLING_COLUMNS = [
    "id_vivienda", "region", "provincia", "comuna", "tipo_operativo",
    "p2_tipo_vivienda", "p3a_estado_ocupacion", "p3b_estado_ocupacion",
    "p6_fuente_agua", "p8_serv_hig", "p10_basura", "cant_per", "cant_hog",
    "indice_hacinamiento",
]
HOUSEHOLD_COLUMNS = [
    "id_hogar", "id_vivienda", "region", "provincia", "comuna", "tipo_operativo",
    "p12_tenencia_viv", "p13_comb_cocina", "p14_comb_calefaccion",
    "p15a_serv_tel_movil", "p15b_serv_compu", "p15d_serv_internet_fija",
    "p15e_serv_internet_movil", "tipologia_hogar",
]
PERSON_COLUMNS = [
    "id_vivienda", "id_hogar", "id_persona", "region", "provincia", "comuna",
    "tipo_operativo", "parentesco", "sexo", "edad", "p23_est_civil",
    "p25_lug_nacimiento_rec", "p27_nacionalidad", "p31_religion", "p37_alfabet",
    "depend_econ_deficit_hab",
]
TABLE_COLUMNS = {
    "dwellings": DWELLING_COLUMNS,
    "households": HOUSEHOLD_COLUMNS,
    "persons": PERSON_COLUMNS,
}

DWELLING_KEY = ["id_vivienda"]
HOUSEHOLD_KEY = ["id_vivienda", "id_hogar"]
PERSON_KEY = ["id_vivienda", "id_hogar", "id_persona"]

# Territory codes, largest level first, and the level name each is looked up at.
TERRITORY_COLUMNS = ["region", "provincia", "comuna"]
TERRITORY_LEVELS = {"region": "Región", "provincia": "Provincia", "comuna": "Comuna"}
# Name given to a territory code that is NULL or not in the dictionary.
UNKNOWN_TERRITORY = "S/I"
# Name of the struct holding the resolved territory names.
LOCATION_FIELD = "ubicacion"

# Columns that are never decoded even if a codebook lists them: ids,
# territory codes and the two declared counts of a dwelling.
NEVER_DECODED = ["id_vivienda", "id_hogar", "id_persona", "region", "provincia",
                 "comuna", "cant_per", "cant_hog"]

# Codebook code whose label stands for a missing (NULL) value.
NULL_CODE = "NA"
# Raw age code for a value suppressed for anonymity; its label becomes -1.
SUPPRESSED_CODE = "-66"
SUPPRESSED_AGE = -1
# Default for a missing, empty or zero declared household count.
MISSING_COUNT = -1

# Nesting: a household carries its dwelling, a person carries the household.
DWELLING_FIELD = "vivienda"
HOUSEHOLD_FIELD = "hogar"

# Fields removed from the nested person by the cleaning step.
DROP_FROM_PERSON = ["region", "provincia", "comuna"]
DROP_FROM_HOUSEHOLD = ["region", "provincia", "comuna", "id_hogar", "id_vivienda"]
DROP_FROM_DWELLING = ["region", "provincia", "comuna", "id_vivienda"]

# Layout of the clustered output table.
CLUSTER_COLUMNS = ["sexo", "edad", "p23_est_civil"]

# Files of the raw dictionary lines and their layout.
EXTENDED_CODEBOOK_FILE = "codigos_ampliados.csv"
SPECIFIC_TERRITORIES_FILE = "territorios_especificos.csv"
