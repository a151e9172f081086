"""Every stage of the job on a houseboat with two households and a mill with one."""

import pytest

from hierloom.plans.denormalize import CensusJob
from tests.census_rows import BOAT, MILL, tables


@pytest.fixture
def job(spark):
    return CensusJob(tables(spark), hot_share=None)


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict(recursive=True) for r in df.collect()}


def test_dwellings_are_decoded_and_placed(job):
    found = keyed(job.enriched_dwellings(), "id_vivienda")
    boat, mill = found[BOAT,], found[MILL,]
    assert (boat["p2_tipo_vivienda"], boat["p6_fuente_agua"], boat["p10_basura"]) == ("Casa flotante", "Cisterna", "Barcaza semanal")
    assert (boat["region"], boat["cant_per"]) == (7, 3)
    # 15 is a region and also a province elsewhere; each level is looked up on its own.
    assert mill["ubicacion"] == {"region": "Sierra Honda", "provincia": "Alto Cedro", "comuna": "Tres Molinos"}


def test_persons_are_decoded_with_age_as_text(job):
    found = keyed(job.enriched_persons(), "id_vivienda", "id_hogar", "id_persona")
    assert found[BOAT, 1, 2]["parentesco"] == "Nieta o nieto" and found[BOAT, 1, 2]["edad"] == "3"
    assert found[MILL, 1, 1]["edad"] == "Dato reservado"


def test_both_households_carry_their_dwelling(job):
    found = keyed(job.nest_dwelling(), "id_vivienda", "id_hogar")
    assert [found[BOAT, k]["vivienda"]["p10_basura"] for k in (1, 2)] == ["Barcaza semanal"] * 2
    assert found[MILL, 1]["p14_comb_calefaccion"] == "Turba" and found[MILL, 1]["vivienda"]["id_vivienda"] == MILL


def test_output_is_clean_and_nested(job):
    found = keyed(job.output(), "id_vivienda", "id_hogar", "id_persona")
    assert {k: r["edad"] for k, r in found.items()} == {(BOAT, 1, 1): 71, (BOAT, 1, 2): 3, (BOAT, 2, 1): 40, (MILL, 1, 1): -1}
    lodger, miller = found[BOAT, 2, 1], found[MILL, 1, 1]
    assert lodger["hogar"]["p12_tenencia_viv"] == "Prestada por la cooperativa"
    assert lodger["hogar"]["vivienda"]["cant_hog"] == 2 and miller["hogar"]["vivienda"]["cant_hog"] == -1
    for level in (lodger, lodger["hogar"], lodger["hogar"]["vivienda"]):
        assert "region" not in level
    assert "id_vivienda" not in lodger["hogar"] and "id_vivienda" not in lodger["hogar"]["vivienda"]
    assert list(lodger) == [f["name"] for f in job.schema_fields]


def test_nobody_is_rejected(job):
    assert job.dwelling_rejects().count() == job.household_rejects().count() == 0
