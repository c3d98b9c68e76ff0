"""Project indicators, impact per inter-municipal area, fingerprints and funding from messages against plain Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from conftest import data_dir
from grantflow import jobs
from grantflow.functions.codec import decode_messages
from grantflow.schema import RECORD_FIELDS
from grantflow.sources.tables import grant_messages, grant_rows


def total(amounts):
    known = [a for a in amounts if a is not None and not math.isnan(a)]
    return math.fsum(known) if known else None


def day(text):
    """The date that a text names, or None."""
    found = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)(T.*)?", (text or "").strip(" "), re.S)
    parts = found.groups()[:3] if found else re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", (text or "").strip(" "))
    if parts and not found:
        parts = parts.groups()[::-1]
    try:
        return date(*map(int, parts)) if parts else None
    except ValueError:
        return None


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_project_indicators(spark, scale):
    projects = defaultdict(list)
    for r in grant_rows(spark, data_dir(scale)).collect():
        if r.code_projet is not None:
            projects[r.code_projet.strip(" ")].append(r)
    found = {r.code_projet: r for r in jobs.project_indicators(spark, data_dir(scale)).collect()}
    assert found.keys() == projects.keys()
    for code, rows in projects.items():
        got = found[code]
        sums = {c: total(r[c] for r in rows) for c in ("total_autorise", "total_contractualise", "total_indus", "total_autorise_avant_indus")}
        first = [min((d for r in rows if (d := day(r[c]))), default=None) for c in
                 ("date_de_depot_dun_dossier_complet", "date_de_decision_initiale_pm", "date_de_notification")]

        def share(a, b):
            return None if sums[a] is None or not sums[b] else sums[a] / sums[b]

        assert got.n_rows == len(rows)
        assert got.n_partners == len({re.sub(r"\s", "", r.siret) for r in rows if r.siret is not None})
        assert got.duration_months == max((r.duree_du_projet_mois for r in rows if r.duree_du_projet_mois is not None), default=None)
        assert close(got.total_autorise, sums["total_autorise"])
        assert close(got.contracted_ratio, share("total_contractualise", "total_autorise"))
        assert close(got.overpaid_ratio, share("total_indus", "total_autorise_avant_indus"))
        waits = [(d - first[0]).days if d and first[0] else None for d in first[1:]]
        assert [got.days_to_decision, got.days_to_first_notification] == waits


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fingerprints_are_equal_exactly_for_equal_records(spark, scale):
    def values(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (r[c] for c in RECORD_FIELDS))

    records = {r.uuid: values(r) for r in grant_rows(spark, data_dir(scale)).collect()}
    size = Counter(records.values())
    rows = jobs.row_fingerprint(spark, data_dir(scale)).collect()
    assert len({(r.fingerprint, records[r.uuid]) for r in rows}) == len({r.fingerprint for r in rows}) == len(size)
    assert all(r.dup_group_size == size[records[r.uuid]] for r in rows) and len(rows) == len(records)


def test_funding_by_region_from_messages(spark):
    regions = defaultdict(list)
    for r in decode_messages(grant_messages(spark, data_dir("sf0.01"))).collect():
        regions[r.code_region].append(r)
    found = {r.code_region: r for r in jobs.funding_by_region_from_messages(spark, data_dir("sf0.01")).collect()}
    assert found.keys() == regions.keys()
    for region, rows in regions.items():
        assert found[region].n_rows == len(rows) and close(found[region].total_autorise, total(r.total_autorise for r in rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_impact_per_inter_municipal_area(spark, scale):
    areas = defaultdict(list)
    for r in grant_rows(spark, data_dir(scale)).collect():
        if r.code_epci is not None:
            areas[r.code_epci.strip(" ")].append(r)
    found = {r[0]: r for r in jobs.territorial_impact_epci(spark, data_dir(scale)).collect()}
    assert found.keys() == areas.keys()

    def usual(values, order=lambda v: v):
        return min(((-n, order(v), v) for v, n in Counter(v for v in values if v is not None).items()), default=(None,))[-1]

    amount = {code: total(r.total_autorise for r in rows) for code, rows in areas.items()}
    region = {code: usual(r.code_region for r in rows) for code, rows in areas.items()}
    for code, rows in areas.items():
        got, n_firms = found[code], len({r.siren for r in rows if r.siren is not None})
        placed = [(r.longitude_commune_etablissement, r.latitude_commune_etablissement) for r in rows]
        placed = [p for p in placed if None not in p]
        assert (got.label, got.code_region) == (usual((r.libelle_commune_etablissement for r in rows), str.encode), region[code])
        assert (got.n_rows, got.n_firms) == (len(rows), n_firms) and close(got.total_autorise, amount[code])
        assert close(got.amount_per_firm, amount[code] / n_firms if n_firms and amount[code] is not None else None)
        for mean, axis in ((got.mean_longitude, 0), (got.mean_latitude, 1)):
            assert close(mean, math.fsum(p[axis] for p in placed) / len(placed) if placed else None)
        ahead = [a for c, a in amount.items() if region[c] == region[code] and a is not None and (amount[code] is None or a > amount[code] + 1e-6)]
        assert got.rank_in_region == 1 + len(ahead)
