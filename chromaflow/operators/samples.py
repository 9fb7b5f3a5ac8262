"""Sample roles and countries.

Roles come from the sample name, case-sensitively: a name starting with
``Blank_`` is a procedural blank, else a name containing ``FB`` is a field
blank, else the injection is a real sample (pooled QC injections included).
A real sample belongs to the country whose code its name starts with; when
several codes match, the one considered first (lowest ``list_order``) wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chromaflow.sources.sheet import Sample, SampleSet

PROCEDURAL_PREFIX = "Blank_"
FIELD_BLANK_MARK = "FB"


def role_of(sample_id: Column) -> Column:
    return (F.when(sample_id.startswith(PROCEDURAL_PREFIX), F.lit("procedural_blank"))
            .when(sample_id.contains(FIELD_BLANK_MARK), F.lit("field_blank"))
            .otherwise(F.lit("real")))


def _country_codes(countries: DataFrame) -> list[str]:
    """Country codes in list order.

    The country list is a small dimension (one row per sampling country), so
    it is collected as is and ordered on the driver, without a sort job.
    """
    rows = countries.select("country_code", "list_order").collect()
    if any(r.country_code is None or r.list_order is None for r in rows):
        raise ValueError("countries needs country_code and list_order in every row")
    return [r.country_code for r in sorted(rows, key=lambda r: (r.list_order, r.country_code))]


def country_of(sample_id: Column, codes: list[str]) -> Column:
    """First code (in list order) that the name starts with, else NULL."""
    expr = F.lit(None).cast("string")
    for code in reversed(codes):
        expr = F.when(sample_id.startswith(code), F.lit(code)).otherwise(expr)
    return expr


def sample_roles(injections: DataFrame, countries: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """One row per injection: sample_id, sheet_pos, role, country."""
    codes = _country_codes(countries) if codes is None else codes
    sid = F.col("sample_id")
    role = role_of(sid)
    return injections.select(
        sid.alias("sample_id"),
        F.col("sheet_pos").cast("int").alias("sheet_pos"),
        role.alias("role"),
        F.when(role == "real", country_of(sid, codes)).alias("country"),
    )


def samples_per_country(roles: DataFrame, countries: DataFrame) -> DataFrame:
    """Real samples per country (zero counts included) plus an ``ALL`` row."""
    real = roles.filter(F.col("role") == "real")
    codes = countries.select(F.col("country_code").alias("country"))
    # Both sides are sample dimensions (bounded by the sheet's width).
    matched = (F.broadcast(codes).join(real, real.sample_id.startswith(codes.country), "left")
               .groupBy(codes.country).agg(F.count(real.sample_id).cast("int").alias("n_real")))
    per_country = matched.select("country", "n_real")
    total = real.agg(F.count("*").cast("int").alias("n_real")).select(F.lit("ALL").alias("country"), "n_real")
    return per_country.unionByName(total)


def assign_roles(samples: SampleSet, roles: dict[str, str]) -> SampleSet:
    """``samples`` with the roles that a laboratory's own list gives them, whatever their names say.

    ``roles`` names the role of every sample column: ``real``, ``procedural_blank``, ``field_blank``, or any other word
    for a sample that is to count nowhere.  A column without a role is an error.
    """
    missing = [s for s in samples.ids if not roles.get(s)]
    if missing:
        raise ValueError(f"the list of sample roles leaves out sample columns: {missing}")
    country = {s: next((c for c in samples.country_codes if s.startswith(c)), None) for s in samples.ids}
    return SampleSet([Sample(s.sample_id, s.sheet_pos, roles[s.sample_id], country[s.sample_id] if roles[s.sample_id] == "real" else None)
                      for s in samples.samples], samples.country_codes)


def collect_samples(injections: DataFrame, countries: DataFrame) -> SampleSet:
    """Bring the sample dimension to the driver to name the sheet's columns.

    The sample list is needed to build the plan (it names the area columns),
    and it has one row per sample column, so its size is bounded by the
    sheet's width.  Two small collects; ordering by sheet position happens
    on the driver.
    """
    codes = _country_codes(countries)
    rows = sample_roles(injections, countries, codes).collect()
    if any(r.sample_id is None or r.sheet_pos is None for r in rows):
        raise ValueError("injections needs sample_id and sheet_pos in every row")
    samples = [Sample(r.sample_id, r.sheet_pos, r.role, r.country)
               for r in sorted(rows, key=lambda r: (r.sheet_pos, r.sample_id))]
    return SampleSet(samples, codes)
