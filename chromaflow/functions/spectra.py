r"""Spectrum text as Spark SQL expressions.

Two encodings occur: pairs ``(55|1000.00)(97|325.11)`` and colon tokens
``55:1000.00 97:325.11``.  A text containing both ``(`` and ``|`` is read as
pairs, any other text as blank-separated tokens (tokens without ``:`` are
ignored).  Parsing yields ``ARRAY<STRUCT<pos INT, mz DOUBLE, intensity
DOUBLE>>`` in text order; a pair whose parts are not plain numbers is left
out and counted.  Everything is a per-row higher-order function, so spectra
of any length are parsed inside the scan without a shuffle.
"""

from __future__ import annotations

from chromaflow.functions.arrays import let

# A plain decimal number, optionally signed, optionally in exponent notation.
NUMBER = r"^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$"
# An integer literal, as accepted for m/z keys of similarity vectors.
INTEGER = r"^[+-]?\\d+$"
# One '(mz|intensity)' pair of the pair encoding.
PAIR = r"\\(([^|()]*)\\|([^|()]*)\\)"
# A pair with an integer m/z and a digits-and-dots intensity, the form that converts to colon text.
CONVERTIBLE_PAIR = r"\\((\\d+)\\|([\\d.]+)\\)"


def stripped(text: str) -> str:
    return rf"regexp_replace({text}, '^\\s+|\\s+$', '')"


def is_pair_form(text: str) -> str:
    return f"(instr({text}, '(') > 0 AND instr({text}, '|') > 0)"


def split_tokens(text: str) -> str:
    """ARRAY<STRUCT<m STRING, i STRING>> of the blank-separated tokens that hold a colon."""
    return (rf"transform(transform(filter(split({text}, '\\s+'), x -> instr(x, ':') > 0), x -> split(x, ':')), "
            "x -> named_struct('m', x[0], 'i', x[1]))")


def raw_pairs(text: str) -> str:
    """ARRAY<STRUCT<m STRING, i STRING>> of the candidate pairs, in text order."""
    t = stripped(text)
    pairs = (f"zip_with(regexp_extract_all({t}, '{PAIR}', 1), regexp_extract_all({t}, '{PAIR}', 2), "
             "(m, i) -> named_struct('m', m, 'i', i))")
    tokens = split_tokens(t)
    return f"CASE WHEN {text} IS NULL THEN NULL WHEN {is_pair_form(text)} THEN {pairs} ELSE {tokens} END"


def checked_pairs(text: str) -> str:
    """ARRAY<STRUCT<pos, ok, mz, intensity>>: candidates with their 1-based position."""
    return (f"transform(coalesce({raw_pairs(text)}, array()), (c, k) -> named_struct("
            f"'pos', k + 1, 'ok', coalesce(trim(c.m) RLIKE '{NUMBER}' AND trim(c.i) RLIKE '{NUMBER}', false), "
            f"'mz', try_cast(trim(c.m) AS DOUBLE), 'intensity', try_cast(trim(c.i) AS DOUBLE)))")


def peaks(text: str) -> str:
    """Parsed peaks ARRAY<STRUCT<pos INT, mz DOUBLE, intensity DOUBLE>> (empty for NULL text)."""
    return let(checked_pairs(text), "cp",
               "transform(filter(cp, p -> p.ok), p -> named_struct('pos', p.pos, 'mz', p.mz, 'intensity', p.intensity))")


def bad_pairs(text: str) -> str:
    return f"size(filter({checked_pairs(text)}, p -> NOT p.ok))"


def base_peak(peaks_arr: str) -> str:
    """STRUCT<mz, intensity> of the most intense peak, the first in text order on ties."""
    init = "named_struct('mz', CAST(NULL AS DOUBLE), 'intensity', CAST(NULL AS DOUBLE))"
    step = ("(a, p) -> CASE WHEN a.intensity IS NULL OR p.intensity > a.intensity "
            "THEN named_struct('mz', p.mz, 'intensity', p.intensity) ELSE a END")
    return f"aggregate({peaks_arr}, {init}, {step})"


def nominal(x: str) -> str:
    """Nominal (integer) mass: rounded half to even."""
    return f"rint({x})"


def intensity_at(peaks_arr: str, mass: str) -> str:
    """Largest intensity among peaks whose nominal m/z equals the nominal mass."""
    return (f"array_max(transform(filter({peaks_arr}, p -> {nominal('p.mz')} = {nominal(mass)}), "
            f"p -> p.intensity))")


def has_mass(peaks_arr: str, mass: str) -> str:
    return f"coalesce(exists({peaks_arr}, p -> {nominal('p.mz')} = {nominal(mass)}), false)"


def pairs_to_colon(text: str) -> str:
    """'(77|871.48)(88|3)' -> '77:871.48 88:3'; pairs with a non-integer m/z are left out."""
    m = f"regexp_extract_all({text}, '{CONVERTIBLE_PAIR}', 1)"
    i = f"regexp_extract_all({text}, '{CONVERTIBLE_PAIR}', 2)"
    return f"coalesce(array_join(zip_with({m}, {i}, (a, b) -> concat(a, ':', b)), ' '), '')"


def convertible_pairs(text: str) -> str:
    return f"coalesce(size(regexp_extract_all({text}, '{CONVERTIBLE_PAIR}', 1)), 0)"


def vector_tokens(text: str) -> str:
    """Colon tokens as ARRAY<STRUCT<m STRING, i STRING>> (empty for NULL text)."""
    return f"coalesce({split_tokens(stripped(text))}, array())"


def vector_valid(tokens: str) -> str:
    """True when every m/z is an integer literal and every intensity a number."""
    return (f"forall({tokens}, t -> coalesce(t.m RLIKE '{INTEGER}' AND t.i RLIKE '{NUMBER}', false))")


def vector(tokens: str) -> str:
    """ARRAY<STRUCT<mz INT, intensity DOUBLE>> sorted by m/z; a repeated m/z keeps its last value."""
    entries = ("transform(t, (x, k) -> named_struct('mz', try_cast(x.m AS INT), 'neg_pos', -k, "
               "'intensity', try_cast(x.i AS DOUBLE)))")
    dedup = ("transform(filter(s, (e, k) -> k = 0 OR e.mz <> s[k - 1].mz), "
             "e -> named_struct('mz', e.mz, 'intensity', e.intensity))")
    return let(tokens, "t", let(f"sort_array({entries})", "s", dedup))


# Spectra are summed up by the norms of so many m/z classes (m/z modulo this number).  More classes tell more pairs
# apart, but from about 32 on the product of two profiles is too long an expression for the JVM to compile.
PROFILE_CLASSES = 24


def profile(vec: str) -> str:
    """Euclidean norm of the vector's intensities in each m/z class, as ARRAY<DOUBLE>; NULL for a NULL vector.

    The inner product of two profiles is never below that of the two vectors.
    """
    squares = (f"aggregate(filter({vec}, e -> pmod(e.mz, {PROFILE_CLASSES}) = k), CAST(0 AS DOUBLE), (a, e) -> a + e.intensity * e.intensity)")
    return f"CASE WHEN {vec} IS NOT NULL THEN transform(sequence(0, {PROFILE_CLASSES - 1}), k -> sqrt({squares})) END"
