"""Reading exported feature sheets and their sample dimensions.

A feature sheet is wide: fixed metadata columns followed by one DOUBLE
peak-area column per injected sample.  Sample columns are named by the
``injections`` table (``sample_id``), whose ``sheet_pos`` gives their order.

The reader always applies a declared schema (never inference), checks the
required columns against the file footer before any job runs, and leaves
values as stored.  ``normalise_missing`` then turns the missing-value tokens
of spreadsheet exports and floating-point NaN into SQL NULL, because Spark
orders NaN above every number (so ``NaN > cutoff`` would count as detected).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Metadata columns of an exported sheet, in sheet order, with their declared types.
SHEET_METADATA = [
    ("feature_id", T.LongType()),
    ("ord", T.LongType()),
    ("exported_at", T.TimestampType()),
    ("name", T.StringType()),
    ("cas", T.StringType()),
    ("quant_mass", T.StringType()),
    ("base_mass", T.DoubleType()),
    ("rt1", T.DoubleType()),
    ("rt2", T.DoubleType()),
    ("ri_calc", T.DoubleType()),
    ("ri_lib", T.DoubleType()),
    ("ri_semi_std_np", T.DoubleType()),
    ("ri_std_np", T.DoubleType()),
    ("ri_ai", T.DoubleType()),
    ("ri_source", T.StringType()),
    ("spectrum", T.StringType()),
    ("spectrum_pairs", T.StringType()),
    ("keep", T.StringType()),
    ("confidence_level", T.IntegerType()),
    ("target_hit", T.StringType()),
    ("norman_hit", T.StringType()),
    ("area_ave", T.DoubleType()),
]
METADATA_COLUMNS = [name for name, _ in SHEET_METADATA]

# Columns every step relies on; a sheet without them is rejected before any work.
REQUIRED_COLUMNS = ["feature_id", "ord", "exported_at", "name", "rt1", "rt2"]
# Either column of spectrum text is enough; the other one is read as NULL.
SPECTRUM_COLUMNS = ["spectrum", "spectrum_pairs"]

# Free-text columns whose missing-value tokens become NULL.
TEXT_COLUMNS = ["name", "cas", "quant_mass", "keep", "target_hit", "norman_hit",
                "ri_source", "spectrum", "spectrum_pairs"]

# Cell texts that spreadsheet readers treat as missing (exact match, case and blanks count).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]

# File extensions the reader accepts, and the Spark source used for each.
FORMATS_BY_EXTENSION = {".parquet": "parquet", ".csv": "csv", ".txt": "tsv", ".tsv": "tsv"}


def quote(name: str) -> str:
    """Quoted identifier for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that is safe for any sample name."""
    return F.col(quote(name))


def sheet_schema(sample_ids: list[str]) -> T.StructType:
    """Declared schema of a sheet with the given sample columns."""
    fields = [T.StructField(n, t, True) for n, t in SHEET_METADATA]
    fields += [T.StructField(s, T.DoubleType(), True) for s in sample_ids]
    return T.StructType(fields)


def format_of(path: str, fmt: str | None = None) -> str:
    """Source format from an explicit choice or the (case-sensitive) file extension."""
    if fmt:
        return fmt
    for ext, name in FORMATS_BY_EXTENSION.items():
        if path.rstrip("/").endswith(ext):
            return name
    raise ValueError(f"unsupported feature sheet format: {path!r} "
                     f"(expected one of {sorted(FORMATS_BY_EXTENSION)})")


def require_columns(present: list[str], required: list[str], what: str = "feature sheet") -> None:
    missing = [c for c in required if c not in set(present)]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def readable_columns(present: list[str]) -> list[str]:
    """Metadata columns that a sheet with the columns ``present`` can give."""
    spectra = SPECTRUM_COLUMNS if set(SPECTRUM_COLUMNS) & set(present) else []
    return [c for c in METADATA_COLUMNS if c in present or c in spectra]


def plain_number(text: Column) -> Column:
    """True when the text is a plain decimal number, blanks around it allowed."""
    return F.coalesce(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.lit(False))


def to_double(text: Column) -> Column:
    """Numeric coercion of free text: anything but a plain number becomes NULL."""
    return F.when(plain_number(text), F.trim(text).try_cast("double"))


def read_sheet(spark: SparkSession, path: str, sample_ids: list[str], fmt: str | None = None) -> DataFrame:
    """Read a sheet with the declared schema; values are left as stored.

    The result has the metadata columns that the sheet has.  A job that needs another one fails when its plan is
    built, before any work, and the error names the column.

    Parquet is read with the schema directly (only referenced columns are
    scanned).  Delimited text (``.csv`` comma, ``.txt``/``.tsv`` tab) is read
    as text and coerced column by column, so that malformed numbers become
    NULL instead of failing or being misread.
    """
    kind = format_of(path, fmt)
    schema = sheet_schema(sample_ids)
    if kind == "parquet":
        present = spark.read.parquet(path).columns  # footer only, no data job
        require_columns(present, REQUIRED_COLUMNS + list(sample_ids))
        return spark.read.schema(schema).parquet(path).select(*map(col, readable_columns(present) + list(sample_ids)))
    sep = "," if kind == "csv" else "\t"
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    require_columns(raw.columns, REQUIRED_COLUMNS + list(sample_ids))
    out, readable = [], set(readable_columns(raw.columns)) | set(sample_ids)
    for f in (f for f in schema.fields if f.name in readable):
        if f.name not in raw.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(col(f.name).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            out.append(F.try_to_timestamp(col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            out.append(to_double(col(f.name)).alias(f.name))
        else:
            out.append(to_double(col(f.name)).try_cast(f.dataType).alias(f.name))
    return raw.select(*out)


def normalise_missing(df: DataFrame) -> DataFrame:
    """Missing-value tokens in text columns and NaN in double columns become NULL."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    out = []
    for f in df.schema.fields:
        c = quote(f.name)
        if f.name in TEXT_COLUMNS and isinstance(f.dataType, T.StringType):
            out.append(f"CASE WHEN {c} NOT IN ({tokens}) THEN {c} END AS {c}")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(f"nanvl({c}, CAST(NULL AS {f.dataType.simpleString()})) AS {c}")
        else:
            out.append(c)
    return df.selectExpr(*out)


# Declared schemas of the two dimension tables.  Integers are read as BIGINT so that
# files storing them as 32- or 64-bit integers both read; a declared schema also
# skips footer inference on every job.
INJECTIONS_SCHEMA = ("sample_id STRING, sheet_pos BIGINT, run_no BIGINT, injected_at TIMESTAMP, "
                     "dilution DOUBLE, notes STRING")
COUNTRIES_SCHEMA = "country_code STRING, list_order BIGINT, country_name STRING"


def read_injections(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INJECTIONS_SCHEMA).parquet(path)


def read_countries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COUNTRIES_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Sample:
    sample_id: str
    sheet_pos: int
    role: str
    country: str | None


@dataclass
class SampleSet:
    """The sample dimension of a sheet, known when the plan is built.

    It has one entry per sample column, so its size is bounded by the width
    of the sheet, not by the number of features.
    """

    samples: list[Sample]
    country_codes: list[str] = field(default_factory=list)

    @property
    def ids(self) -> list[str]:
        return [s.sample_id for s in self.samples]

    def by_role(self, *roles: str) -> list[str]:
        return [s.sample_id for s in self.samples if s.role in roles]

    def by_country(self, code: str) -> list[str]:
        """Real samples whose name starts with the country code."""
        return [s.sample_id for s in self.samples if s.role == "real" and s.sample_id.startswith(code)]

    @property
    def real(self) -> list[str]:
        return self.by_role("real")

    @property
    def blanks(self) -> list[str]:
        return self.by_role("procedural_blank", "field_blank")

    @property
    def procedural(self) -> list[str]:
        return self.by_role("procedural_blank")

    @property
    def field_blanks(self) -> list[str]:
        return self.by_role("field_blank")


@dataclass
class SheetTables:
    """A sheet and its dimensions, read from one folder of Parquet tables."""

    spark: SparkSession
    raw: DataFrame
    injections: DataFrame
    countries: DataFrame
    samples: SampleSet

    @property
    def sheet(self) -> DataFrame:
        """All input rows with missing values normalised."""
        return normalise_missing(self.raw)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def area_columns(columns: list[str], anchor: str) -> list[str]:
    """The sample (peak-area) columns of a sheet: every column right of ``anchor``."""
    if anchor not in columns:
        raise ValueError(f"anchor column {anchor!r} is not in the sheet")
    found = columns[columns.index(anchor) + 1:]
    if not found:
        raise ValueError(f"no sample columns follow the anchor column {anchor!r}")
    return found


def injections_from_sheet(spark: SparkSession, path: str, anchor: str = "area_ave",
                          fmt: str | None = None) -> DataFrame:
    """A sample table (sample_id, sheet_pos) named by the sheet's own columns right of ``anchor``.

    For sheets exported without an injection list.  Only the header is read;
    the result has one row per sample column, bounded by the sheet's width.
    """
    kind = format_of(path, fmt)
    if kind == "parquet":
        columns = spark.read.parquet(path).columns
    else:
        columns = spark.read.option("header", True).option("sep", "," if kind == "csv" else "\t").csv(path).columns
    ids = area_columns(columns, anchor)
    return spark.createDataFrame([(c, k + 1) for k, c in enumerate(ids)], "sample_id STRING, sheet_pos BIGINT")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def load_tables(spark: SparkSession, folder: str, sheet_path: str | None = None,
                anchor: str | None = None) -> SheetTables:
    """Read ``feature_sheet``, ``injections`` and ``countries`` from ``folder``.

    The sample columns are named by ``injections``; when ``anchor`` is given,
    or the folder has no ``injections`` table, they are the sheet's columns
    right of the anchor column (``area_ave`` by default).
    """
    from chromaflow.operators.samples import collect_samples

    sheet = sheet_path or table_path(folder, "feature_sheet")
    inj_path = table_path(folder, "injections")
    if anchor is None and path_exists(spark, inj_path):
        injections = read_injections(spark, inj_path)
    else:
        injections = injections_from_sheet(spark, sheet, anchor or "area_ave")
    countries = read_countries(spark, table_path(folder, "countries"))
    samples = collect_samples(injections, countries)
    raw = read_sheet(spark, sheet, samples.ids)
    return SheetTables(spark, raw, injections, countries, samples)
