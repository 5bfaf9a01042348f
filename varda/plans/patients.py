"""Patient register: derived columns, cohorts, filters, grouped statistics and slicing.

The register has no row index of its own: ``row_id`` gives the row order, a row's
label is its 0-based position in that order, and a column's position is its place
in the table without ``row_id``. Slices and cells are found through counts of rows per range
of ids (see ``varda.operators.positions``), so only the ranges they lie in are opened and sorted.
The counts can be made once with ``range_counts`` and passed to every lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.functions.banding import band
from varda.functions.text import single_line, strip_unicode
from varda.operators.positions import ids_at
from varda.operators.ranking import with_row_number
from varda.session import run_directory
from varda.sources.tables import read_table

TABLE = "patients"
ROW_ID = "row_id"
DEFAULT_AS_OF = date(2026, 12, 31)

# BMI classes by exclusive upper bound; 30 and above is the last class.
BMI_CLASSES = ((18.5, "Untergewicht"), (25.0, "Normalgewicht"), (30.0, "Übergewicht"))
BMI_TOP_CLASS = "Adipositas"
# Age groups by exclusive upper bound in years; 65 and above is the last group.
AGE_GROUPS = ((18, "Kind"), (65, "Erwachsen"))
AGE_TOP_GROUP = "Senior"

STAT_COLUMNS = ("groesse_cm", "gewicht_kg", "bmi")
GROUP_KEYS = ("geschlecht", "raucher")


def data_columns(df: DataFrame) -> list[str]:
    """Columns in table order, without the row id."""
    return [c for c in df.columns if c != ROW_ID]


def age_years(birth: Column, as_of: date) -> Column:
    """Year of ``as_of`` minus year of birth; the birthday itself is ignored."""
    return (F.lit(as_of.year) - F.year(birth)).cast("int")


def with_derived(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Adds alter_jahre, bmi_klasse and altersgruppe."""
    age = age_years(F.col("geburtsdatum"), as_of)
    return df.withColumns(
        {
            "alter_jahre": age,
            "bmi_klasse": band(F.col("bmi"), BMI_CLASSES, BMI_TOP_CLASS),
            "altersgruppe": band(age, AGE_GROUPS, AGE_TOP_GROUP),
        }
    )


def with_labels(df: DataFrame, name: str = "_label") -> DataFrame:
    """Adds the 0-based position of each row in row id order."""
    return with_row_number(df, [F.col(ROW_ID).asc()], name=name, start=0, kind="bigint")


# ---------------------------------------------------------------- slicing


def label_slice(df: DataFrame, lo: int, hi: int, first: str, last: str, counts: DataFrame | None = None) -> DataFrame:
    """Rows labelled lo..hi and columns first..last, both ends included."""
    cols = data_columns(df)
    picked = cols[cols.index(first) : cols.index(last) + 1]
    rows = ids_at(df, ROW_ID, [(lo, hi)], counts)
    return df.select(ROW_ID, *picked).join(rows, ROW_ID, "left_semi")


def position_slice(df: DataFrame, i: int, j: int, k: int, l: int, counts: DataFrame | None = None) -> DataFrame:
    """Rows at positions i..j-1 and columns at positions k..l-1."""
    picked = data_columns(df)[k:l]
    rows = ids_at(df, ROW_ID, [(i, j - 1)], counts)
    return df.select(ROW_ID, *picked).join(rows, ROW_ID, "left_semi")


def head(df: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """The first n rows in row order (a top-n, not a sort of the whole table)."""
    return df.orderBy(F.col(ROW_ID).asc()).limit(n).select(*cols)


def tail(df: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """The last n rows, returned in row order."""
    return df.orderBy(F.col(ROW_ID).desc()).limit(n).orderBy(F.col(ROW_ID).asc()).select(*cols)


def cell(df: DataFrame, label: int, column: str, counts: DataFrame | None = None) -> DataFrame:
    """The value at (row label, column), with the row id; no row past the end."""
    rows = ids_at(df, ROW_ID, [(label, label)], counts)
    return df.select(ROW_ID, F.col(column).alias("value")).join(rows, ROW_ID, "left_semi")


def update_cell(df: DataFrame, label: int, column: str, value, counts: DataFrame | None = None) -> DataFrame:
    """Every row, with the cell at (label, column) replaced; a label past the end changes nothing."""
    row = ids_at(df, ROW_ID, [(label, label)], counts).withColumn("_hit", F.lit(True))
    updated = F.when(F.col("_hit"), F.lit(value).cast(df.schema[column].dataType)).otherwise(F.col(column))
    return df.join(row, ROW_ID, "left").withColumn(column, updated).select(df.columns)


def masked_selection(df: DataFrame, labels: Sequence[int], as_of: date, min_age: int, cols: Sequence[str]) -> DataFrame:
    """Listed rows and columns, kept where the (unpicked) age exceeds ``min_age``."""
    picked = df.join(ids_at(df, ROW_ID, [(label, label) for label in labels]), ROW_ID, "left_semi")
    return picked.where(age_years(F.col("geburtsdatum"), as_of) > min_age).select(ROW_ID, *cols)


# ---------------------------------------------------------------- profiles and text


def column_profile(df: DataFrame) -> DataFrame:
    """Position, type and non-null count of every column, from one scan."""
    cols = data_columns(df)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    entries = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString().lower()).alias("data_type"),
            F.col(c).cast("long").alias("non_null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.position", "e.column_name", "e.data_type", "e.non_null_count", "rows"
    )


def tidy_text(df: DataFrame) -> DataFrame:
    """Address on one line, full name from stripped parts, insurance number upper-cased."""
    return df.select(
        ROW_ID,
        single_line("adresse").alias("adresse_einzeilig"),
        F.concat(strip_unicode("vorname"), F.lit(" "), strip_unicode("nachname")).alias("name"),
        F.upper("versichertennummer").alias("versichertennummer"),
    )


# ---------------------------------------------------------------- cohorts and filters


def normal_weight(df: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Patients whose BMI class is normal weight, with derived columns."""
    return with_derived(df, as_of).where(F.col("bmi_klasse") == "Normalgewicht")


def adults(df: DataFrame) -> DataFrame:
    """Rows whose age group is adult."""
    return df.where(F.col("altersgruppe") == "Erwachsen")


COHORT_COLUMNS = ("row_id", "vorname", "nachname", "geburtsdatum", "alter_jahre", "geschlecht", "raucher", "bmi")


def oldest_first(df: DataFrame) -> DataFrame:
    """Ranks rows by age descending, ties by row id, from 1."""
    return with_row_number(df.select(*COHORT_COLUMNS), [F.col("alter_jahre").desc(), F.col(ROW_ID).asc()])


def blood_group_children(df: DataFrame, groups: Sequence[str], as_of: date) -> DataFrame:
    """Children whose blood group is exactly one of ``groups``."""
    kids = with_derived(df, as_of).where(F.col("blutgruppe").isin(*groups) & (F.col("altersgruppe") == "Kind"))
    return kids.select(ROW_ID, "vorname", "nachname", "alter_jahre", "blutgruppe")


def young_women_non_smokers(df: DataFrame, as_of: date) -> DataFrame:
    """Women aged 18 to 29 who do not smoke."""
    aged = with_derived(df, as_of)
    kept = aged.where(
        (F.col("alter_jahre") >= 18)
        & (F.col("alter_jahre") < 30)
        & (F.col("geschlecht") == "weiblich")
        & ~F.col("raucher")
    )
    return kept.select(ROW_ID, "vorname", "nachname", "geburtsdatum", "alter_jahre", "geschlecht", "raucher")


# ---------------------------------------------------------------- grouped statistics


def _grouped(df: DataFrame):
    return df.where(F.col("geschlecht").isNotNull() & F.col("raucher").isNotNull()).groupBy(*GROUP_KEYS)


def group_stats(df: DataFrame) -> DataFrame:
    """Mean, sample standard deviation, min and max of each measure per sex and smoker."""
    aggs = []
    for c in STAT_COLUMNS:
        aggs += [
            F.avg(c).alias(f"{c}_mean"),
            F.stddev_samp(c).alias(f"{c}_std"),
            F.min(c).alias(f"{c}_min"),
            F.max(c).alias(f"{c}_max"),
        ]
    return _grouped(df).agg(*aggs)


def group_column_aggs(df: DataFrame) -> DataFrame:
    """Mean height, mean weight and maximum BMI per sex and smoker status."""
    return _grouped(df).agg(
        F.avg("groesse_cm").alias("groesse_cm_mean"),
        F.avg("gewicht_kg").alias("gewicht_kg_mean"),
        F.max("bmi").alias("bmi_max"),
    )


def age_group_means(df: DataFrame, as_of: date) -> DataFrame:
    """Mean height and weight per age group."""
    return (
        with_derived(df, as_of)
        .groupBy("altersgruppe")
        .agg(F.avg("groesse_cm").alias("groesse_cm_mean"), F.avg("gewicht_kg").alias("gewicht_kg_mean"))
    )


# ---------------------------------------------------------------- jobs over a base folder

_ID_COLUMNS = ("row_id", "patienten_id", "vorname", "nachname", "geburtsdatum")


def _patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def patient_derived_columns(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Age, BMI class and age group of every patient."""
    return with_derived(_patients(spark, base_dir), as_of).select(
        ROW_ID, "patienten_id", "alter_jahre", "bmi_klasse", "altersgruppe"
    )


def patient_head(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` patients in row order."""
    return head(_patients(spark, base_dir), n, _ID_COLUMNS)


def patient_tail(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` patients, returned in row order."""
    return tail(_patients(spark, base_dir), n, _ID_COLUMNS)


def patient_label_slice(
    spark: SparkSession, base_dir: str, lo: int = 100, hi: int = 200, first: str = "hausarzt", last: str = "familienstand"
) -> DataFrame:
    """Rows labelled ``lo``..``hi`` and columns ``first``..``last``, ends included."""
    return label_slice(_patients(spark, base_dir), lo, hi, first, last)


def patient_position_slice(
    spark: SparkSession, base_dir: str, i: int = 100, j: int = 200, k: int = 11, l: int = 19
) -> DataFrame:
    """Rows at positions ``i``..``j-1`` and columns ``k``..``l-1``."""
    return position_slice(_patients(spark, base_dir), i, j, k, l)


def patient_masked_selection(
    spark: SparkSession,
    base_dir: str,
    labels: Sequence[int] = (5, 10),
    as_of: date = DEFAULT_AS_OF,
    min_age: int = 25,
) -> DataFrame:
    """Listed rows with allergies and height, kept where age exceeds ``min_age``."""
    return masked_selection(_patients(spark, base_dir), labels, as_of, min_age, ("allergien", "groesse_cm"))


def patient_cell_lookup(spark: SparkSession, base_dir: str, label: int = 5, column: str = "groesse_cm") -> DataFrame:
    """One cell by row label and column name."""
    return cell(_patients(spark, base_dir), label, column)


def patient_cell_update(
    spark: SparkSession, base_dir: str, label: int = 5, column: str = "groesse_cm", value=166
) -> DataFrame:
    """Every patient's ``column``, with one cell overwritten by row label."""
    return update_cell(_patients(spark, base_dir), label, column, value).select(ROW_ID, column)


def patient_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and non-null count of each register column."""
    return column_profile(_patients(spark, base_dir))


def patient_snapshot(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite the snapshot with every patient plus age and age group; read it back."""
    patients = _patients(spark, base_dir)
    table = with_derived(patients, as_of).drop("bmi_klasse")
    folder = f"{run_directory(spark, 'patient-snapshot')}/patients"
    table.write.mode("overwrite").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def patient_address_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single-line address, full name and upper-cased insurance number."""
    return tidy_text(_patients(spark, base_dir))


def patient_attach_by_row_label(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Age and rank among the normal-weight patients, attached to the register by row label."""
    ranked = patient_normal_weight(spark, base_dir, as_of).select(ROW_ID, "alter_jahre", "rank")
    register = _patients(spark, base_dir).select(ROW_ID, "vorname", "nachname")
    return register.join(ranked, ROW_ID, "left")


def patient_normal_weight(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Normal-weight patients ranked oldest first."""
    return oldest_first(normal_weight(_patients(spark, base_dir), as_of))


def patient_cohorts(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Normal weight, then adults, then ranked: table functions chained with transform."""
    return _patients(spark, base_dir).transform(normal_weight, as_of).transform(adults).transform(oldest_first)


def patient_children_by_blood_type(
    spark: SparkSession, base_dir: str, groups: Sequence[str] = ("0+", "AB+"), as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Children whose blood group is in ``groups``."""
    return blood_group_children(_patients(spark, base_dir), groups, as_of)


def patient_filter_compound(spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Women aged 18 to 29 who do not smoke."""
    return young_women_non_smokers(_patients(spark, base_dir), as_of)


def patient_filter_expression(
    spark: SparkSession, base_dir: str, predicate: str = "geschlecht = 'männlich' and bmi > 30"
) -> DataFrame:
    """Patients matching a SQL boolean expression over the register's columns."""
    return _patients(spark, base_dir).where(predicate).select(ROW_ID, "vorname", "nachname", "geschlecht", "bmi")


def patient_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample standard deviation, min and max of the measures per sex and smoker."""
    return group_stats(_patients(spark, base_dir))


def patient_group_column_aggs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean height, mean weight and maximum BMI per sex and smoker."""
    return group_column_aggs(_patients(spark, base_dir))


def patient_age_group_having(
    spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF, threshold: float = 85.1
) -> DataFrame:
    """Age groups whose mean weight exceeds ``threshold``, with mean height and weight."""
    return age_group_means(_patients(spark, base_dir), as_of).where(F.col("gewicht_kg_mean") > F.lit(threshold))


def age_group_stats_slice(
    spark: SparkSession, base_dir: str, as_of: date = DEFAULT_AS_OF, first: str = "Erwachsen", last: str = "Kind"
) -> DataFrame:
    """Age-group means in key order, groups first..last inclusive, with their position."""
    means = age_group_means(_patients(spark, base_dir), as_of)
    placed = with_row_number(means, [F.col("altersgruppe").asc()], name="position", start=0)
    kept = placed.where(F.col("altersgruppe").between(F.lit(first), F.lit(last)))
    return kept.select("altersgruppe", "position", "groesse_cm_mean", "gewicht_kg_mean")


# ---------------------------------------------------------------- DuckDB reference SQL
# Reference SQL over the patients table (default parameters), used by the tests.

_DERIVED_CTE = """
WITH d AS (
  SELECT *, CAST(2026 - year(geburtsdatum) AS INTEGER) AS alter_jahre,
    CASE WHEN bmi < 18.5 THEN 'Untergewicht' WHEN bmi < 25 THEN 'Normalgewicht'
         WHEN bmi < 30 THEN 'Übergewicht' ELSE 'Adipositas' END AS bmi_klasse,
    CASE WHEN 2026 - year(geburtsdatum) < 18 THEN 'Kind' WHEN 2026 - year(geburtsdatum) < 65 THEN 'Erwachsen'
         ELSE 'Senior' END AS altersgruppe,
    CAST(row_number() OVER (ORDER BY row_id) - 1 AS BIGINT) AS label
  FROM patients
)"""

DERIVED_COLUMNS_SQL = _DERIVED_CTE + "\nSELECT row_id, patienten_id, alter_jahre, bmi_klasse, altersgruppe FROM d\n"

HEAD_SQL = "SELECT row_id, patienten_id, vorname, nachname, geburtsdatum FROM patients ORDER BY row_id LIMIT 5"

TAIL_SQL = "SELECT row_id, patienten_id, vorname, nachname, geburtsdatum FROM patients ORDER BY row_id DESC LIMIT 10"

_SLICE_COLUMNS = "row_id, hausarzt, groesse_cm, gewicht_kg, raucher, allergien, letzes_ekg, bmi, familienstand"

LABEL_SLICE_SQL = _DERIVED_CTE + f"\nSELECT {_SLICE_COLUMNS} FROM d WHERE label BETWEEN 100 AND 200\n"

POSITION_SLICE_SQL = _DERIVED_CTE + f"\nSELECT {_SLICE_COLUMNS} FROM d WHERE label >= 100 AND label < 200\n"

MASKED_SELECTION_SQL = _DERIVED_CTE + "\nSELECT row_id, allergien, groesse_cm FROM d WHERE label IN (5, 10) AND alter_jahre > 25\n"

CELL_LOOKUP_SQL = _DERIVED_CTE + "\nSELECT row_id, groesse_cm AS value FROM d WHERE label = 5\n"

CELL_UPDATE_SQL = (
    _DERIVED_CTE + "\nSELECT row_id, CASE WHEN label = 5 THEN 166 ELSE groesse_cm END AS groesse_cm FROM d\n"
)

# Columns of the register in table order with their SQL type names (row id not counted).
PATIENT_COLUMN_TYPES = (
    ("patienten_id", "string"),
    ("versichertennummer", "string"),
    ("vorname", "string"),
    ("nachname", "string"),
    ("geburtsdatum", "date"),
    ("geschlecht", "string"),
    ("adresse", "string"),
    ("telefon", "string"),
    ("email", "string"),
    ("blutgruppe", "string"),
    ("letzer_besuch", "date"),
    ("hausarzt", "string"),
    ("groesse_cm", "int"),
    ("gewicht_kg", "int"),
    ("raucher", "boolean"),
    ("allergien", "string"),
    ("letzes_ekg", "date"),
    ("bmi", "double"),
    ("familienstand", "string"),
    ("beruf", "string"),
)

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, count({name}) AS non_null_count, "
    f"count(*) AS rows FROM patients"
    for i, (name, kind) in enumerate(PATIENT_COLUMN_TYPES)
)

SNAPSHOT_SQL = _DERIVED_CTE + "\nSELECT * EXCLUDE (bmi_klasse, label) FROM d\n"

_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

ADDRESS_CLEANUP_SQL = rf"""
SELECT row_id, replace(adresse, chr(10), ', ') AS adresse_einzeilig,
  regexp_replace(vorname, '^{_WS}+|{_WS}+$', '', 'g') || ' ' || regexp_replace(nachname, '^{_WS}+|{_WS}+$', '', 'g') AS name,
  upper(versichertennummer) AS versichertennummer
FROM patients
"""

_COHORT_COLUMNS = "row_id, vorname, nachname, geburtsdatum, alter_jahre, geschlecht, raucher, bmi"

NORMAL_WEIGHT_SQL = (
    _DERIVED_CTE
    + f"""
SELECT {_COHORT_COLUMNS}, CAST(row_number() OVER (ORDER BY alter_jahre DESC, row_id) AS INTEGER) AS rank
FROM d WHERE bmi_klasse = 'Normalgewicht'
"""
)

COHORTS_SQL = (
    _DERIVED_CTE
    + f"""
SELECT {_COHORT_COLUMNS}, CAST(row_number() OVER (ORDER BY alter_jahre DESC, row_id) AS INTEGER) AS rank
FROM d WHERE bmi_klasse = 'Normalgewicht' AND altersgruppe = 'Erwachsen'
"""
)

CHILDREN_BY_BLOOD_TYPE_SQL = (
    _DERIVED_CTE
    + "\nSELECT row_id, vorname, nachname, alter_jahre, blutgruppe FROM d WHERE blutgruppe IN ('0+', 'AB+') AND altersgruppe = 'Kind'\n"
)

FILTER_COMPOUND_SQL = (
    _DERIVED_CTE
    + """
SELECT row_id, vorname, nachname, geburtsdatum, alter_jahre, geschlecht, raucher FROM d
WHERE alter_jahre >= 18 AND alter_jahre < 30 AND geschlecht = 'weiblich' AND NOT raucher
"""
)

FILTER_EXPRESSION_SQL = "SELECT row_id, vorname, nachname, geschlecht, bmi FROM patients WHERE geschlecht = 'männlich' AND bmi > 30"

GROUP_STATS_SQL = "SELECT geschlecht, raucher, " + ", ".join(
    f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, min({c}) AS {c}_min, max({c}) AS {c}_max"
    for c in STAT_COLUMNS
) + " FROM patients WHERE geschlecht IS NOT NULL AND raucher IS NOT NULL GROUP BY geschlecht, raucher"

GROUP_COLUMN_AGGS_SQL = """
SELECT geschlecht, raucher, avg(groesse_cm) AS groesse_cm_mean, avg(gewicht_kg) AS gewicht_kg_mean, max(bmi) AS bmi_max
FROM patients WHERE geschlecht IS NOT NULL AND raucher IS NOT NULL GROUP BY geschlecht, raucher
"""

AGE_GROUP_HAVING_SQL = (
    _DERIVED_CTE
    + """
SELECT altersgruppe, avg(groesse_cm) AS groesse_cm_mean, avg(gewicht_kg) AS gewicht_kg_mean
FROM d GROUP BY altersgruppe HAVING avg(gewicht_kg) > 85.1
"""
)

AGE_GROUP_STATS_SLICE_SQL = (
    _DERIVED_CTE
    + """, g AS (
  SELECT altersgruppe, avg(groesse_cm) AS groesse_cm_mean, avg(gewicht_kg) AS gewicht_kg_mean FROM d GROUP BY 1
), placed AS (
  SELECT altersgruppe, CAST(row_number() OVER (ORDER BY altersgruppe COLLATE C) - 1 AS INTEGER) AS position,
    groesse_cm_mean, gewicht_kg_mean FROM g
)
SELECT * FROM placed WHERE altersgruppe COLLATE C BETWEEN 'Erwachsen' AND 'Kind'
"""
)
