"""Band boundaries, slicing ends, and distributed row numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from varda.functions.text import tokens
from varda.sources.tables import read_table
from varda.operators.ranking import with_row_number
from varda.plans import patients


def test_band_boundaries_fall_into_the_higher_band(spark):
    # Made-up patients at the band edges.
    rows = [
        (1, dt.date(2008, 5, 1), 18.5),
        (2, dt.date(2001, 5, 1), 25.0),
        (3, dt.date(1961, 5, 1), 30.0),
        (4, dt.date(1962, 5, 1), None),
        (5, dt.date(2009, 1, 1), 18.4),
    ]
    df = spark.createDataFrame(rows, "row_id long, geburtsdatum date, bmi double")
    got = {r["row_id"]: (r["alter_jahre"], r["bmi_klasse"], r["altersgruppe"]) for r in patients.with_derived(df).collect()}
    assert got == {
        1: (18, "Normalgewicht", "Erwachsen"),
        2: (25, "Übergewicht", "Erwachsen"),
        3: (65, "Adipositas", "Senior"),
        4: (64, "Adipositas", "Erwachsen"),
        5: (17, "Untergewicht", "Kind"),
    }


def test_label_slice_includes_both_ends_and_position_slice_excludes_the_end(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/patients.parquet")
    assert patients.label_slice(df, 100, 200, "hausarzt", "familienstand").count() == 101
    assert patients.position_slice(df, 100, 200, 11, 19).count() == 100
    assert patients.cell(df, 10_000_000, "groesse_cm").count() == 0


def test_row_numbers_match_a_global_window(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), F.col("id").alias("b"), F.rand(3).alias("noise")
    )
    ours = with_row_number(df, [F.col("a").desc(), F.col("b").asc()], partitions=5)
    reference = df.withColumn("expected", F.row_number().over(Window.orderBy(F.col("a").desc(), F.col("b").asc())))
    joined = ours.join(reference.select("b", "expected"), "b")
    assert joined.where(F.col("rank") != F.col("expected")).count() == 0
    assert ours.count() == 5000


def test_tokens_split_on_punctuation_and_keep_letters(spark):
    got = spark.range(1).select(tokens(F.lit("Größe: Wireless-Camera 4K, café!")).alias("t")).first()["t"]
    assert got == ["größe", "wireless", "camera", "4k", "café"]


def test_attached_columns_follow_the_row_label(spark, sf_dir):
    ranked = {r["row_id"]: (r["alter_jahre"], r["rank"]) for r in patients.patient_normal_weight(spark, sf_dir).collect()}
    rows = patients.patient_attach_by_row_label(spark, sf_dir).collect()
    assert len(rows) == read_table(spark, sf_dir, "patients").count()
    assert all((r["alter_jahre"], r["rank"]) == ranked.get(r["row_id"], (None, None)) for r in rows)
