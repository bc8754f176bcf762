"""Reports over study admissions: volume, stay, cost, age and sex, pandemic change, rates, cubes.

Every report is a grouped aggregation with partial (map-side) aggregation, so a hot key such as
one state capital or one procedure code is combined inside each task before the shuffle and no
single reducer receives its raw rows. Lookups joined here (municipalities, population) are
fixed-size national tables and are broadcast behind a row bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from respira.operators.silver import (SILVER_SQL, filter_respiratory, silver_from_tables,
                                      study_from_tables)
from respira.sources.tables import read_table

PANDEMIC_START = dt.date(2020, 3, 1)
# Months of the study before and after the pandemic began (2015-01..2020-02, 2020-03..2024-12).
PRE_MONTHS = 62
POST_MONTHS = 58
RATE_PER = 100_000
TOTAL_COST = DecimalType(24, 2)


def _year(c="admit_date"):
    return F.year(c).cast("int")


def _ratio(num, den):
    """num / den as double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def locality_lookup(municipalities: DataFrame) -> DataFrame:
    """One row per municipality code: a name (the smallest non-null spelling), state and region.
    The lookup repeats some codes with other spellings; grouping keeps joins from duplicating
    admissions."""
    grouped = (municipalities.groupBy("municipality_code")
               .agg(F.min("municipality_name").alias("municipality_name"),
                    F.min("uf").alias("uf"), F.min("region_name").alias("region_name")))
    return grouped


def with_locality(admissions: DataFrame, municipalities: DataFrame) -> DataFrame:
    return admissions.join(locality_lookup(municipalities), "municipality_code", "left")


def respiratory_by_year_and_region(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Respiratory admissions per year and region of residence (null when unmatched): number, exact and
    mean cost, mean stay and deaths."""
    rows = with_locality(filter_respiratory(study), municipalities)
    return (rows.groupBy(_year().alias("year"), "region_name")
            .agg(F.count("*").alias("admissions"), F.sum("cost").cast(TOTAL_COST).alias("total_cost"),
                 F.count("cost").alias("_priced"), F.avg("stay_days").alias("avg_stay"),
                 F.count_if("death").alias("deaths"))
            .select("year", "region_name", "admissions", "total_cost",
                    _ratio(F.col("total_cost"), F.col("_priced")).alias("avg_cost"), "avg_stay", "deaths"))


def admissions_by_period(study: DataFrame) -> DataFrame:
    """Admissions per (year, month) of admission with yearly subtotals and a grand total;
    level 0, 1 and 3 respectively. Counts are taken per month first, so the rollup's row
    expansion runs on at most a few hundred monthly rows, not on every admission."""
    monthly = (study.groupBy(_year().alias("year"), F.month("admit_date").cast("int").alias("month"))
               .agg(F.count("*").alias("n")))
    return (monthly.rollup("year", "month")
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("admissions"))
            .select("year", "month", "level", "admissions"))


def avg_length_of_stay(study: DataFrame) -> DataFrame:
    """Mean recorded days of stay per admission year."""
    return (study.groupBy(_year().alias("year"))
            .agg(F.count("*").alias("admissions"), F.count("stay_days").alias("with_stay"),
                 F.avg("stay_days").alias("avg_stay")))


def _cost_aggs():
    total = F.sum("cost").cast(TOTAL_COST)
    costed = F.count("cost")
    return costed.alias("costed"), total.alias("total_cost"), _ratio(total, costed).alias("avg_cost")


def avg_cost(study: DataFrame) -> DataFrame:
    """Exact total and mean cost per admission year over admissions with a known cost."""
    return study.groupBy(_year().alias("year")).agg(*_cost_aggs())


def cost_by_state_year(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Volume, exact total and mean cost per state of residence and admission year."""
    return (with_locality(study, municipalities)
            .groupBy("uf", _year().alias("year"))
            .agg(F.count("*").alias("admissions"), *_cost_aggs()))


def age_sex_distribution(study: DataFrame) -> DataFrame:
    """Admissions per (age band, sex) and the pair's share of all study admissions."""
    counts = study.groupBy("faixa_etaria", "sexo").agg(F.count("*").alias("admissions"))
    # At most 8 x 3 rows reach this window, so the single-partition total is harmless.
    total = F.sum("admissions").over(Window.partitionBy())
    return counts.withColumn("share", F.col("admissions").cast("double") / total)


def _period_flags():
    pre = F.col("admit_date") < F.lit(PANDEMIC_START)
    return pre, ~pre


def pandemic_comparison(study: DataFrame) -> DataFrame:
    """Volume per month, mean cost and mean stay before and after 2020-03-01, in one row."""
    pre, post = _period_flags()
    agg = study.agg(
        F.count_if(pre).alias("pre_admissions"), F.count_if(post).alias("post_admissions"),
        F.sum(F.when(pre, F.col("cost"))).cast("double").alias("_pre_cost"),
        F.count(F.when(pre, F.col("cost"))).alias("_pre_costed"),
        F.sum(F.when(post, F.col("cost"))).cast("double").alias("_post_cost"),
        F.count(F.when(post, F.col("cost"))).alias("_post_costed"),
        F.avg(F.when(pre, F.col("stay_days"))).alias("pre_avg_stay"),
        F.avg(F.when(post, F.col("stay_days"))).alias("post_avg_stay"),
    )
    pre_pm = F.col("pre_admissions").cast("double") / PRE_MONTHS
    post_pm = F.col("post_admissions").cast("double") / POST_MONTHS
    return agg.select(
        "pre_admissions", "post_admissions",
        pre_pm.alias("pre_per_month"), post_pm.alias("post_per_month"),
        F.when(F.col("pre_admissions") != 0, post_pm / pre_pm - 1).alias("change"),
        _ratio(F.col("_pre_cost"), F.col("_pre_costed")).alias("pre_avg_cost"),
        _ratio(F.col("_post_cost"), F.col("_post_costed")).alias("post_avg_cost"),
        "pre_avg_stay", "post_avg_stay",
    )


def pandemic_by_disease(study: DataFrame) -> DataFrame:
    """Per respiratory category: admissions before and after 2020-03-01 and the relative change
    in admissions per month."""
    pre, post = _period_flags()
    agg = (study.filter(F.col("respiratory"))
           .groupBy("icd_category")
           .agg(F.count_if(pre).alias("pre_admissions"), F.count_if(post).alias("post_admissions")))
    change = ((F.col("post_admissions").cast("double") / POST_MONTHS)
              / (F.col("pre_admissions").cast("double") / PRE_MONTHS) - 1)
    return agg.withColumn("change", F.when(F.col("pre_admissions") != 0, change))


def admission_rate(study: DataFrame, population: DataFrame) -> DataFrame:
    """Admissions per 100,000 residents for every (municipality, year) of the population table."""
    counts = (study.groupBy("municipality_code", _year().alias("ref_year"))
              .agg(F.count("*").alias("admissions")))
    return (population.select("municipality_code", "ref_year", "population")
            .join(counts, ["municipality_code", "ref_year"], "left")
            .select("municipality_code", "ref_year", "population",
                    F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"))
            .withColumn("rate", _ratio(F.col("admissions") * RATE_PER, F.col("population"))))


def respiratory_admission_rate(study: DataFrame, municipalities: DataFrame,
                               population: DataFrame) -> DataFrame:
    """Respiratory admissions per 100,000 residents by state and year. Codes missing from the
    municipality lookup are left out of both numerator and denominator."""
    lookup = locality_lookup(municipalities).select("municipality_code", "uf")
    residents = (population.join(lookup, "municipality_code")
                 .groupBy("uf", "ref_year").agg(F.sum("population").alias("population")))
    counts = (study.filter(F.col("respiratory")).join(lookup, "municipality_code")
              .groupBy("uf", _year().alias("ref_year")).agg(F.count("*").alias("admissions")))
    return (residents.join(counts, ["uf", "ref_year"], "left")
            .select("uf", "ref_year", "population",
                    F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"))
            .withColumn("rate", _ratio(F.col("admissions") * RATE_PER, F.col("population"))))


def admissions_cube(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Counts over all 16 groupings of (diagnosis category, age band, sex, state). ``level`` has
    bit 8, 4, 2, 1 set when the respective column is rolled up.

    The state comes from the broadcast lookup row by row; admissions are then counted per
    (category, band, sex, state) with map-side combining, and only then is the cube taken, so
    its sixteen-fold row expansion runs on grouped counts rather than on every admission."""
    dims = ["icd_category", "faixa_etaria", "sexo"]
    by_state = (with_locality(study, municipalities).groupBy(*dims, "uf")
                .agg(F.count("*").alias("n")))
    return (by_state.cube(*dims, "uf")
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("n").cast("bigint").alias("admissions")))


def top_respiratory_diseases(study: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` respiratory categories with most admissions; ties go to the smaller category."""
    counts = (study.filter(F.col("respiratory")).groupBy("icd_category")
              .agg(F.count("*").alias("admissions")))
    top = counts.orderBy(F.col("admissions").desc(), F.col("icd_category")).limit(k)
    # At most k rows reach the ranking window.
    rank = F.row_number().over(Window.orderBy(F.col("admissions").desc(), F.col("icd_category")))
    return top.select(rank.cast("int").alias("rank"), "icd_category", "admissions")


def top_diseases_by_region(study: DataFrame, municipalities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` respiratory categories with most admissions per region of residence."""
    counts = (with_locality(study.filter(F.col("respiratory")), municipalities)
              .groupBy("region_name", "icd_category").agg(F.count("*").alias("admissions")))
    rank = F.row_number().over(Window.partitionBy("region_name")
                               .orderBy(F.col("admissions").desc(), F.col("icd_category")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("region_name", "rank", "icd_category", "admissions"))


def respiratory_monthly_by_region(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Respiratory admissions per month ('yyyy-MM') and region of residence."""
    return (with_locality(study.filter(F.col("respiratory")), municipalities)
            .groupBy(F.date_format("admit_date", "yyyy-MM").alias("period"), "region_name")
            .agg(F.count("*").alias("admissions")))


def respiratory_seasonality(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Seasonal profile of respiratory admissions: per region of residence and calendar month
    (1-12, pooled over the study years), admissions and their share of the region's total."""
    counts = (with_locality(study.filter(F.col("respiratory")), municipalities)
              .groupBy("region_name", F.month("admit_date").cast("int").alias("month"))
              .agg(F.count("*").alias("admissions")))
    # At most (regions + 1) x 12 rows reach this window.
    total = F.sum("admissions").over(Window.partitionBy("region_name"))
    return counts.withColumn("share", F.col("admissions").cast("double") / total)


def stay_by_age_band(study: DataFrame) -> DataFrame:
    """Mean days of stay of respiratory admissions per age band."""
    return (study.filter(F.col("respiratory")).groupBy("faixa_etaria")
            .agg(F.count("*").alias("admissions"), F.avg("stay_days").alias("avg_stay")))


def in_hospital_mortality(study: DataFrame) -> DataFrame:
    """Share of respiratory admissions ending in death, per category, over recorded flags."""
    agg = (study.filter(F.col("respiratory")).groupBy("icd_category")
           .agg(F.count("*").alias("admissions"), F.count("death").alias("with_flag"),
                F.count_if(F.col("death")).alias("deaths")))
    return agg.withColumn("mortality", _ratio(F.col("deaths"), F.col("with_flag")))


def approx_distinct_admissions(study: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authorisation numbers per admission year; mergeable
    sketches keep this one pass with map-side combining, whatever the volume."""
    return (study.groupBy(_year().alias("year"))
            .agg(F.approx_count_distinct("N_AIH", rsd).cast("double").alias("distinct_aih")))


def median_stay_by_disease(study: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median stay per respiratory category (rank error at most n / accuracy)."""
    return (study.filter(F.col("respiratory") & F.col("stay_days").isNotNull())
            .groupBy("icd_category")
            .agg(F.count("*").alias("n"),
                 F.percentile_approx("stay_days", 0.5, accuracy).cast("bigint").alias("median_stay")))


def cost_by_procedure(study: DataFrame) -> DataFrame:
    """Volume, exact total and mean cost per procedure performed and admission year. One
    procedure code carries a large share of all admissions; partial aggregation keeps that
    from landing on one reducer."""
    return (study.groupBy("procedure_code", _year().alias("year"))
            .agg(F.count("*").alias("admissions"), *_cost_aggs()))


def stay_consistency(silver: DataFrame) -> DataFrame:
    """Per admission year, how often the recorded days of stay equal the discharge date minus
    the admission date, among admissions where all three are known."""
    known = silver.filter(F.col("admit_date").isNotNull() & F.col("discharge_date").isNotNull()
                          & F.col("stay_days").isNotNull())
    diff = F.datediff("discharge_date", "admit_date")
    return (known.groupBy(_year().alias("year"))
            .agg(F.count("*").alias("compared"),
                 F.count_if(diff == F.col("stay_days")).alias("matching"),
                 F.count_if(diff != F.col("stay_days")).alias("differing"),
                 F.count_if(diff < 0).alias("discharged_before_admission")))


def late_billing_lag(silver: DataFrame) -> DataFrame:
    """Months between admission and billing, with the number of admissions at each lag."""
    digits = "^[0-9]+$"
    # Billing periods too long for a number have no lag; they are counted under null.
    billed = F.col("ANO_CMPT").try_cast("int").cast("bigint") * 12 + F.col("MES_CMPT").try_cast("int")
    admitted = F.year("admit_date") * 12 + F.month("admit_date")
    return (silver.filter(F.col("admit_date").isNotNull() & F.col("ANO_CMPT").rlike(digits)
                          & F.col("MES_CMPT").rlike(digits))
            .groupBy((billed - admitted).try_cast("int").alias("lag_months"))
            .agg(F.count("*").alias("admissions")))


# ---------------------------------------------------------------------------------------------
# Jobs over the raw tables in a folder.

def _study(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Study admissions with only the Silver columns a report reads."""
    return study_from_tables(spark, folder, columns=("admit_date",) + columns)


def _municipalities(spark, folder):
    return read_table(spark, folder, "municipalities")


def admissions_by_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return admissions_by_period(_study(spark, folder))


def avg_length_of_stay_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_length_of_stay(_study(spark, folder, "stay_days"))


def avg_cost_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_cost(_study(spark, folder, "cost"))


def cost_by_state_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_by_state_year(_study(spark, folder, "cost", "municipality_code"), _municipalities(spark, folder))


def age_sex_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_sex_distribution(_study(spark, folder, "faixa_etaria", "sexo"))


def pandemic_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return pandemic_comparison(_study(spark, folder, "cost", "stay_days"))


def pandemic_by_disease_job(spark: SparkSession, folder: str) -> DataFrame:
    return pandemic_by_disease(_study(spark, folder, "icd_category", "respiratory"))


def admission_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return admission_rate(_study(spark, folder, "municipality_code"), read_table(spark, folder, "population"))


def respiratory_admission_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return respiratory_admission_rate(_study(spark, folder, "respiratory", "municipality_code"), _municipalities(spark, folder),
                                      read_table(spark, folder, "population"))


def admissions_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return admissions_cube(_study(spark, folder, "icd_category", "faixa_etaria", "sexo", "municipality_code"), _municipalities(spark, folder)).select(
        "icd_category", "faixa_etaria", "sexo", "uf", "level", "admissions")


def top_respiratory_diseases_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_respiratory_diseases(_study(spark, folder, "icd_category", "respiratory"))


def top_diseases_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_diseases_by_region(_study(spark, folder, "icd_category", "respiratory", "municipality_code"), _municipalities(spark, folder))


def respiratory_monthly_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return respiratory_monthly_by_region(_study(spark, folder, "respiratory", "municipality_code"), _municipalities(spark, folder))


def stay_by_age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return stay_by_age_band(_study(spark, folder, "respiratory", "faixa_etaria", "stay_days"))


def in_hospital_mortality_job(spark: SparkSession, folder: str) -> DataFrame:
    return in_hospital_mortality(_study(spark, folder, "icd_category", "respiratory", "death"))


def approx_distinct_admissions_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_admissions(_study(spark, folder, "N_AIH"))


def median_stay_by_disease_job(spark: SparkSession, folder: str) -> DataFrame:
    return median_stay_by_disease(_study(spark, folder, "icd_category", "respiratory", "stay_days"))


def late_billing_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_billing_lag(silver_from_tables(
        spark, folder, columns=("admit_date", "ANO_CMPT", "MES_CMPT")))


def respiratory_seasonality_job(spark: SparkSession, folder: str) -> DataFrame:
    return respiratory_seasonality(_study(spark, folder, "respiratory", "municipality_code"),
                                   _municipalities(spark, folder))


def cost_by_procedure_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_by_procedure(_study(spark, folder, "procedure_code", "cost"))


def stay_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return stay_consistency(silver_from_tables(
        spark, folder, columns=("admit_date", "discharge_date", "stay_days")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports with an exact answer.

_LOC_SQL = """,
loc AS (
  SELECT municipality_code, min(municipality_name) AS municipality_name, min(uf) AS uf,
         min(region_name) AS region_name
  FROM municipalities GROUP BY municipality_code
)"""

_WITH = "WITH " + SILVER_SQL

ADMISSIONS_BY_PERIOD_SQL = _WITH + """
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(month(admit_date) AS INTEGER) AS month,
       CAST(GROUPING(year(admit_date), month(admit_date)) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS admissions
FROM study GROUP BY ROLLUP (year(admit_date), month(admit_date))"""

AVG_LENGTH_OF_STAY_SQL = _WITH + """
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(stay_days) AS BIGINT) AS with_stay, CAST(avg(stay_days) AS DOUBLE) AS avg_stay
FROM study GROUP BY 1"""

AVG_COST_SQL = _WITH + """
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(count(cost) AS BIGINT) AS costed,
       CAST(sum(cost) AS DECIMAL(24,2)) AS total_cost,
       CAST(sum(cost) AS DOUBLE) / nullif(count(cost), 0) AS avg_cost
FROM study GROUP BY 1"""

COST_BY_STATE_YEAR_SQL = _WITH + _LOC_SQL + """
SELECT l.uf, CAST(year(s.admit_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(s.cost) AS BIGINT) AS costed, CAST(sum(s.cost) AS DECIMAL(24,2)) AS total_cost,
       CAST(sum(s.cost) AS DOUBLE) / nullif(count(s.cost), 0) AS avg_cost
FROM study s LEFT JOIN loc l USING (municipality_code) GROUP BY 1, 2"""

AGE_SEX_DISTRIBUTION_SQL = _WITH + """
SELECT faixa_etaria, sexo, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM study GROUP BY 1, 2"""

PANDEMIC_COMPARISON_SQL = _WITH + """,
agg AS (
  SELECT count(*) FILTER (WHERE admit_date < DATE '2020-03-01') AS pre,
         count(*) FILTER (WHERE admit_date >= DATE '2020-03-01') AS post,
         CAST(sum(cost) FILTER (WHERE admit_date < DATE '2020-03-01') AS DOUBLE) AS pre_cost,
         count(cost) FILTER (WHERE admit_date < DATE '2020-03-01') AS pre_costed,
         CAST(sum(cost) FILTER (WHERE admit_date >= DATE '2020-03-01') AS DOUBLE) AS post_cost,
         count(cost) FILTER (WHERE admit_date >= DATE '2020-03-01') AS post_costed,
         avg(stay_days) FILTER (WHERE admit_date < DATE '2020-03-01') AS pre_avg_stay,
         avg(stay_days) FILTER (WHERE admit_date >= DATE '2020-03-01') AS post_avg_stay
  FROM study
)
SELECT CAST(pre AS BIGINT) AS pre_admissions, CAST(post AS BIGINT) AS post_admissions,
       CAST(pre AS DOUBLE) / 62 AS pre_per_month, CAST(post AS DOUBLE) / 58 AS post_per_month,
       CASE WHEN pre <> 0 THEN (CAST(post AS DOUBLE) / 58) / (CAST(pre AS DOUBLE) / 62) - 1 END AS change,
       pre_cost / nullif(pre_costed, 0) AS pre_avg_cost,
       post_cost / nullif(post_costed, 0) AS post_avg_cost,
       CAST(pre_avg_stay AS DOUBLE) AS pre_avg_stay, CAST(post_avg_stay AS DOUBLE) AS post_avg_stay
FROM agg"""

PANDEMIC_BY_DISEASE_SQL = _WITH + """,
agg AS (
  SELECT icd_category, count(*) FILTER (WHERE admit_date < DATE '2020-03-01') AS pre,
         count(*) FILTER (WHERE admit_date >= DATE '2020-03-01') AS post
  FROM resp GROUP BY 1
)
SELECT icd_category, CAST(pre AS BIGINT) AS pre_admissions, CAST(post AS BIGINT) AS post_admissions,
       CASE WHEN pre <> 0 THEN (CAST(post AS DOUBLE) / 58) / (CAST(pre AS DOUBLE) / 62) - 1 END AS change
FROM agg"""

ADMISSION_RATE_SQL = _WITH + """,
counts AS (
  SELECT municipality_code, CAST(year(admit_date) AS INTEGER) AS ref_year, count(*) AS n
  FROM study GROUP BY 1, 2
)
SELECT p.municipality_code, CAST(p.ref_year AS INTEGER) AS ref_year, CAST(p.population AS BIGINT) AS population,
       CAST(coalesce(c.n, 0) AS BIGINT) AS admissions,
       CASE WHEN p.population <> 0 THEN CAST(coalesce(c.n, 0) * 100000 AS DOUBLE) / p.population END AS rate
FROM population p LEFT JOIN counts c
  ON c.municipality_code = p.municipality_code AND c.ref_year = p.ref_year"""

RESPIRATORY_ADMISSION_RATE_SQL = _WITH + _LOC_SQL + """,
residents AS (
  SELECT l.uf, p.ref_year, sum(p.population) AS population
  FROM population p JOIN loc l USING (municipality_code) GROUP BY 1, 2
),
counts AS (
  SELECT l.uf, CAST(year(r.admit_date) AS INTEGER) AS ref_year, count(*) AS n
  FROM resp r JOIN loc l USING (municipality_code) GROUP BY 1, 2
)
SELECT r.uf, CAST(r.ref_year AS INTEGER) AS ref_year, CAST(r.population AS BIGINT) AS population,
       CAST(coalesce(c.n, 0) AS BIGINT) AS admissions,
       CASE WHEN r.population <> 0 THEN CAST(coalesce(c.n, 0) * 100000 AS DOUBLE) / r.population END AS rate
FROM residents r LEFT JOIN counts c ON c.uf = r.uf AND c.ref_year = r.ref_year"""

ADMISSIONS_CUBE_SQL = _WITH + _LOC_SQL + """
SELECT s.icd_category, s.faixa_etaria, s.sexo, l.uf,
       CAST(GROUPING(s.icd_category, s.faixa_etaria, s.sexo, l.uf) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS admissions
FROM study s LEFT JOIN loc l USING (municipality_code)
GROUP BY CUBE (s.icd_category, s.faixa_etaria, s.sexo, l.uf)"""

TOP_RESPIRATORY_DISEASES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, icd_category) AS INTEGER) AS rank,
       icd_category, CAST(count(*) AS BIGINT) AS admissions
FROM resp GROUP BY icd_category
ORDER BY admissions DESC, icd_category LIMIT 10"""

TOP_DISEASES_BY_REGION_SQL = _WITH + _LOC_SQL + """,
counts AS (
  SELECT l.region_name, r.icd_category, count(*) AS n
  FROM resp r LEFT JOIN loc l USING (municipality_code) GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY n DESC, icd_category) AS rk FROM counts
)
SELECT region_name, CAST(rk AS INTEGER) AS rank, icd_category, CAST(n AS BIGINT) AS admissions
FROM ranked WHERE rk <= 3"""

RESPIRATORY_MONTHLY_BY_REGION_SQL = _WITH + _LOC_SQL + """
SELECT strftime(r.admit_date, '%Y-%m') AS period, l.region_name, CAST(count(*) AS BIGINT) AS admissions
FROM resp r LEFT JOIN loc l USING (municipality_code) GROUP BY 1, 2"""

STAY_BY_AGE_BAND_SQL = _WITH + """
SELECT faixa_etaria, CAST(count(*) AS BIGINT) AS admissions, CAST(avg(stay_days) AS DOUBLE) AS avg_stay
FROM resp GROUP BY 1"""

IN_HOSPITAL_MORTALITY_SQL = _WITH + """
SELECT icd_category, CAST(count(*) AS BIGINT) AS admissions, CAST(count(death) AS BIGINT) AS with_flag,
       CAST(count(*) FILTER (WHERE death) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE death) AS DOUBLE) / nullif(count(death), 0) AS mortality
FROM resp GROUP BY 1"""

LATE_BILLING_LAG_SQL = _WITH + """
SELECT CAST((CAST(ANO_CMPT AS INTEGER) * 12 + CAST(MES_CMPT AS INTEGER))
            - (year(admit_date) * 12 + month(admit_date)) AS INTEGER) AS lag_months,
       CAST(count(*) AS BIGINT) AS admissions
FROM silver
WHERE admit_date IS NOT NULL AND regexp_matches(ANO_CMPT, '^[0-9]+$') AND regexp_matches(MES_CMPT, '^[0-9]+$')
GROUP BY 1"""

COST_BY_PROCEDURE_SQL = _WITH + """
SELECT procedure_code, CAST(year(admit_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS admissions,
       CAST(count(cost) AS BIGINT) AS costed, CAST(sum(cost) AS DECIMAL(24,2)) AS total_cost,
       CAST(sum(cost) AS DOUBLE) / nullif(count(cost), 0) AS avg_cost
FROM study GROUP BY 1, 2"""

STAY_CONSISTENCY_SQL = _WITH + """
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE discharge_date - admit_date = stay_days) AS BIGINT) AS matching,
       CAST(count(*) FILTER (WHERE discharge_date - admit_date <> stay_days) AS BIGINT) AS differing,
       CAST(count(*) FILTER (WHERE discharge_date - admit_date < 0) AS BIGINT) AS discharged_before_admission
FROM silver
WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL AND stay_days IS NOT NULL
GROUP BY 1"""

RESPIRATORY_SEASONALITY_SQL = _WITH + _LOC_SQL + """,
counts AS (
  SELECT l.region_name, CAST(month(r.admit_date) AS INTEGER) AS month, count(*) AS n
  FROM resp r LEFT JOIN loc l USING (municipality_code) GROUP BY 1, 2
)
SELECT region_name, month, CAST(n AS BIGINT) AS admissions,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY region_name) AS share
FROM counts"""
