"""Reports that estimate more than they count: expected admissions, steadied rates, outcome curves.

Each takes one grouped aggregation over the admissions; the estimates are then window functions over its few
rows (regions by months, towns by years, diseases by days), so they cost the same at any volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from respira.operators.metrics import PANDEMIC_START, RATE_PER, locality_lookup
from respira.operators.silver import (SILVER_SQL, STUDY_END, STUDY_START, filter_respiratory, silver_from_tables,
                                      study_from_tables)
from respira.sources.tables import read_table


def excess_admissions(study: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Respiratory admissions per region of residence and study month beside those expected from the months
    before the pandemic: ordinary least squares with a line over time and an effect of the calendar month.

    With a free effect per calendar month, the slope is that of admissions and month number after taking off
    their calendar month's means, so sums over each region's months give the fit."""
    counts = (filter_respiratory(study)
              .join(locality_lookup(municipalities).select("municipality_code", "region_name"), "municipality_code")
              .groupBy("region_name", F.year("admit_date").alias("year"), F.month("admit_date").alias("month"))
              .agg(F.count("*").alias("admissions")))
    months = (municipalities.select("region_name").distinct()
              .select("region_name", F.explode(F.sequence(F.lit(STUDY_START.year), F.lit(STUDY_END.year))).alias("year"))
              .select("region_name", "year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    series = months.join(counts, ["region_name", "year", "month"], "left").withColumns({
        "admissions": F.coalesce("admissions", F.lit(0)).cast("bigint"),
        "t": (F.col("year") - STUDY_START.year) * 12 + F.col("month"),
        "before": F.make_date("year", "month", F.lit(1)) < F.lit(PANDEMIC_START)})
    season, region = Window.partitionBy("region_name", "month"), Window.partitionBy("region_name")

    def usual(column: str):
        return F.avg(F.when(F.col("before"), F.col(column))).over(season)

    series = series.withColumns({"y0": usual("admissions"), "t0": usual("t")})
    dt = F.when(F.col("before"), F.col("t") - F.col("t0"))
    slope = F.sum(dt * (F.col("admissions") - F.col("y0"))).over(region) / F.sum(dt * dt).over(region)
    expected = F.col("y0") + slope * (F.col("t") - F.col("t0"))
    return series.withColumn("fit", expected).select(
        "region_name", "year", "month", "admissions", F.round("fit", 4).alias("expected"),
        F.round(F.col("admissions") - F.col("fit"), 4).alias("excess"))


def smoothed_admission_rate(admissions: DataFrame, municipalities: DataFrame, population: DataFrame) -> DataFrame:
    """Respiratory admissions per 100,000 residents by municipality and year, also drawn towards the rate of
    the state in that year: the fewer residents, the more.

    Empirical Bayes by moments: the spread of true rates in a state is the spread seen less what chance alone
    would give. Municipalities without residents get no rate and take no part in their state's."""
    counts = (filter_respiratory(admissions).groupBy("municipality_code", F.year("admit_date").alias("ref_year"))
              .agg(F.count("*").alias("admissions")))
    n, r, m, v = (F.col(c) for c in ("population", "r", "m", "v"))
    state = Window.partitionBy("uf", "ref_year")
    rows = (population.join(locality_lookup(municipalities).select("municipality_code", "uf"), "municipality_code")
            .join(counts, ["municipality_code", "ref_year"], "left")
            .withColumn("admissions", F.coalesce("admissions", F.lit(0)).cast("bigint"))
            .withColumn("r", F.when(n > 0, F.col("admissions") / n))
            .withColumns({"residents": F.sum(F.when(n > 0, n)).over(state), "towns": F.count("r").over(state)})
            .withColumn("m", F.sum(F.when(n > 0, F.col("admissions"))).over(state) / F.col("residents"))
            .withColumn("v", F.greatest(F.lit(0.0), F.sum(n * (r - m) * (r - m)).over(state) / F.col("residents")
                                        - m * F.col("towns") / F.col("residents"))))
    smoothed = F.when(m == 0, F.lit(0.0)).otherwise(m + (r - m) * v / (v + m / n))
    return rows.select("municipality_code", F.col("ref_year").cast("int").alias("ref_year"), "uf", "population",
                       "admissions", (r * RATE_PER).alias("rate"),
                       F.when(n > 0, smoothed * RATE_PER).alias("smoothed_rate"))


def stay_outcome_curves(study: DataFrame) -> DataFrame:
    """Share of respiratory patients who have died in hospital, or been discharged, by each day of stay, per
    disease: cumulative incidence with death and discharge competing.

    Patients who stay on after billing count as at risk up to that day, after which their outcome is unknown."""
    stays = filter_respiratory(study).filter("stay_days >= 0 and death is not null")
    left = ~F.col("death") & ~F.coalesce("stays_on", F.lit(False))
    days = stays.groupBy("icd_category", "stay_days").agg(
        F.count("*").alias("stays"), F.count_if("death").alias("deaths"), F.count_if(left).alias("discharges"))
    by_day = Window.partitionBy("icd_category").orderBy("stay_days")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("at_risk", F.sum("stays").over(later))
    remaining = 1 - (F.col("deaths") + F.col("discharges")) / F.col("at_risk")
    days = days.withColumn("remaining", F.coalesce(F.product(remaining).over(before), F.lit(1.0)))

    def share(outcome: str):
        return F.sum(F.col("remaining") * F.col(outcome) / F.col("at_risk")).over(by_day)

    return days.select("icd_category", "stay_days", "at_risk", "deaths", "discharges",
                       share("deaths").alias("death_share"), share("discharges").alias("discharge_share"))


def excess_admissions_job(spark: SparkSession, folder: str) -> DataFrame:
    study = study_from_tables(spark, folder, columns=("icd_category", "municipality_code"))
    return excess_admissions(study, read_table(spark, folder, "municipalities"))


def smoothed_admission_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_from_tables(spark, folder, columns=("admit_date", "icd_category", "municipality_code"))
    return smoothed_admission_rate(silver, read_table(spark, folder, "municipalities"),
                                   read_table(spark, folder, "population"))


def stay_outcome_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return stay_outcome_curves(study_from_tables(
        spark, folder, columns=("icd_category", "stay_days", "death", "stays_on")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

EXCESS_ADMISSIONS_SQL = "WITH " + SILVER_SQL + """,
loc AS (SELECT municipality_code, min(region_name) AS region_name FROM municipalities GROUP BY 1),
counts AS (
  SELECT region_name, year(admit_date) AS year, month(admit_date) AS month, count(*) AS n
  FROM resp JOIN loc USING (municipality_code) GROUP BY ALL
),
series AS (
  SELECT r.region_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, coalesce(n, 0) AS admissions,
         (y - 2015) * 12 + m AS t
  FROM (SELECT DISTINCT region_name FROM municipalities) r CROSS JOIN range(2015, 2025) a(y)
  CROSS JOIN range(1, 13) b(m)
  LEFT JOIN counts c ON c.region_name = r.region_name AND c.year = y AND c.month = m
),
usual AS (
  SELECT region_name, month, avg(admissions) AS y0, avg(t) AS t0 FROM series WHERE t <= 62 GROUP BY ALL
),
slope AS (
  SELECT region_name, sum((t - t0) * (admissions - y0)) / sum((t - t0) ** 2) AS b
  FROM series JOIN usual USING (region_name, month) WHERE t <= 62 GROUP BY ALL
)
SELECT region_name, year, month, admissions, round(y0 + b * (t - t0), 4) AS expected,
       round(admissions - (y0 + b * (t - t0)), 4) AS excess
FROM series JOIN usual USING (region_name, month) JOIN slope USING (region_name)"""

SMOOTHED_ADMISSION_RATE_SQL = "WITH " + SILVER_SQL + """,
loc AS (SELECT municipality_code, min(uf) AS uf FROM municipalities GROUP BY 1),
counts AS (
  SELECT municipality_code, year(admit_date) AS ref_year, count(*) AS c FROM silver
  WHERE icd_category LIKE 'J%' GROUP BY ALL
),
base AS (
  SELECT p.municipality_code, p.ref_year, uf, population AS n, coalesce(c, 0) AS c
  FROM population p JOIN loc USING (municipality_code) LEFT JOIN counts USING (municipality_code, ref_year)
),
mean AS (
  SELECT uf, ref_year, count(*) AS k, sum(n) AS total, sum(c) / sum(n) AS m FROM base WHERE n > 0 GROUP BY ALL
),
spread AS (
  SELECT uf, ref_year, any_value(m) AS m,
         greatest(0, sum(n * (c / n - m) ** 2) / any_value(total) - any_value(m * k / total)) AS v
  FROM base JOIN mean USING (uf, ref_year) WHERE n > 0 GROUP BY ALL
)
SELECT municipality_code, ref_year, uf, n AS population, c AS admissions,
       CASE WHEN n > 0 THEN 100000 * (c / n) END AS rate,
       CASE WHEN n > 0 THEN 100000 * CASE WHEN m = 0 THEN 0 ELSE m + (c / n - m) * v / (v + m / n) END END AS smoothed_rate
FROM base LEFT JOIN spread USING (uf, ref_year)"""

STAY_OUTCOME_CURVES_SQL = "WITH " + SILVER_SQL + """,
stays AS (
  SELECT icd_category, stay_days, death, NOT death AND NOT coalesce(trim(COBRANCA) LIKE '2%', false) AS discharged
  FROM resp JOIN cur USING (file_id, SEQUENCIA) WHERE stay_days >= 0 AND death IS NOT NULL
),
days AS (
  SELECT icd_category, stay_days, count(*) AS n, count(*) FILTER (death) AS deaths,
         count(*) FILTER (discharged) AS discharges
  FROM stays GROUP BY ALL
),
risk AS (
  SELECT d.icd_category, d.stay_days, d.deaths, d.discharges, sum(e.n) AS at_risk
  FROM days d JOIN days e ON d.icd_category = e.icd_category AND e.stay_days >= d.stay_days GROUP BY ALL
),
alive AS (
  SELECT r.*, coalesce((SELECT product(1 - (u.deaths + u.discharges) / u.at_risk) FROM risk u
                        WHERE u.icd_category = r.icd_category AND u.stay_days < r.stay_days), 1) AS s
  FROM risk r
)
SELECT a.icd_category, a.stay_days, CAST(a.at_risk AS BIGINT) AS at_risk, a.deaths, a.discharges,
       sum(u.s * u.deaths / u.at_risk) AS death_share, sum(u.s * u.discharges / u.at_risk) AS discharge_share
FROM alive a JOIN alive u ON u.icd_category = a.icd_category AND u.stay_days <= a.stay_days GROUP BY ALL"""
