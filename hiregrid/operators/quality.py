"""Post-load quality checks and their combined report.

Only a repeated posting id can fail validation; inverted salaries and
malformed records in the latest run are warnings, counts are information.
Every check reduces to a handful of rows before anything reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .metrics import RUN_LOG_COLUMNS

ID = "posting_id"
SAMPLE_SIZE = 10


def valid_salary(c: str):
    """The salary column with NaN read as NULL."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def duplicate_keys(postings: DataFrame) -> DataFrame:
    """Posting ids stored in more than one row, with their row counts."""
    return (postings.groupBy(ID).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def salary_violations(postings: DataFrame) -> DataFrame:
    """Rows whose minimum salary exceeds the maximum (both present, not NaN)."""
    lo, hi = valid_salary("salary_min"), valid_salary("salary_max")
    return (postings.filter(lo.isNotNull() & hi.isNotNull() & (lo > hi))
            .select(ID, "salary_min", "salary_max", "title_bucket", "city_query"))


def offender_sample(checks: dict[str, DataFrame], size: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``size`` offenders per check, lowest posting_id first, with the
    check's total and the remainder not shown.

    The per-check numbering keeps only ``size`` rows per task before the
    shuffle (a group limit), so a check with millions of offenders moves
    only a few rows.
    """
    frames = [df.select(F.lit(name).alias("check_name"), ID) for name, df in checks.items()]
    offenders = frames[0]
    for f in frames[1:]:
        offenders = offenders.unionByName(f)
    totals = offenders.groupBy("check_name").agg(F.count(F.lit(1)).alias("total"))
    order = Window.partitionBy("check_name").orderBy(ID)
    top = offenders.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= size)
    shown = F.least(F.col("total"), F.lit(size).cast("bigint"))
    return (top.join(totals, "check_name")
            .select("check_name", F.col("n").cast("int").alias("n"), ID, "total",
                    (F.col("total") - shown).alias("remainder")))


def table_counts(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: postings rows, pair rows and distinct skills."""
    spark = postings.sparkSession
    return spark.range(1).select(
        postings.agg(F.count(F.lit(1))).scalar().alias("postings"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("pairs"),
        pairs.agg(F.countDistinct("skill")).scalar().alias("skills"),
    )


def _last(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.desc("run_timestamp"), F.desc("run_id")).limit(1)


def latest_run(runs: DataFrame) -> DataFrame:
    """The run-log row with the greatest run_timestamp (no row without runs)."""
    return _last(runs).select("run_id", *RUN_LOG_COLUMNS)


def latest_run_health(runs: DataFrame) -> DataFrame:
    """Exactly one finding: WARN when the latest run skipped malformed
    records, PASS otherwise, INFO when there is no run."""
    last = _last(runs)
    one = last.agg(
        F.count(F.lit(1)).alias("_runs"),
        F.max("malformed_skipped").alias("malformed"),
        F.max("actual_api_calls").alias("calls"),
        F.max("pagination_warnings").alias("warnings"),
    )
    status = (F.when(F.col("_runs") == 0, F.lit("INFO"))
              .when(F.col("malformed") > 0, F.lit("WARN")).otherwise(F.lit("PASS")))
    return one.select(status.alias("status"), "malformed", "calls", "warnings")


def validation_facts(postings: DataFrame, pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row with every number the validation needs, each computed once:
    repeated ids, salary violations, the latest run's counters (NULL when no
    run is logged) and the table counts."""
    spark: SparkSession = postings.sparkSession
    last = _last(runs)
    return spark.range(1).select(
        duplicate_keys(postings).agg(F.count(F.lit(1))).scalar().alias("duplicate_ids"),
        salary_violations(postings).agg(F.count(F.lit(1))).scalar().alias("salary_warnings"),
        last.agg(F.count(F.lit(1))).scalar().alias("runs_logged"),
        last.agg(F.max("malformed_skipped")).scalar().alias("latest_malformed"),
        last.agg(F.max("actual_api_calls")).scalar().alias("latest_calls"),
        last.agg(F.max("pagination_warnings")).scalar().alias("latest_warnings"),
        postings.agg(F.count(F.lit(1))).scalar().alias("postings"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("pairs"),
        pairs.agg(F.countDistinct("skill")).scalar().alias("skills"),
    )


def findings_from_facts(facts: DataFrame) -> DataFrame:
    """The four findings and the verdict from :func:`validation_facts`."""
    latest_status = (F.when(F.col("runs_logged") == 0, F.lit("INFO"))
                     .when(F.col("latest_malformed") > 0, F.lit("WARN")).otherwise(F.lit("PASS")))
    rows = [
        facts.select(F.lit(1).alias("check_no"), F.lit("duplicate_keys").alias("check_name"),
                     F.when(F.col("duplicate_ids") > 0, "FAIL").otherwise("PASS").alias("status"),
                     F.col("duplicate_ids").alias("observed"),
                     F.format_string("%d posting ids stored more than once", "duplicate_ids")
                     .alias("detail"), F.col("duplicate_ids").alias("_dups")),
        facts.select(F.lit(2).alias("check_no"), F.lit("salary_order").alias("check_name"),
                     F.when(F.col("salary_warnings") > 0, "WARN").otherwise("PASS").alias("status"),
                     F.col("salary_warnings").alias("observed"),
                     F.format_string("%d rows with salary_min > salary_max", "salary_warnings")
                     .alias("detail"), F.col("duplicate_ids").alias("_dups")),
        facts.select(F.lit(3).alias("check_no"), F.lit("latest_run").alias("check_name"),
                     latest_status.alias("status"), F.col("latest_malformed").alias("observed"),
                     F.when(F.col("runs_logged") == 0, F.lit("no runs logged")).otherwise(
                         F.format_string("malformed %d, api calls %d, pagination warnings %d",
                                         "latest_malformed", "latest_calls", "latest_warnings"))
                     .alias("detail"), F.col("duplicate_ids").alias("_dups")),
        facts.select(F.lit(4).alias("check_no"), F.lit("table_counts").alias("check_name"),
                     F.lit("INFO").alias("status"), F.col("postings").alias("observed"),
                     F.format_string("postings %d, skill pairs %d, skills %d",
                                     "postings", "pairs", "skills").alias("detail"),
                     F.col("duplicate_ids").alias("_dups")),
    ]
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    # Only repeated keys fail the validation, so every row carries the count.
    verdict = F.when(F.col("_dups") > 0, "failed").otherwise("passed")
    return report.select(F.col("check_no").cast("int"), "check_name", "status",
                         F.col("observed").cast("bigint"), "detail", verdict.alias("verdict"))


def validation_report(postings: DataFrame, pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Four findings (keys, salary order, latest run, table counts) and a
    verdict that fails only on repeated keys."""
    return findings_from_facts(validation_facts(postings, pairs, runs))


def summary_from_facts(facts: DataFrame) -> DataFrame:
    """The one-row validation summary from :func:`validation_facts`."""
    verdict = F.when(F.col("duplicate_ids") > 0, "failed").otherwise("passed")
    return facts.select(verdict.alias("verdict"), "duplicate_ids", "salary_warnings",
                        "latest_malformed", "postings", "pairs", "skills")


def validate_skill_terms(skill_terms: DataFrame) -> DataFrame:
    """Problems of a skill dictionary: no forms, blank forms, a form listed
    twice for one skill, a form shared by several skills (case ignored)."""
    no_forms = (skill_terms.filter(F.col("forms").isNull() | (F.size("forms") == 0))
                .select("skill", F.lit("no_forms").alias("issue"),
                        F.lit(None).cast("string").alias("form")))
    forms = skill_terms.select("skill", F.explode("forms").alias("raw"))
    blank = F.col("raw").isNull() | (F.regexp_replace("raw", r"[\s\p{Z}\x1c-\x1f\x85]", "") == "")
    empty = forms.filter(blank).select("skill", F.lit("empty_form").alias("issue"),
                                       F.lower("raw").alias("form"))
    named = forms.filter(~blank).select("skill", F.lower("raw").alias("form"))
    repeated = (named.groupBy("skill", "form").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .select("skill", F.lit("repeated_form").alias("issue"), "form"))
    sharing = (named.groupBy("form").agg(F.countDistinct("skill").alias("n"))
               .filter(F.col("n") > 1).select("form"))
    shared = (named.join(sharing, "form").select("skill", F.lit("shared_form").alias("issue"),
                                                 "form"))
    return no_forms.unionByName(empty).unionByName(repeated).unionByName(shared).distinct()
