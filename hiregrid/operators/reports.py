"""Demand, salary and hiring reports over the stored postings and pairs.

Conventions shared by all reports:

* Skill reports join pairs to postings on posting_id (inner), so orphan
  pairs drop out; "postings" always counts distinct posting ids.
* NaN salaries count as NULL; inverted ranges stay in.
* NULL grouping values form groups of their own.
* Ties in rankings go to the lower name in binary order.

Each report projects only the columns it needs before joining, and every
count is a partial (map-side) aggregate, so a company or city holding a
large share of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import iso_utc_text, previous_week, week_start
from .arrivals import POSTING_COLUMNS
from .quality import valid_salary

ID = "posting_id"
QUARTILES = [0.25, 0.5, 0.75]
WHITESPACE_RUN = r"[\s\p{Z}\x1c-\x1f\x85]+"


def _distinct(c: str = ID) -> Column:
    return F.countDistinct(F.col(c))


def skill_rows(pairs: DataFrame, postings: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (posting_id, skill) pairs that have a posting, with the
    requested posting attributes (one row per postings row)."""
    distinct_pairs = pairs.select(ID, "skill").distinct()
    return distinct_pairs.join(postings.select(ID, *attrs), ID, "inner")


# -- exports --------------------------------------------------------------------

def skill_counts(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Per skill: distinct postings and joined rows per title bucket, most
    demanded first.  Bucket columns count joined rows, so repeated pairs or
    repeated postings rows count each time."""
    joined = pairs.select(ID, "skill").join(postings.select(ID, "title_bucket"), ID, "inner")
    return (joined.groupBy("skill").agg(
        _distinct().alias("posting_count"),
        F.count_if(F.col("title_bucket") == "data analyst").alias("data_analyst_count"),
        F.count_if(F.col("title_bucket") == "business analyst").alias("business_analyst_count"),
    ).orderBy(F.desc("posting_count"), F.asc("skill")))


FLAT_COLUMNS = ["posting_id", "title", "company", "location", "salary_min", "salary_max",
                "currency", "category", "contract_type", "created_date", "pulled_at",
                "title_bucket", "city_query", "redirect_url", "skills"]


def postings_flat(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per postings row without description, with its distinct
    skills in binary order joined by '|' (NULL when none), newest first.

    Pairs are reduced to one short string per posting before the join, so
    the wide posting rows are never aggregated.
    """
    skills = (pairs.select(ID, "skill").distinct()
              .groupBy(ID).agg(F.array_join(F.array_sort(F.collect_list("skill")), "|")
                               .alias("skills")))
    flat = postings.select(*[c for c in POSTING_COLUMNS if c != "description"]).join(
        skills, ID, "left")
    return (flat.orderBy(F.desc("pulled_at"), F.asc(ID))
            .withColumn("pulled_at", iso_utc_text(F.col("pulled_at")))
            .select(*FLAT_COLUMNS))


# -- dashboard datasets ------------------------------------------------------------

def skill_demand(pairs: DataFrame) -> DataFrame:
    """Distinct postings per skill from the pair table alone (orphans count)."""
    return pairs.groupBy("skill").agg(_distinct().alias("postings"))


def _salary_block(prefix: str, col: str) -> list[Column]:
    v = valid_salary(col)
    q = F.percentile(v, F.array(*[F.lit(x) for x in QUARTILES]))
    return [
        F.count(v).alias(f"{prefix}_count"),
        F.min(v).alias(f"{prefix}_lo"),
        q.alias(f"_{prefix}_q"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.max(v).alias(f"{prefix}_hi"),
    ]


def _salary_columns(prefix: str) -> list[Column]:
    q = F.col(f"_{prefix}_q")
    return [F.col(f"{prefix}_count"), F.col(f"{prefix}_lo"),
            q.getItem(0).alias(f"{prefix}_p25"), q.getItem(1).alias(f"{prefix}_p50"),
            q.getItem(2).alias(f"{prefix}_p75"), F.col(f"{prefix}_mean"), F.col(f"{prefix}_hi")]


def salary_stats(postings: DataFrame, keys: list[str]) -> DataFrame:
    """Count, min, quartiles (linear interpolation), mean and max of both
    salary bounds per group.  Exact percentiles keep one counter per distinct
    salary value per group, which stays small because pay is quoted in round
    figures; see approx_salary_quantiles for unbounded value sets."""
    agg = postings.groupBy(*keys).agg(*_salary_block("min", "salary_min"),
                                      *_salary_block("max", "salary_max"))
    return agg.select(*keys, *_salary_columns("min"), *_salary_columns("max"))


def postings_by_bucket(postings: DataFrame) -> DataFrame:
    """Distinct postings per title bucket and the share of all distinct ids."""
    total = postings.agg(_distinct()).scalar()
    return (postings.groupBy("title_bucket").agg(_distinct().alias("postings"))
            .withColumn("share", F.col("postings") / total))


def _ranked(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_companies(postings: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with most distinct postings (NULL company left out)."""
    counts = (postings.filter(F.col("company").isNotNull())
              .groupBy("company").agg(_distinct().alias("postings")))
    top = counts.orderBy(F.desc("postings"), F.asc("company")).limit(k)
    # At most k rows remain, so numbering them in one window is free.
    return _ranked(top, [], [F.desc("postings"), F.asc("company")], k).select(
        "rank", "company", "postings")


def top_companies_per_city(postings: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with most distinct postings in each query city."""
    counts = (postings.filter(F.col("company").isNotNull())
              .groupBy("city_query", "company").agg(_distinct().alias("postings")))
    return _ranked(counts, ["city_query"], [F.desc("postings"), F.asc("company")], k).select(
        "city_query", "rank", "company", "postings")


# -- weekly trends -------------------------------------------------------------------

def _with_previous_week(df: DataFrame, part: list[str], value_cols: list[str]) -> DataFrame:
    """Add ``_prev_<col>`` holding the value of the immediately preceding
    calendar week of the same group (NULL after a gap or at the start)."""
    w = Window.partitionBy(*part).orderBy("week")
    prev_week = F.lag("week").over(w)
    out = df
    for c in value_cols:
        out = out.withColumn(f"_prev_{c}", F.when(prev_week == previous_week(F.col("week")),
                                                  F.lag(c).over(w)))
    return out


def weekly_skill_trend(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct postings per skill and week of first sighting, the change
    from the previous calendar week and whether four runs are stored."""
    weekly = (pairs.select(ID, "skill")
              .join(postings.select(ID, week_start(F.col("pulled_at")).alias("week")), ID)
              .groupBy("skill", "week").agg(_distinct().alias("postings")))
    runs = postings.agg(F.countDistinct("pulled_at")).scalar()
    out = _with_previous_week(weekly, ["skill"], ["postings"])
    return out.select("skill", "week", "postings",
                      (F.col("postings") - F.col("_prev_postings")).alias("change"),
                      (runs >= 4).alias("mature"))


def weekly_salary_trend(postings: DataFrame) -> DataFrame:
    """Mean salaries per title bucket and week, with the week-on-week change
    of the mean minimum."""
    weekly = (postings.withColumn("week", week_start(F.col("pulled_at")))
              .groupBy("title_bucket", "week").agg(
                  _distinct().alias("postings"),
                  F.avg(valid_salary("salary_min")).alias("mean_min"),
                  F.avg(valid_salary("salary_max")).alias("mean_max")))
    out = _with_previous_week(weekly, ["title_bucket"], ["mean_min"])
    return out.select("title_bucket", "week", "postings", "mean_min", "mean_max",
                      (F.col("mean_min") - F.col("_prev_mean_min")).alias("change_mean_min"))


def weekly_company_trend(postings: DataFrame) -> DataFrame:
    """Distinct postings per company and week, with the week-on-week change."""
    weekly = (postings.filter(F.col("company").isNotNull())
              .withColumn("week", week_start(F.col("pulled_at")))
              .groupBy("company", "week").agg(_distinct().alias("postings")))
    out = _with_previous_week(weekly, ["company"], ["postings"])
    return out.select("company", "week", "postings",
                      (F.col("postings") - F.col("_prev_postings")).alias("change"))


def skill_rank_change(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Each skill's weekly demand rank and its change from the previous week."""
    weekly = (pairs.select(ID, "skill")
              .join(postings.select(ID, week_start(F.col("pulled_at")).alias("week")), ID)
              .groupBy("skill", "week").agg(_distinct().alias("postings")))
    ranked = weekly.withColumn("rank", F.row_number().over(
        Window.partitionBy("week").orderBy(F.desc("postings"), F.asc("skill"))).cast("int"))
    out = _with_previous_week(ranked, ["skill"], ["rank"])
    return out.select("skill", "week", "postings", "rank",
                      F.col("_prev_rank").cast("int").alias("prev_rank"),
                      (F.col("_prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def new_postings_per_week(table: DataFrame) -> DataFrame:
    """Ids first seen per week, title bucket and city.

    ``table`` holds postings rows with an ``_order`` struct that sorts a
    posting's rows by first sighting; the first row gives the tags.
    """
    first = table.groupBy(ID).agg(F.min("_order").alias("_first"))
    return (first.select(week_start(F.col("_first.pulled_at")).alias("week"),
                         F.col("_first.title_bucket").alias("title_bucket"),
                         F.col("_first.city_query").alias("city_query"))
            .groupBy("week", "title_bucket", "city_query").agg(F.count(F.lit(1)).alias("postings")))


# -- skill mix -----------------------------------------------------------------------

def skill_cooccurrence(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Pairs of different skills asked for in the same posting, with lift.

    The self-join is on posting_id over distinct (posting, skill) rows, so
    each posting contributes at most s*(s-1)/2 rows for its s skills; s is
    bounded by the size of the skill vocabulary, not by the data.
    """
    held = pairs.select(ID, "skill").distinct().join(postings.select(ID), ID, "left_semi")
    a = held.select(ID, F.col("skill").alias("skill_a"))
    b = held.select(ID, F.col("skill").alias("skill_b"))
    together = (a.join(b, ID).filter(F.col("skill_a") < F.col("skill_b"))
                .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings")))
    per_skill = held.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(_distinct()).scalar()
    na = per_skill.select(F.col("skill").alias("skill_a"), F.col("n").alias("na"))
    nb = per_skill.select(F.col("skill").alias("skill_b"), F.col("n").alias("nb"))
    return (together.join(na, "skill_a").join(nb, "skill_b")
            .select("skill_a", "skill_b", "postings",
                    (F.col("postings") * total / (F.col("na") * F.col("nb"))).cast("double")
                    .alias("lift")))


def skill_share_by_bucket(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Share of each bucket's postings that ask for each skill."""
    per = (skill_rows(pairs, postings, "title_bucket")
           .groupBy("title_bucket", "skill").agg(_distinct().alias("postings")))
    buckets = postings.groupBy("title_bucket").agg(_distinct().alias("bucket_postings"))
    joined = per.join(buckets, per["title_bucket"].eqNullSafe(buckets["title_bucket"]))
    return joined.select(per["title_bucket"], "skill", "postings", "bucket_postings",
                         (F.col("postings") / F.col("bucket_postings")).alias("share"))


def salary_by_skill(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Salary count, median and mean of the postings asking for each skill."""
    rows = skill_rows(pairs, postings, "salary_min", "salary_max")
    lo, hi = valid_salary("salary_min"), valid_salary("salary_max")
    return rows.groupBy("skill").agg(
        _distinct().alias("postings"),
        F.count(lo).alias("min_count"), F.percentile(lo, F.lit(0.5)).alias("min_median"),
        F.avg(lo).alias("min_mean"),
        F.count(hi).alias("max_count"), F.percentile(hi, F.lit(0.5)).alias("max_median"),
        F.avg(hi).alias("max_mean"))


def skill_salary_premium(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Per bucket and skill, how much higher the mean upper salary is with
    the skill than without it.  'Without' figures are bucket totals minus
    'with' totals, so no posting is joined to the skills it lacks.

    The totals are decimals: differences of floating-point sums would leave a
    rest where nothing is left.  Salaries of 10^20 and more count as infinite."""
    paid = postings.select(ID, "title_bucket", valid_salary("salary_max").alias("pay")).filter(
        F.col("pay").isNotNull())
    huge = F.abs("pay") >= 1e20
    sums = [F.count(F.lit(1)).alias("n"), F.count_if(huge).alias("huge"),
            F.coalesce(F.sum(F.when(~huge, F.col("pay")).cast("decimal(38, 12)")), F.lit(0)).alias("sum")]
    totals = paid.groupBy("title_bucket").agg(F.struct(*sums).alias("all"))
    with_skill = (pairs.select(ID, "skill").distinct().join(paid, ID)
                  .groupBy("title_bucket", "skill").agg(F.struct(*sums).alias("own")))
    joined = with_skill.join(totals, with_skill["title_bucket"].eqNullSafe(totals["title_bucket"]))

    def mean(total: Column, n: Column, beyond: Column) -> Column:
        return F.when(beyond > 0, F.lit(float("inf"))).when(n > 0, total.cast("double") / n)

    without_n = F.col("all.n") - F.col("own.n")
    out = joined.select(with_skill["title_bucket"], "skill", F.col("own.n").alias("with_n"),
                        mean(F.col("own.sum"), F.col("own.n"), F.col("own.huge")).alias("with_mean"),
                        without_n.alias("without_n"),
                        mean(F.col("all.sum") - F.col("own.sum"), without_n,
                             F.col("all.huge") - F.col("own.huge")).alias("without_mean"))
    premium = F.when(F.col("without_mean").isNotNull() & (F.col("without_mean") != 0),
                     F.col("with_mean") / F.col("without_mean") - 1)
    return out.withColumn("premium", premium)


def skill_pair_trend(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct postings that ask for both of two skills, by week of first
    sighting, and the change from the previous calendar week.

    The self-join is on posting and week over distinct rows, so a posting
    gives at most one row for each two of its skills."""
    weeks = postings.filter(F.col("pulled_at").isNotNull()).select(ID, week_start(F.col("pulled_at")).alias("week"))
    held = pairs.select(ID, "skill").join(weeks, ID).distinct()
    both = (held.withColumnRenamed("skill", "skill_a").join(held.withColumnRenamed("skill", "skill_b"), [ID, "week"])
            .filter(F.col("skill_a") < F.col("skill_b")))
    weekly = both.groupBy("skill_a", "skill_b", "week").agg(F.count(F.lit(1)).alias("postings"))
    out = _with_previous_week(weekly, ["skill_a", "skill_b"], ["postings"])
    return out.select("skill_a", "skill_b", "week", "postings",
                      (F.col("postings") - F.col("_prev_postings")).alias("change"))


def company_skill_profile(pairs: DataFrame, postings: DataFrame, k: int = 5) -> DataFrame:
    """For each company, its k most asked-for skills."""
    per = (skill_rows(pairs, postings, "company").filter(F.col("company").isNotNull())
           .groupBy("company", "skill").agg(_distinct().alias("postings")))
    ranked = _ranked(per, ["company"], [F.desc("postings"), F.asc("skill")], k)
    sizes = (postings.filter(F.col("company").isNotNull())
             .groupBy("company").agg(_distinct().alias("company_postings")))
    return ranked.join(sizes, "company").select("company", "rank", "skill", "postings",
                                                "company_postings")


def top_skills_per_city(pairs: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """The k most demanded skills in each query city."""
    per = (skill_rows(pairs, postings, "city_query")
           .groupBy("city_query", "skill").agg(_distinct().alias("postings")))
    return _ranked(per, ["city_query"], [F.desc("postings"), F.asc("skill")], k).select(
        "city_query", "rank", "skill", "postings")


def skill_demand_by_city(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct postings per city and skill, split by the two analyst buckets."""
    rows = skill_rows(pairs, postings, "city_query", "title_bucket")
    return rows.groupBy("city_query", "skill").agg(
        _distinct().alias("postings"),
        F.countDistinct(F.when(F.col("title_bucket") == "data analyst", F.col(ID)))
        .alias("data_analyst"),
        F.countDistinct(F.when(F.col("title_bucket") == "business analyst", F.col(ID)))
        .alias("business_analyst"))


def postings_by_category(postings: DataFrame) -> DataFrame:
    """Distinct postings per bucket, category and contract type."""
    return postings.groupBy("title_bucket", "category", "contract_type").agg(
        _distinct().alias("postings"))


def contract_type_mix(postings: DataFrame) -> DataFrame:
    """Distinct postings and mean upper salary per bucket, city and contract type."""
    return postings.groupBy("title_bucket", "city_query", "contract_type").agg(
        _distinct().alias("postings"), F.avg(valid_salary("salary_max")).alias("mean_max"))


def company_name_variants(postings: DataFrame) -> DataFrame:
    """Company names equal after trimming, collapsing white space and
    lower-casing, listed when one normal form has several raw spellings."""
    edge = r"^" + WHITESPACE_RUN + r"|" + WHITESPACE_RUN + r"$"
    normal = F.lower(F.regexp_replace(F.regexp_replace(F.col("company"), edge, ""),
                                      WHITESPACE_RUN, " "))
    named = postings.filter(F.col("company").isNotNull()).select(
        ID, "company", normal.alias("normal_name"))
    return (named.groupBy("normal_name").agg(
        F.array_sort(F.collect_set("company")).alias("variants"),
        _distinct().alias("postings"))
        .filter(F.size("variants") >= 2))


def skill_pairs_per_run(tagged: DataFrame) -> DataFrame:
    """Per run and skill: how many of the postings the run added ask for the
    skill, and their share of the run's added postings.  ``tagged`` holds
    one row per added posting with its run_id and skills array."""
    per_run = tagged.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_postings"))
    per_skill = (tagged.select("run_id", ID, F.explode("skills").alias("skill"))
                 .groupBy("run_id", "skill").agg(F.count(F.lit(1)).alias("postings")))
    return (per_skill.join(per_run, "run_id")
            .select("run_id", "skill", "postings", "run_postings",
                    (F.col("postings") / F.col("run_postings")).alias("share")))


def salary_band_drift(postings: DataFrame) -> DataFrame:
    """Per title bucket, city and week of first sighting: the quartiles of
    the upper salary of the postings first seen that week, and the change of
    the median from the immediately preceding calendar week."""
    pay = valid_salary("salary_max")
    weekly = (postings.withColumn("week", week_start(F.col("pulled_at")))
              .groupBy("title_bucket", "city_query", "week").agg(
                  _distinct().alias("postings"), F.count(pay).alias("priced"),
                  F.percentile(pay, F.array(*[F.lit(x) for x in QUARTILES])).alias("_q"))
              .select("title_bucket", "city_query", "week", "postings", "priced",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75")))
    out = _with_previous_week(weekly, ["title_bucket", "city_query"], ["p50"])
    return out.select("title_bucket", "city_query", "week", "postings", "priced", "p25", "p50",
                      "p75", (F.col("p50") - F.col("_prev_p50")).alias("change_p50"))


# Company size bands by distinct postings: (name, lowest count) in ascending order.
COMPANY_SIZE_BANDS = [("small", 1), ("medium", 10), ("large", 100)]


def skill_demand_by_company_size(pairs: DataFrame, postings: DataFrame,
                                 bands: list[tuple[str, int]] = COMPANY_SIZE_BANDS) -> DataFrame:
    """Distinct postings and hiring companies per company size band and
    skill; a company's band comes from its distinct postings (NULL company
    left out)."""
    named = postings.filter(F.col("company").isNotNull())
    sizes = named.groupBy("company").agg(_distinct().alias("_size"))
    band = F.lit(None).cast("string")
    for name, low in bands:
        band = F.when(F.col("_size") >= low, F.lit(name)).otherwise(band)
    banded = sizes.select("company", band.alias("size_band"))
    rows = skill_rows(pairs, named, "company").join(banded, "company")
    return rows.groupBy("size_band", "skill").agg(
        _distinct().alias("postings"), F.countDistinct("company").alias("companies"))
