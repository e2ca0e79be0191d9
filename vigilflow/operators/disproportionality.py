"""Disproportionality statistics of drugs against symptoms and fatal outcomes.

For a drug and a symptom the 2x2 table is: a = reports of the drug mentioning
the symptom, b = other reports of the drug, c = reports of other drugs with the
symptom, d = the rest. Only three aggregates are needed, each with map-side
combining: counts per (drug, symptom), per drug and per symptom; b, c and d
follow by subtraction from the table total N, read as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.functions.dates import utc_date
from vigilflow.functions.text import symptom_set


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def drug_symptom_table(events: DataFrame, min_a: int = 1) -> DataFrame:
    """Counts a, b, c, d and N per (drug_id, term) with at least ``min_a`` co-reports."""
    rows = events.where(F.col("drug_id").isNotNull()).select("drug_id", symptom_set(F.col("symptoms")).alias("s"))
    n_total = rows.select(F.count(F.lit(1))).scalar()
    mentions = rows.select("drug_id", F.explode("s").alias("term"))
    pair = mentions.groupBy("drug_id", "term").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_a)
    per_drug = rows.groupBy("drug_id").agg(F.count(F.lit(1)).alias("n_drug"))
    per_term = mentions.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    t = pair.join(per_drug, "drug_id").join(per_term, "term")
    return t.select("drug_id", "term", "a", (F.col("n_drug") - F.col("a")).alias("b"),
                    (F.col("n_term") - F.col("a")).alias("c"),
                    (n_total - F.col("n_drug") - F.col("n_term") + F.col("a")).alias("d"),
                    n_total.alias("n"))


def _prr_and_chi_square() -> tuple[Column, Column]:
    """Proportional reporting ratio and chi-square (no continuity correction) of columns a, b, c, d and n."""
    a, b, c, d, n = (F.col(x).cast("double") for x in "abcdn")
    return (_ratio(a / (a + b), _ratio(c, c + d)),
            _ratio(n * (a * d - b * c) * (a * d - b * c), (a + b) * (c + d) * (a + c) * (b + d)))


def drug_symptom_prr(events: DataFrame, min_a: int = 3) -> DataFrame:
    """Proportional reporting ratio, reporting odds ratio and chi-square (no continuity correction)."""
    t = drug_symptom_table(events, min_a)
    prr, chi = _prr_and_chi_square()
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ror = _ratio(a * d, b * c)
    out = t.select("drug_id", "term", "a", "b", "c", "d", prr.alias("prr"), ror.alias("ror"),
                   chi.alias("chi_square"))
    return out.withColumn("signal", F.coalesce((F.col("prr") >= 2) & (F.col("chi_square") >= 4), F.lit(False)))


def _so_far(rows: DataFrame, keys: list[str], name: str, last: Column) -> DataFrame:
    """Rows per key received by the end of each quarter, from the key's first quarter to ``last``."""
    by_quarter = Window.partitionBy(*keys).orderBy("quarter")
    return (rows.groupBy(*keys, "quarter").agg(F.count("*").alias("rows"))
            .select(*keys, F.sum("rows").over(by_quarter).alias(name),
                    F.sequence("quarter", F.coalesce(F.lead("quarter").over(by_quarter) - 1, last)).alias("quarters"))
            .select(*keys, name, F.explode("quarters").alias("quarter")))


def disproportionality_onset(events: DataFrame, min_a: int = 3) -> DataFrame:
    """The quarter in which each drug and symptom first signalled as reports came in, and whether they still do.

    Reports are counted per quarter of arrival; running sums of these few counts
    give each quarter's table, in which other drugs and symptoms have grown too.
    """
    day = utc_date(F.col("received_at"))
    rows = events.where("drug_id IS NOT NULL").select(
        "drug_id", (F.year(day) * 4 + F.quarter(day) - 1).alias("quarter"), symptom_set(F.col("symptoms")).alias("s"))
    last = rows.select(F.max("quarter")).scalar()
    mentions = rows.select("drug_id", "quarter", F.explode("s").alias("term"))
    table = (_so_far(mentions, ["drug_id", "term"], "a", last).where(F.col("a") >= min_a)
             .join(_so_far(rows, ["drug_id"], "n_drug", last), ["drug_id", "quarter"])
             .join(_so_far(mentions, ["term"], "n_term", last), ["term", "quarter"])
             .join(_so_far(rows.withColumn("all", F.lit(0)), ["all"], "n", last), "quarter"))
    prr, chi = _prr_and_chi_square()
    signals = (table.select("drug_id", "term", "quarter", "a", (F.col("n_drug") - F.col("a")).alias("b"),
                            (F.col("n_term") - F.col("a")).alias("c"),
                            (F.col("n") - F.col("n_drug") - F.col("n_term") + F.col("a")).alias("d"), "n")
               .withColumn("prr", prr).withColumn("chi_square", chi).where("prr >= 2 AND chi_square >= 4"))
    onset = signals.groupBy("drug_id", "term").agg(
        F.min_by(F.struct("quarter", "a", "prr", "chi_square"), "quarter").alias("first"), F.max("quarter").alias("latest"))
    quarter = F.col("first.quarter")
    return onset.select("drug_id", "term",
                        F.format_string("%d-Q%d", F.floor(quarter / 4), quarter % 4 + 1).alias("first_quarter"),
                        "first.a", "first.prr", "first.chi_square", (F.col("latest") == last).alias("still_signal"))


def drug_death_ror(events: DataFrame) -> DataFrame:
    """Per drug, the reporting odds ratio of an exact 'death' outcome with its 95% interval."""
    rows = events.where(F.col("drug_id").isNotNull()).select(
        "drug_id", F.coalesce(F.col("outcome") == "death", F.lit(False)).alias("fatal"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("fatal").alias("f"))
    n_total = totals.select("n").scalar()
    f_total = totals.select("f").scalar()
    per = rows.groupBy("drug_id").agg(F.count_if("fatal").alias("a"), F.count_if(~F.col("fatal")).alias("b"))
    t = per.select("drug_id", "a", "b", (f_total - F.col("a")).alias("c"),
                   (n_total - f_total - F.col("b")).alias("d"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    ok = (F.col("a") > 0) & (F.col("b") > 0) & (F.col("c") > 0) & (F.col("d") > 0)
    ror = F.when(ok, (a * d) / (b * c))
    s = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return t.select("drug_id", "a", "b", "c", "d", ror.alias("ror"),
                    F.when(ok, F.exp(F.log(ror) - 1.96 * s)).alias("ror_lower"),
                    F.when(ok, F.exp(F.log(ror) + 1.96 * s)).alias("ror_upper"))


def drug_symptom_ic(events: DataFrame) -> DataFrame:
    """Bayesian information component with its lower credibility bound, per (drug, symptom)."""
    t = drug_symptom_table(events, 1)
    a = F.col("a").cast("double")
    expected = (a + F.col("b")) * (a + F.col("c")) / F.col("n").cast("double")
    ic = F.log2((a + 0.5) / (F.col("expected") + 0.5))
    ic025 = F.col("ic") - 3.3 * F.pow(a + 0.5, -0.5) - 2 * F.pow(a + 0.5, -1.5)
    return (t.select("drug_id", "term", "a", expected.alias("expected"))
            .withColumn("ic", ic).withColumn("ic025", ic025)
            .withColumn("signal", F.col("ic025") > 0))


def digamma(x: Column) -> Column:
    """The digamma function for x > 0: recurrence up to x + 6, then the asymptotic series."""
    shifted = x + 6
    series = (F.log(shifted) - 1 / (2 * shifted) - 1 / (12 * F.pow(shifted, 2))
              + 1 / (120 * F.pow(shifted, 4)) - 1 / (252 * F.pow(shifted, 6)))
    return series - sum(1 / (x + k) for k in range(6))


def gamma_quantile(shape: Column, rate: Column, z: float) -> Column:
    """Wilson-Hilferty approximation of a gamma quantile at standard-normal point ``z``."""
    k = 1 / (9 * shape)
    return shape / rate * F.pow(F.greatest(1 - k + z * F.sqrt(k), F.lit(0.0)), 3)


def ebgm_scores(events: DataFrame) -> DataFrame:
    """Empirical Bayes geometric mean (EBGM) and its 5% lower bound (EB05) per (drug, symptom).

    Counts are Poisson with mean ``expected * lambda`` and lambda follows a gamma
    prior fitted to all pairs by the method of moments of the ratio a/expected
    (one aggregation). Small counts shrink toward the prior mean; large counts
    keep their observed ratio.
    """
    t = drug_symptom_ic(events).select("drug_id", "term", "a", "expected")
    r = F.col("a") / F.col("expected")
    # The prior's two moments come back to the driver as one row of numbers.
    mom = t.agg(F.avg(r).alias("m"), (F.var_pop(r) - F.avg(r) * F.avg(1 / F.col("expected"))).alias("excess"))
    m, excess = mom.first()
    m = float(m or 0.0)
    # Without excess variance the prior is concentrated at the mean ratio.
    beta_value = m / excess if excess and excess > 0 else 1e6
    beta = F.lit(float(beta_value))
    alpha = F.lit(float(m * beta_value))
    shape = alpha + F.col("a")
    rate = beta + F.col("expected")
    return t.select("drug_id", "term", "a", "expected",
                    F.exp(digamma(shape) - F.log(rate)).alias("ebgm"),
                    gamma_quantile(shape, rate, -1.6448536269514722).alias("eb05"),
                    alpha.alias("prior_shape"), beta.alias("prior_rate"))
