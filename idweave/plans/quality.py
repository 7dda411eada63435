"""Data-quality rules, quarantines, duplicate reports and column profiles.

Each validation evaluates all of its rules in one pass over the input: the
failed rule names are gathered into an array and exploded, so a row failing
two rules gives two output rows, and nothing is shuffled except the join
with the (broadcast, size-checked) source dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from idweave.functions.columns import (ascii_digits, has_outer_whitespace,
                                       long_person_id_form)
from idweave.operators.joins import broadcast_if_small


def failed_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                 keep: Sequence[str], reason: str = "reason") -> DataFrame:
    """One row per input row and failed rule, with the rule name in ``reason``."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    return df.select(*keep, F.explode(reasons).alias(reason))


def passing_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Rows failing none of the rules."""
    bad = None
    for _, cond in rules:
        bad = cond if bad is None else bad | cond
    return df.where(~bad)


def write_quarantine(failing: DataFrame, folder: str) -> DataFrame:
    """Write failing rows as a quarantine table and return it as stored."""
    failing.write.mode("errorifexists").parquet(folder)
    return failing.sparkSession.read.parquet(folder)


def link_log_rules(links: DataFrame, institutions: DataFrame):
    """Rules for link-log rows; returns (rows with a known-source flag, rules)."""
    known = broadcast_if_small(institutions.select(
        F.col("MVIInstitutionSID").alias("__known")).distinct())
    rows = links.join(known, links["MVITreatingFacilityInstitutionSID"] == known["__known"],
                      "left")
    lid = F.col("TreatingFacilityPersonIdentifier")
    rules = [
        ("bad person id", ~ascii_digits("MVIPersonICN", 10)),
        ("unknown source", F.col("__known").isNull()),
        ("untrimmed local id", has_outer_whitespace(lid)),
        ("long local id", F.coalesce(F.length(lid) > 40, F.lit(False))),
        ("missing version time", F.col("CorrelationModifiedDateTime").isNull()),
    ]
    return rows, rules


def link_log_validation(links: DataFrame, institutions: DataFrame) -> DataFrame:
    rows, rules = link_log_rules(links, institutions)
    return failed_rules(rows, rules, ["MVIPersonICN", "MVITreatingFacilityInstitutionSID",
                                      "TreatingFacilityPersonIdentifier", "source_file"])


def caregiver_event_rules(events: DataFrame):
    return [
        ("caregiver id form", ~long_person_id_form("Caregiver_ICN__c")),
        ("veteran id form", ~long_person_id_form("Veteran_ICN__c")),
        ("untrimmed code", has_outer_whitespace("Applicant_Type__c")
         | has_outer_whitespace("Caregiver_Status__c")),
        ("missing created date", F.col("CreatedDate").isNull()),
    ]


def caregiver_events_validation(events: DataFrame) -> DataFrame:
    return failed_rules(events, caregiver_event_rules(events), ["Id", "source_file"])


def rating_flag_rules(flags: DataFrame):
    pid, pct = F.col("PARTICIPANT_ID"), F.col("COMBND_DEGREE_PCT")
    canonical = F.coalesce(pid.rlike(r"^(0|[1-9][0-9]*)\z"), F.lit(False))
    return [
        ("missing participant", pid.isNull()),
        ("participant not canonical", pid.isNotNull() & ~canonical),
        ("bad percentage", F.coalesce((pct < 0) | (pct > 100) | (pct % 10 != 0), F.lit(False))),
        ("bad flag", ~F.coalesce(F.col("PT_35_FLAG").isin("Y", "N"), F.lit(False))),
    ]


def rating_flags_validation(flags: DataFrame) -> DataFrame:
    return failed_rules(flags, rating_flag_rules(flags),
                        ["PARTICIPANT_ID", "SSN_NBR", "COMBND_DEGREE_PCT", "PT_35_FLAG"])


def is_calendar_date(c, first_year: int = 1900, last_year: int = 2099) -> Column:
    """Integer ``yyyymmdd`` that names a real calendar day in the year range."""
    d = F.col(c) if isinstance(c, str) else c
    y, m, dd = F.floor(d / 10000), F.floor(d / 100) % 100, d % 100
    ok_ym = (y >= first_year) & (y <= last_year) & (m >= 1) & (m <= 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(
        F.when(ok_ym, y).otherwise(F.lit(2000)).cast("int"),
        F.when(ok_ym, m).otherwise(F.lit(1)).cast("int"), F.lit(1))))
    return F.coalesce(ok_ym & (dd >= 1) & (dd <= month_days), F.lit(False))


def rating_update_rules(updates: DataFrame):
    pct = F.col("CMBNED_DEGREE_DSBLTY")
    return [
        ("missing participant", F.col("PTCPNT_ID").isNull()),
        ("bad decision date", ~is_calendar_date("DSBL_DTR_DT")),
        ("bad percentage", F.coalesce((pct < 0) | (pct > 100), F.lit(False))),
    ]


def split_spool(updates: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the spool's failing rows (with reasons) and its passing rows.

    Returns (quarantine, clean spool), both read back from ``folder``.
    """
    rules = rating_update_rules(updates)
    quarantine = write_quarantine(
        failed_rules(updates, rules, ["PTCPNT_ID", "DSBL_DTR_DT", "CMBNED_DEGREE_DSBLTY",
                                      "source_file"]), f"{folder}/quarantine")
    clean = passing_rows(updates, rules)
    clean.write.mode("errorifexists").parquet(f"{folder}/clean")
    return quarantine, updates.sparkSession.read.parquet(f"{folder}/clean")


def rating_updates_validation(updates: DataFrame) -> DataFrame:
    return failed_rules(updates, rating_update_rules(updates),
                        ["PTCPNT_ID", "DSBL_DTR_DT", "CMBNED_DEGREE_DSBLTY", "source_file"])


def institution_code_problems(institutions: DataFrame) -> DataFrame:
    """Source-dimension rows with a NULL, colliding or untrimmed code."""
    code = F.col("InstitutionCode")
    norm = F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))
    dim = institutions.select("MVIInstitutionSID", "InstitutionCode", norm.alias("__norm"))
    sizes = (dim.where(F.col("__norm").isNotNull()).groupBy("__norm")
             .agg(F.count(F.lit(1)).alias("__n")))
    j = dim.join(sizes, "__norm", "left")
    rules = [
        ("null code", code.isNull()),
        ("code collision", F.coalesce(F.col("__n") > 1, F.lit(False))),
        ("untrimmed code", has_outer_whitespace(code)),
    ]
    return failed_rules(j, rules, ["MVIInstitutionSID", "InstitutionCode"], "problem")


class SourceDimensionError(RuntimeError):
    """An in-scope source has a code problem that would corrupt the slot pivot."""


def check_source_dimension(institutions: DataFrame, sources: Sequence[int],
                           problems: Sequence[str] = ("null code",)) -> None:
    """Stop a crosswalk job when an in-scope source has one of ``problems``.

    Also stops when an in-scope source shares its exact code with any other
    source, which would put local ids of both in one slot.
    """
    found = (institution_code_problems(institutions)
             .where(F.col("MVIInstitutionSID").isin(*sources) & F.col("problem").isin(*problems))
             .limit(20).collect())
    dup = (institutions.where(F.col("InstitutionCode").isNotNull())
           .groupBy("InstitutionCode").agg(F.count(F.lit(1)).alias("n"),
                                           F.bool_or(F.col("MVIInstitutionSID").isin(*sources)).alias("in_scope"))
           .where("n > 1 AND in_scope").limit(20).collect())
    if found or dup:
        raise SourceDimensionError(
            f"source dimension problems: {[tuple(r) for r in found]} "
            f"shared codes: {[r['InstitutionCode'] for r in dup]}")


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with 2+ rows."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= 2))


def repeated_ids(df: DataFrame, id_col: str, file_col: str = "source_file") -> DataFrame:
    """Ids on two or more rows: rows, distinct whole rows, distinct files."""
    whole = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole).alias("versions"),
                 F.count_distinct(file_col).alias("files"))
            .where(F.col("rows") >= 2))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values and greatest text length.

    One aggregation computes every column's figures; the single result row
    is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [F.count(F.when(c.isNull(), F.lit(1))).alias(f"{f.name}__nulls"),
                 F.count_distinct(c).alias(f"{f.name}__distinct")]
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.length(c)).alias(f"{f.name}__maxlen"))
    one = df.agg(*aggs)
    entries = []
    for f in df.schema.fields:
        maxlen = (F.col(f"{f.name}__maxlen") if isinstance(f.dataType, StringType)
                  else F.lit(None))
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                F.col("__rows").cast("bigint").alias("rows"),
                                F.col(f"{f.name}__nulls").cast("bigint").alias("nulls"),
                                F.col(f"{f.name}__distinct").cast("bigint").alias("distinct_values"),
                                maxlen.cast("int").alias("max_length")))
    return one.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def key_health(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """NULL merge keys, repeated keys and exact copies of one staging table."""
    from idweave.operators.joins import combine_single_rows

    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.agg(
        F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("repeated_keys"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("rows_in_repeated_keys"))
    totals = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_key_rows"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    one = combine_single_rows(totals, keys, distinct_rows)
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.col("total_rows").cast("bigint"), F.col("null_key_rows").cast("bigint"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.col("rows_in_repeated_keys"), F.lit(0)).cast("bigint")
        .alias("rows_in_repeated_keys"),
        (F.col("total_rows") - F.col("__distinct")).cast("bigint").alias("exact_copy_rows"))
