"""Parsing, normalising, de-duplicating and filtering exported lines.

Two cleaners exist. The strict one feeds training and scoring: it trims
account names and drops any row whose amount, step or label is missing or out
of range. The lenient one feeds exploration: it keeps names as exported and
keeps rows whose amount or step is missing.

De-duplication compares the normalised business columns with NULL equal to
NULL and keeps the smallest row key of each group. Because every filter is a
function of those same columns, filters run before the grouping: a group is
kept or dropped whole, so the result is the same and less data is shuffled.
The grouping itself is a hash aggregate with a map-side partial step, so a
row repeated millions of times collapses before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.parsing import (
    normalize_name, normalize_type, parse_number, parse_whole_int,
)
from txguard.schema import (
    BALANCE_COLUMNS, BUSINESS_COLUMNS, CLEAN_COLUMNS, DOUBLE_COLUMNS,
    NUMERIC_COLUMNS, STEP_MAX, STEP_MIN,
)


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Every line with its eight numeric columns parsed to doubles."""
    return raw.select("row_key", *[parse_number(c).alias(c) for c in NUMERIC_COLUMNS])


def normalize_types(raw: DataFrame) -> DataFrame:
    return raw.select("row_key", normalize_type("type").alias("type"))


def normalize_accounts(raw: DataFrame) -> DataFrame:
    return raw.select("row_key", *[normalize_name(c).alias(c) for c in ("nameOrig", "nameDest")])


def typed_columns(trim_names: bool = True, flags_as_int: bool = True) -> list[Column]:
    """The eleven business columns parsed from text, in file order."""
    out = []
    for c in BUSINESS_COLUMNS:
        if c in DOUBLE_COLUMNS:
            out.append(parse_number(c).alias(c))
        elif c in ("isFraud", "isFlaggedFraud"):
            out.append((parse_whole_int(c) if flags_as_int else parse_number(c)).alias(c))
        elif c == "type":
            out.append(normalize_type(c).alias(c))
        else:
            out.append((normalize_name(c) if trim_names else F.col(c)).alias(c))
    return out


def typed_rows(raw: DataFrame, trim_names: bool = True, keep: tuple = ()) -> DataFrame:
    """Lines with typed business columns; ``keep`` names extra raw columns."""
    return raw.select("row_key", *keep, *typed_columns(trim_names))


def strict_keep() -> Column:
    """Amount at least 0, step in range and label 0 or 1; NULL fails."""
    return (
        (F.col("amount") >= 0)
        & F.col("step").between(STEP_MIN, STEP_MAX)
        & F.col("isFraud").isin(0, 1)
    ).eqNullSafe(F.lit(True))


def lenient_keep() -> Column:
    """Drops negative amounts, steps out of range and labels not 0 or 1."""
    amount_ok = F.col("amount").isNull() | (F.col("amount") >= 0)
    step_ok = F.col("step").isNull() | F.col("step").between(STEP_MIN, STEP_MAX)
    label_ok = F.col("isFraud").isin(0, 1).eqNullSafe(F.lit(True))
    return (amount_ok & step_ok & label_ok).eqNullSafe(F.lit(True))


def first_of_copies(typed: DataFrame, scope: tuple = ()) -> DataFrame:
    """One row per distinct (scope, business columns) with its smallest key."""
    keys = [*scope, *BUSINESS_COLUMNS]
    return typed.groupBy(*keys).agg(F.min("row_key").alias("row_key"))


def clean_strict(raw: DataFrame) -> DataFrame:
    """Training and scoring cleaner: typed, valid, de-duplicated rows."""
    typed = typed_rows(raw, trim_names=True).where(strict_keep())
    return first_of_copies(typed).select(*CLEAN_COLUMNS)


def clean_lenient(raw: DataFrame) -> DataFrame:
    """Exploration cleaner: names as exported, missing amount or step kept."""
    typed = typed_rows(raw, trim_names=False).where(lenient_keep())
    return first_of_copies(typed).select(*CLEAN_COLUMNS)


def dedupe_rows(raw: DataFrame, per_file: bool = False) -> DataFrame:
    """Smallest row key and copy count of each distinct normalised line.

    Lines compare on their coerced numbers (labels as doubles), normalised
    type and trimmed names; ``per_file`` limits a group to one source file.
    """
    cols = typed_columns(trim_names=True, flags_as_int=False)
    scope = ("source_file",) if per_file else ()
    typed = raw.select("row_key", *scope, *cols)
    out = typed.groupBy(*scope, *BUSINESS_COLUMNS).agg(
        F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("copies"))
    return out.select("row_key", *scope, "copies")


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows removed by each lenient rule, in rule order, and rows left.

    One aggregate over distinct normalised rows: each distinct row counts its
    extra copies as duplicates and then falls under the first rule it fails.
    """
    typed = typed_rows(raw, trim_names=False)
    groups = typed.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    amount_bad = (F.col("amount") < 0).eqNullSafe(F.lit(True))
    step_bad = (~F.col("step").between(STEP_MIN, STEP_MAX)).eqNullSafe(F.lit(True))
    label_bad = ~F.col("isFraud").isin(0, 1).eqNullSafe(F.lit(True))
    reason = (F.when(amount_bad, "amount").when(step_bad, "step")
              .when(label_bad, "label").otherwise("remaining"))
    counts = groups.select(F.col("n"), reason.alias("reason")).agg(
        F.sum("n").alias("initial"),
        F.sum(F.col("n") - 1).alias("duplicate"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("amount", "step", "label", "remaining")],
    )
    measures = ["initial", "duplicate", "amount", "step", "label", "remaining"]
    stack = "stack(6, " + ", ".join(f"'{m}', coalesce(cast({m} as bigint), 0L)" for m in measures) + ") as (measure, rows)"
    return counts.selectExpr(stack)


def impute_missing(lenient: DataFrame) -> DataFrame:
    """Missing balances become 0; rows without type or label are dropped."""
    filled = lenient.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in BALANCE_COLUMNS else F.col(c)
          for c in lenient.columns])
    return filled.where(F.col("type").isNotNull() & F.col("isFraud").isNotNull())


def null_counts(df: DataFrame, stage: str, columns: list[str]) -> DataFrame:
    """NULLs per column of one stage, plus a ``_total`` row; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in columns)
    total = " + ".join(f"cast(`{c}` as bigint)" for c in columns)
    stack = f"stack({len(columns) + 1}, {pairs}, '_total', {total}) as (col, nulls)"
    return counts.selectExpr(stack).select(F.lit(stage).alias("stage"), "col", "nulls")


def null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per column: as stored, after the lenient clean, after imputing."""
    lenient = clean_lenient(raw)
    imputed = impute_missing(lenient)
    return (null_counts(raw, "raw", BUSINESS_COLUMNS)
            .unionByName(null_counts(lenient, "lenient", lenient.columns))
            .unionByName(null_counts(imputed, "imputed", imputed.columns)))


def impute_report(lenient: DataFrame) -> DataFrame:
    """What imputation changed: NULLs per column before and after, rows left."""
    imputed = impute_missing(lenient)
    before = null_counts(lenient, "before", lenient.columns)
    after = null_counts(imputed, "after", imputed.columns)
    rows = imputed.agg(F.count(F.lit(1)).alias("nulls")).select(
        F.lit("rows_left").alias("stage"), F.lit("_rows").alias("col"), "nulls")
    return before.unionByName(after).unionByName(rows)
