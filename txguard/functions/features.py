"""Feature formulas of a typed transaction row.

Derived numbers are NULL when an operand is NULL; indicators are 0 or 1 and
never NULL. Operand order follows the documented formulas, since floating
point addition is not associative.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txguard.schema import TRANSACTION_TYPES

ERROR_TOLERANCE = 1.0


def indicator(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def balance_changes() -> dict[str, Column]:
    return {
        "balance_change_orig": F.col("newbalanceOrig") - F.col("oldbalanceOrg"),
        "balance_change_dest": F.col("newbalanceDest") - F.col("oldbalanceDest"),
    }


def balance_errors() -> dict[str, Column]:
    return {
        "orig_balance_error": F.col("newbalanceOrig") + F.col("amount") - F.col("oldbalanceOrg"),
        "dest_balance_error": F.col("oldbalanceDest") + F.col("amount") - F.col("newbalanceDest"),
    }


def amount_log() -> Column:
    return F.log1p(F.col("amount"))


def time_parts() -> dict[str, Column]:
    step = F.col("step")
    return {
        "hour_of_day": F.pmod(step, F.lit(24.0)),
        "day_of_simulation": F.floor(step / F.lit(24.0)).cast("double"),
    }


def type_one_hot(type_col: str = "type") -> dict[str, Column]:
    return {f"type_{t}": indicator(F.col(type_col) == F.lit(t)) for t in TRANSACTION_TYPES}


def basic_feature_columns() -> dict[str, Column]:
    """The derived columns of the 19-feature exploration set."""
    out: dict[str, Column] = {}
    out.update(balance_changes())
    out.update(balance_errors())
    out["amount_log"] = amount_log()
    out.update(time_parts())
    out.update(type_one_hot())
    return out


def base_feature_stages() -> list[dict[str, Column]]:
    """The derived columns of the 29-feature set, as dependent stages."""
    first: dict[str, Column] = {}
    first.update(balance_changes())
    first.update(balance_errors())
    first["amount_log"] = amount_log()
    first["amount_ratio_orig"] = F.try_divide(F.col("amount"), F.col("oldbalanceOrg") + F.lit(1.0))
    first["amount_ratio_dest"] = F.try_divide(F.col("amount"), F.col("oldbalanceDest") + F.lit(1.0))
    first["orig_account_emptied"] = indicator((F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0))
    first["dest_account_emptied"] = indicator((F.col("oldbalanceDest") > 0) & (F.col("newbalanceDest") == 0))
    first.update(time_parts())
    first.update(type_one_hot())
    second = {
        "abs_orig_balance_error": F.abs(F.col("orig_balance_error")),
        "abs_dest_balance_error": F.abs(F.col("dest_balance_error")),
    }
    third = {
        "has_orig_balance_error": indicator(F.col("abs_orig_balance_error") > ERROR_TOLERANCE),
        "has_dest_balance_error": indicator(F.col("abs_dest_balance_error") > ERROR_TOLERANCE),
    }
    fourth = {
        "transfer_with_orig_error": indicator((F.col("type") == "TRANSFER") & (F.col("has_orig_balance_error") == 1)),
        "cashout_with_orig_error": indicator((F.col("type") == "CASH_OUT") & (F.col("has_orig_balance_error") == 1)),
    }
    return [first, second, third, fourth]
