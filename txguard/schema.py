"""Column names, feature sets and fixed constants of the transaction data."""

# Business columns of an exported transaction line, in file order.
BUSINESS_COLUMNS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud",
]

# Columns parsed as numbers.
NUMERIC_COLUMNS = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "isFraud", "isFlaggedFraud",
]
BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
DOUBLE_COLUMNS = ["step", "amount"] + BALANCE_COLUMNS
FLAG_COLUMNS = ["isFraud", "isFlaggedFraud"]
NAME_COLUMNS = ["nameOrig", "nameDest"]

# Transaction types known to the model; any other type one-hot encodes to zeros.
TRANSACTION_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]
TYPE_COLUMNS = [f"type_{t}" for t in TRANSACTION_TYPES]

# Typed clean table, in output order.
CLEAN_COLUMNS = ["row_key"] + BUSINESS_COLUMNS

# Hour counter bounds of the one-month simulation.
STEP_MIN = 0
STEP_MAX = 744

# 19 exploration features.
BASIC_FEATURES = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "balance_change_orig", "balance_change_dest",
    "orig_balance_error", "dest_balance_error", "amount_log", "hour_of_day",
    "day_of_simulation", *TYPE_COLUMNS, "isFlaggedFraud",
]

# 29 training and scoring features.
BASE_FEATURES = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "balance_change_orig", "balance_change_dest",
    "orig_balance_error", "dest_balance_error", "abs_orig_balance_error",
    "abs_dest_balance_error", "has_orig_balance_error", "has_dest_balance_error",
    "amount_log", "amount_ratio_orig", "amount_ratio_dest",
    "orig_account_emptied", "dest_account_emptied", "hour_of_day",
    "day_of_simulation", *TYPE_COLUMNS, "isFlaggedFraud",
    "transfer_with_orig_error", "cashout_with_orig_error",
]

REGISTRY_FLAGS = ["orig_in_global_legit", "dest_in_global_legit"]

# 31 features: base plus the two registry flags.
FULL_FEATURES = BASE_FEATURES + REGISTRY_FLAGS

# 17 continuous features that are standardised for training.
SCALED_FEATURES = [
    "step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
    "newbalanceDest", "balance_change_orig", "balance_change_dest",
    "orig_balance_error", "dest_balance_error", "abs_orig_balance_error",
    "abs_dest_balance_error", "amount_log", "amount_ratio_orig",
    "amount_ratio_dest", "hour_of_day", "day_of_simulation",
]

# Integer-typed features among the base set.
INT_FEATURES = [
    "has_orig_balance_error", "has_dest_balance_error", "orig_account_emptied",
    "dest_account_emptied", *TYPE_COLUMNS, "isFlaggedFraud",
    "transfer_with_orig_error", "cashout_with_orig_error",
]

# Export files: name pattern and the size of a completely downloaded part.
EXPORT_SUFFIX = ".csv"
EXPORT_MARKER = "-part-"
COMPLETE_EXPORT_BYTES = 120 * 1024 * 1024
# The same limit for small exports that are kept as text in a table.
COMPLETE_CSV_BYTES = 64 * 1024

# Default seed of every random choice.
DEFAULT_SEED = 42

# Scoring request fields, in order, and their defaults when absent.
REQUEST_FIELDS = [
    "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
    "nameDest", "oldbalanceDest", "newbalanceDest", "isFlaggedFraud",
]
REQUEST_TYPE_DEFAULT = "PAYMENT"

# Risk bands on the unrounded fraud probability.
RISK_HIGH = 0.75
RISK_MEDIUM = 0.4

# Model families, in the order they are reported.
MODEL_FAMILIES = ["logistic_regression", "decision_tree", "random_forest", "boosted_trees"]

# Large-amount diagnostic limit.
LARGE_AMOUNT = 200000.0
