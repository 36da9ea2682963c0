"""Feature tables derived from typed transaction rows.

All features are column expressions evaluated in one projection, so they sit
inside the scan's whole-stage code generation and add no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.features import base_feature_stages, basic_feature_columns
from txguard.schema import BASE_FEATURES, BASIC_FEATURES


def with_base_features(clean: DataFrame) -> DataFrame:
    """Adds the derived columns of the 29-feature set to typed rows."""
    out = clean
    for stage in base_feature_stages():
        out = out.withColumns(stage)
    return out


def features_base(clean: DataFrame, keys: tuple = ("row_key",), extra: tuple = ()) -> DataFrame:
    """Key, label and the 29 base features, in their documented order."""
    return with_base_features(clean).select(*keys, "isFraud", *BASE_FEATURES, *extra)


def class_label(label: str = "isFraud"):
    return F.when(F.col(label) == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate"))


def features_basic(imputed: DataFrame) -> DataFrame:
    """Key, label, the 19 exploration features and the class name."""
    return (imputed.withColumns(basic_feature_columns())
            .select("row_key", "isFraud", *BASIC_FEATURES, class_label().alias("class_label")))
