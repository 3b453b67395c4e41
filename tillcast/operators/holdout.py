"""Time-based train/test splits per tenant, and the minimum history each job requires."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, dense_rank, when

from tillcast.functions.features import LAGS, WARM_UP_ROWS
from tillcast.functions.series import tenant_window, date_desc_window

HOLDOUT_DATES = 7
HORIZON_DAYS = 7

TRAIN, TEST = "train", "test"

# Training needs one date outside the holdout; forecasting needs the longest lag after the warm-up.
MIN_SALES_TRAINING_DATES = WARM_UP_ROWS + HOLDOUT_DATES + 1
MIN_SALES_FORECAST_DATES = WARM_UP_ROWS + max(LAGS)
MIN_DEMAND_TRAINING_DATES = HOLDOUT_DATES + 1


def split_holdout(df: DataFrame, num_dates: int = HOLDOUT_DATES) -> DataFrame:
    """Add `split`: test for each tenant's last `num_dates` observed dates, train otherwise."""
    is_holdout = dense_rank().over(date_desc_window()) <= num_dates
    return df.withColumn("split", when(is_holdout, TEST).otherwise(TRAIN))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def with_train_row_count(df: DataFrame) -> DataFrame:
    """Add `train_rows`, each tenant's training row count, if the column is missing.

    This needs no shuffle right after the split, so prefer calling it before the rows are stored.
    """
    if "train_rows" in df.columns:
        return df
    return df.withColumn(
        "train_rows", count_if(col("split") == TRAIN).over(tenant_window())
    )


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split, with their tenant's `train_rows` count."""
    return with_train_row_count(df).filter(col("split") == TEST)
