"""The transaction branch of the daily build: one row of features per item sold."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmood.functions.orders import PRICE_BINS, freight_ratio, price_bin
from parcelmood.operators.encoding import CategoryEncoding
from parcelmood.operators.imputation import (
    approximate_medians,
    exact_medians,
    fill_numbers,
)
from parcelmood.operators.joins import lookup_join
from parcelmood.plans.orders import (
    CALENDAR_COLUMNS,
    DELIVERY_COLUMNS,
    DEFAULT_SKEW_DETECTORS,
    SkewDetectors,
    payment_rollup,
    with_customer_state,
    with_product_measures,
    with_time_features,
)
from parcelmood.scratch import cached, materialize_if_needed
from parcelmood.sources import files
from parcelmood.sources.lake import Lake
from parcelmood.sources.schemas import PRODUCT_MEASURES
from parcelmood.sources.tables import read_table

STAGED_TRANSACTIONS = "transactions"
UNKNOWN = "unknown"
TOP_STATES = 15

AMOUNTS = ("price", "freight_value")
PAYMENT_COLUMNS = ("total_payment_value", "max_installments")
CATEGORIES = ("order_status", "customer_state", "price_bin", "payment_type")
INDICATOR_PREFIXES = tuple(f"{category}_" for category in CATEGORIES)
# Day counts are not imputed: a median delivery time is meaningless for an undelivered order.
FILLED_NUMBERS = (*CALENDAR_COLUMNS, *AMOUNTS, *PRODUCT_MEASURES, *PAYMENT_COLUMNS)
FEATURE_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    *DELIVERY_COLUMNS,
    *CALENDAR_COLUMNS,
    *AMOUNTS,
    "freight_ratio",
    *PRODUCT_MEASURES,
    *PAYMENT_COLUMNS,
    *CATEGORIES,
)


@dataclass(frozen=True)
class TransactionState:
    """Preprocessing state fitted on order lines: medians and category levels.

    It is saved with the staged table so that later orders can be transformed consistently.
    Every step skips optional columns that are missing from the input.
    """

    medians: dict[str, float | None]
    encoding: CategoryEncoding

    @classmethod
    def fit(
        cls,
        lines: DataFrame,
        top_states: int | None = TOP_STATES,
        default: float | None = None,
    ) -> TransactionState:
        """Fit medians and category levels on `lines`. `default` is the fallback median for all-null columns."""
        numeric_columns = [name for name in FILLED_NUMBERS if name in lines.columns]
        # Run sequentially: concurrent jobs on an unmaterialized cache would each try to compute all of it.
        encoding = fit_categories(lines, top_states)
        medians = exact_medians(lines, numeric_columns)
        return cls(
            {
                name: default if value is None else value
                for name, value in medians.items()
            },
            encoding,
        )

    @classmethod
    def load(cls, lake: Lake) -> TransactionState:
        saved_state = files.read_json(lake.spark, _state_path(lake))
        return cls(saved_state["medians"], CategoryEncoding(**saved_state["encoding"]))

    def save(self, lake: Lake) -> None:
        files.write_json(lake.spark, _state_path(lake), asdict(self))

    def features(self, lines: DataFrame) -> DataFrame:
        """Impute nulls, cap category levels, derive features and one-hot encode.

        The order matters: ratios and price bins use the imputed amounts.
        """
        medians = {
            name: value for name, value in self.medians.items() if name in lines.columns
        }
        imputed = self.encoding.cap(fill_numbers(lines, medians).fillna(UNKNOWN))
        price = F.col("price")
        derived = {
            "freight_ratio": freight_ratio(F.col("freight_value"), price),
            "price_bin": price_bin(price),
        }
        return self.encoding.encode(
            select_feature_columns(imputed.withColumns(derived))
        )


def select_feature_columns(lines: DataFrame) -> DataFrame:
    """Select the transaction feature columns present in `lines`, in their standard order."""
    return lines.select(*(name for name in FEATURE_COLUMNS if name in lines.columns))


def fit_categories(
    lines: DataFrame, top_states: int | None = TOP_STATES
) -> CategoryEncoding:
    """Fit the categorical encoding on `lines`, treating nulls as the level `unknown`."""
    return CategoryEncoding.fit(
        lines.fillna(UNKNOWN),
        [name for name in CATEGORIES if name in lines.columns or name == "price_bin"],
        caps={"customer_state": top_states} if top_states else None,
        fixed={"price_bin": PRICE_BINS},
    )


def order_lines(
    spark: SparkSession,
    tables_dir: str,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Return one row per order item with customer, product and payment data. Orders without items get one row."""
    items = read_table(spark, tables_dir, "order_items")
    enriched_items = with_product_measures(
        items, read_table(spark, tables_dir, "shop_products")
    )
    orders = _read_orders_with_payments(spark, tables_dir, "left", finders)
    return select_feature_columns(
        lookup_join(
            enriched_items,
            orders,
            "order_id",
            "right",
            keys_from=items,
            finder=finders.item_orders,
        )
    )


def stage_transactions(
    lake: Lake, finders: SkewDetectors = DEFAULT_SKEW_DETECTORS
) -> DataFrame:
    """Overwrite the staged transactions, their preview and the fitted state, and return the staged rows."""
    with cached(order_lines(lake.spark, lake.raw_dir, finders)) as lines:
        state = TransactionState.fit(lines)
        staged = lake.stage(state.features(lines), STAGED_TRANSACTIONS, from_cache=True)
    state.save(lake)
    return staged


def transaction_features(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Stage transactions from the raw tables and return the staged rows with categories decoded to strings."""
    lake = Lake(spark, lake_root, raw_dir=tables_dir)
    staged = stage_transactions(lake)
    return TransactionState.load(lake).encoding.decode(staged)


def one_hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each item with its customer state (capped to the top states) and an array of one-hot indicators.

    The array column's metadata stores the indicator names in order.
    """
    items = read_table(spark, tables_dir, "order_items").select(
        "order_id", "order_item_id", "price"
    )
    orders = _read_orders_with_payments(spark, tables_dir, "full")
    categories = orders.select(
        "order_id", "order_status", "customer_state", "payment_type"
    )
    lines = materialize_if_needed(lookup_join(items, categories, "order_id"))
    encoding = fit_categories(lines)
    return (
        encoding.cap(lines.fillna(UNKNOWN))
        .withColumn("price_bin", price_bin(F.col("price")))
        .select(
            "order_id",
            "order_item_id",
            "customer_state",
            encoding.indicator_array("indicators"),
        )
    )


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute amounts and product measures with approximate medians, and count each item's missing values."""
    numeric_columns = (*AMOUNTS, *PRODUCT_MEASURES)
    enriched_items = with_product_measures(
        read_table(spark, tables_dir, "order_items"),
        read_table(spark, tables_dir, "shop_products"),
    )
    items = materialize_if_needed(
        enriched_items.select("order_id", "order_item_id", *numeric_columns)
    )
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in numeric_columns))
    return fill_numbers(
        items.withColumn("missing_values", null_count),
        approximate_medians(items, numeric_columns),
    )


def _read_orders_with_payments(
    spark: SparkSession,
    tables_dir: str,
    how: str,
    finders: SkewDetectors = DEFAULT_SKEW_DETECTORS,
) -> DataFrame:
    """Read orders and join customer state and payments at order grain, before the item join fans them out."""
    orders = with_customer_state(
        with_time_features(read_table(spark, tables_dir, "shop_orders")),
        read_table(spark, tables_dir, "shop_customers"),
        finders.order_customers,
    )
    return orders.join(payment_rollup(spark, tables_dir), "order_id", how)


def _state_path(lake: Lake) -> str:
    return f"{lake.staging_dir}/{STAGED_TRANSACTIONS}.state.json"
